"""Claims bordereaux reporting on Spark.

Role-restricted claim exports, cross-filtered facet lists and a searchable
contract register, expressed as lazy DataFrame plans over claim, register,
party and billing tables.
"""

from bdxlake.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
