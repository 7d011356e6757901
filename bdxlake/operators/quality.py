"""Data-quality screening: attach checks, label groups by worst flag, filter by label.

Labels come from an aggregation, not a top-1 window: the worst pair of a
group is the maximum critical flag, then the maximum non-critical flag among
rows whose critical flag is 0. Both maxima combine partially on the map
side, so a hot contract's group never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bdxlake.functions.text import blank_to_zero

CRITICAL = "Critical_Error_Flag"
NON_CRITICAL = "Non_Critical_Flag"
CLEAN = "No Flag"


def attach_integrity_flags(claims: DataFrame, checks: DataFrame) -> DataFrame:
    """Inner join of claims to check results; unchecked claims drop out.

    One row per distinct (id, critical, non-critical) result: exact repeats
    collapse while a row checked twice with different results keeps both.
    """
    results = checks.select(
        F.col("data_row_id").alias("id"), CRITICAL, NON_CRITICAL
    ).distinct()
    return claims.select("id").distinct().join(results, "id")


def check_summary(checks: DataFrame) -> DataFrame:
    """(id, _crit, _non): the worst flags of every claim, so that checks are summed up before they meet claims."""
    return checks.groupBy(F.col("data_row_id").alias("id")).agg(
        F.max(CRITICAL).alias("_crit"),
        F.max(F.when(F.col(CRITICAL) == 0, F.col(NON_CRITICAL))).alias("_non"),
    )


def label(crit: Column, non: Column) -> Column:
    """Worst-flag label from a group's maximum critical and non-critical (where critical is 0)."""
    return (
        F.when(crit == 1, F.lit(CRITICAL))
        .when((crit == 0) & (non == 1), F.lit(NON_CRITICAL))
        .otherwise(F.lit(CLEAN))
    )


def worst_flag(claims: DataFrame, checks: DataFrame, grain: Sequence[str]) -> DataFrame:
    """(grain..., Flag): the worst-flag label of every group of checked claim rows.

    Groups use the raw grain values, NULL forming its own value.
    """
    joined = claims.select("id", *grain).join(check_summary(checks), "id")
    return joined.groupBy(*grain).agg(
        label(F.max("_crit"), F.max(F.when(F.col("_crit") == 0, F.col("_non")))).alias("Flag")
    )


def filter_by_flags(
    claims: DataFrame, labels: DataFrame, grain: Sequence[str], allowed: Sequence[str] | None
) -> DataFrame:
    """Keep claim rows (checked or not) that match some allowed group on n() of each grain value.

    `allowed=None` means no screening at all. NULL, '' and '0' in a grain
    column all match each other, as the group keys are compared after n().
    """
    if allowed is None:
        return claims
    if not grain:
        raise ValueError("screening by flags needs at least one grain column")
    keep = (
        labels.where(F.col("Flag").isin(list(allowed)))
        .select(*[blank_to_zero(g).alias(f"_g{i}") for i, g in enumerate(grain)])
        .distinct()
    )
    cond = None
    for i, g in enumerate(grain):
        t = blank_to_zero(g) == F.col(f"_g{i}")
        cond = t if cond is None else (cond & t)
    return claims.join(keep, cond, "left_semi")
