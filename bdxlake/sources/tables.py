"""Declared schemas of the input tables and the loader that scans them.

Each table is read with its declared schema, so a file with extra columns
still loads and a missing optional column reads as NULL. Scans are lazy: the
optimizer prunes columns and pushes filters into each parquet read.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


CLAIM_SCHEMA = _struct(
    ("id", LongType()),
    ("modified_on", TimestampNTZType()),
    ("Coverholder_Name", StringType()),
    ("TPA_Name", StringType()),
    ("Agreement", StringType()),
    ("Unique_Market_Reference_UMR", StringType()),
    ("Binder_Contract_Inception", DateType()),
    ("Binder_Contract_Expiry", DateType()),
    ("Reporting_Period_End_Date", DateType()),
    ("Class_of_Business", StringType()),
    ("Risk_Code", StringType()),
    ("Section_No", StringType()),
    ("Original_Currency", StringType()),
    ("Settlement_Currency", StringType()),
    ("Rate_of_Exchange", DoubleType()),
    ("Certificate_Reference", StringType()),
    ("Claim_Reference", StringType()),
    ("Insured_Full_Name", StringType()),
    ("Insured_State", StringType()),
    ("Loss_State", StringType()),
    ("Cause_of_Loss", StringType()),
    ("Loss_Description", StringType()),
    ("Date_of_Loss_From", DateType()),
    ("Date_Claim_Made", DateType()),
    ("Claim_Status", StringType()),
    ("Claimant_Name", StringType()),
    ("Paid_This_Month_Indemnity", MONEY),
    ("Paid_This_Month_Fees", MONEY),
    ("Previously_Paid_Indemnity", MONEY),
    ("Previously_Paid_Fees", MONEY),
    ("Reserve_Indemnity", MONEY),
    ("Reserve_Fees", MONEY),
    ("Reserve_Expenses", MONEY),
    ("Reserve_Attorney_Coverage_Fees", MONEY),
    ("Reserve_Adjusters_Fees", MONEY),
    ("Reserve_Defence_Fees", MONEY),
    ("Reserve_TPA_Fees", MONEY),
    ("Total_Incurred", MONEY),
    ("Date_Closed", DateType()),
    ("Lloyds_Cat_Code", StringType()),
    ("Catastrophe_Name", StringType()),
    ("Notes", StringType()),
    ("Patient_Name", StringType()),
    ("Year_of_Account", IntegerType()),
    ("UMR_Risk_Section", StringType()),
    ("UMR_Risk_Cat_Section", StringType()),
)

CHECK_SCHEMA = _struct(
    ("data_row_id", LongType()),
    ("checked_on", TimestampNTZType()),
    ("Critical_Error_Flag", IntegerType()),
    ("Non_Critical_Flag", IntegerType()),
    ("failed_rules", ArrayType(StringType())),
)

BILLING_SCHEMA = _struct(
    ("txn_id", LongType()),
    ("umr", StringType()),
    ("risk_code", StringType()),
    ("cat_code", StringType()),
    ("section_no", StringType()),
    ("bdx_key", StringType()),
    ("tpa", StringType()),
    ("coverholder", StringType()),
    ("underwriter", StringType()),
    ("reporting_period_end_date", DateType()),
    ("amount", MONEY),
    ("posted_on", TimestampNTZType()),
)

REGISTER_SCHEMA = _struct(
    ("id", LongType()),
    ("created_on", TimestampNTZType()),
    ("modified_on", TimestampNTZType()),
    ("umr", StringType()),
    ("bdx_status", BooleanType()),
    ("fcp_status", BooleanType()),
    ("risk_code", StringType()),
    ("section_no", StringType()),
    ("cat_code", StringType()),
    ("umr_rc_cc_sn", StringType()),
    ("umr_rc_sn", StringType()),
    ("billing_status", BooleanType()),
    ("currency_type", StringType()),
    ("fcp_start_date", DateType()),
)

PARTY_SCHEMA = _struct(
    ("role", StringType()),
    ("id", LongType()),
    ("name", StringType()),
    ("parent_id", LongType()),
)

BRIDGE_SCHEMA = _struct(
    ("role", StringType()),
    ("party_id", LongType()),
    ("umr", StringType()),
    ("risk_code", StringType()),
    ("section_no", StringType()),
    ("section_key", StringType()),
    ("party_section_key", StringType()),
    ("lead", BooleanType()),
)

REQUEST_SCHEMA = _struct(
    ("request_id", LongType()),
    ("requested_on", TimestampNTZType()),
    ("role", StringType()),
    ("role_value", StringType()),
    ("export_by", StringType()),
    ("group_by_selection", StringType()),
    ("umr_criteria", StringType()),
    ("uw_option", StringType()),
    ("parameters", StringType()),
    ("flags", StringType()),
    ("columns", StringType()),
    ("flag_grain", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "bdx_rows": CLAIM_SCHEMA,
    "bdx_row_updates": CLAIM_SCHEMA,
    "integrity_checks": CHECK_SCHEMA,
    "billing_entries": BILLING_SCHEMA,
    "umr_register": REGISTER_SCHEMA,
    "party_tree": PARTY_SCHEMA,
    "party_sections": BRIDGE_SCHEMA,
    "export_requests": REQUEST_SCHEMA,
}

REGISTER_COLUMNS = [f.name for f in REGISTER_SCHEMA.fields]
CLAIM_COLUMNS = [f.name for f in CLAIM_SCHEMA.fields]


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one table under its declared schema.

    The schema is applied on read, so a wider file still loads (extra
    columns are simply not read) and the declared types are enforced.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


@dataclass(frozen=True)
class Tables:
    """The inputs of one report call; every field is a lazy DataFrame."""

    claims: DataFrame
    checks: DataFrame
    billing: DataFrame
    register: DataFrame
    parties: DataFrame
    bridge: DataFrame
    requests: DataFrame | None = None
    updates: DataFrame | None = None


def load_tables(spark: SparkSession, source: str) -> Tables:
    """Scan the claim, check, billing, register, party and bridge tables in `source`.

    Parties and bridges of the three roles are stored stacked, with the role
    as an ordinary column, so a role is a filter value rather than a table name.
    """
    return Tables(
        claims=read_table(spark, source, "bdx_rows"),
        checks=read_table(spark, source, "integrity_checks"),
        billing=read_table(spark, source, "billing_entries"),
        register=read_table(spark, source, "umr_register"),
        parties=read_table(spark, source, "party_tree"),
        bridge=read_table(spark, source, "party_sections"),
        requests=read_table(spark, source, "export_requests"),
        updates=read_table(spark, source, "bdx_row_updates"),
    )


def table_state(spark: SparkSession, source: str, names: Iterable[str]) -> str:
    """A text that changes whenever one of these tables does: size, file count and time of change."""
    sc = spark.sparkContext
    parts = []
    for name in names:
        path = sc._jvm.org.apache.hadoop.fs.Path(table_path(source, name))
        system = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if system.exists(path):
            held = system.getContentSummary(path)
            changed = system.getFileStatus(path).getModificationTime()
            parts.append(f"{path} {held.getLength()} {held.getFileCount()} {changed}")
    return "\n".join(parts)
