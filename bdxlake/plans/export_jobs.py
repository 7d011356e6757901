"""Export jobs: report files, billing balances and flag screening, each a function of (spark, source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR, bdx_key, broker, key_parts
from bdxlake.operators import access
from bdxlake.operators.billing import (
    anchor_bounds,
    anchor_month,
    attach_balances,
    balance_sums,
    billing_match,
    match_transactions,
)
from bdxlake.operators.files import distinct_export_rows, file_numbers, with_file_names
from bdxlake.operators.quality import attach_integrity_flags, filter_by_flags, worst_flag
from bdxlake.plans.contract_jobs import smallest_roots
from bdxlake.plans.export import export_manifest, export_rows, stored_balances
from bdxlake.session import steps_until_stored, tag
from bdxlake.sources.sinks import read_export, write_export
from bdxlake.sources.tables import load_tables

PERIOD = "Reporting_Period_End_Date"
GRAIN = [UMR, PERIOD]
SCREEN = ["No Flag", "Non_Critical_Flag"]
BASIC = [UMR, PERIOD]
# A wider column choice for the role-restricted exports (duplicates, unknown and blocked names included on purpose).
WIDE = [
    "Coverholder_Name", "TPA_Name", UMR, PERIOD, "Risk_Code", "Section_No", "Lloyds_Cat_Code",
    "Settlement_Currency", "Year_of_Account", "Claim_Reference", "Claim_Status", "Reserve_Indemnity",
    "Total_Incurred", "Patient_Name", "BDX_Key", UMR, "No_Such_Column",
]


def _stored(spark: SparkSession, source: str, name: str, columns: list[str], **options) -> DataFrame:
    """Store an export of active contracts under `name`, one result per source, and read it back."""
    export_id = f"{name}-{tag(source)}"
    with steps_until_stored(spark):
        t, balances = load_tables(spark, source), stored_balances(spark, source)
        write_export(export_rows(t, columns, balances, umr_criteria="Active", **options), export_id)
    return read_export(spark, export_id)


def _admin_export(spark: SparkSession, source: str, export_by: str, group: str, export_id: str) -> DataFrame:
    return _stored(spark, source, export_id, BASIC, export_by=export_by, group_by_selection=group)


def export_by_section_no(spark: SparkSession, source: str) -> DataFrame:
    """Admin export, one file per section number and period; stored under its id."""
    return _admin_export(spark, source, "section_no", "", "export_by_section_no")


def export_by_lloyds_cat_code(spark: SparkSession, source: str) -> DataFrame:
    """Admin export, one file per catastrophe code and period; stored under its id."""
    return _admin_export(spark, source, "lloyds_cat_code", "", "export_by_lloyds_cat_code")


def export_combined(spark: SparkSession, source: str) -> DataFrame:
    """Admin export in combined mode: one file per period, export-wide balances."""
    return _admin_export(spark, source, "", "", "export_combined")


def export_combined_by_broker(spark: SparkSession, source: str) -> DataFrame:
    """Admin export, one file per broker and period, with per-broker balances."""
    return _admin_export(spark, source, "", "Broker", "export_combined_by_broker")


def _screened_export(spark: SparkSession, source: str, export_by: str, group: str, export_id: str) -> DataFrame:
    # Flag-screened admin export of active contracts with the wider column choice.
    return _stored(
        spark, source, export_id, WIDE, flags=SCREEN, flag_grain=GRAIN, export_by=export_by, group_by_selection=group
    )


def export_by_bdx_key(spark, source):
    """Coverholder-prefixed files per full BDX key and period."""
    return _screened_export(spark, source, "umr-risk_code-lloyds_cat_code-section_no-settlement_currency-year_of_account", "", "export_by_bdx_key")


def export_by_umr_rc_cc_sn(spark, source):
    """Coverholder-prefixed files per UMR, risk, catastrophe code, section and period."""
    return _screened_export(spark, source, "umr-risk_code-lloyds_cat_code-section_no", "", "export_by_umr_rc_cc_sn")


def export_by_umr_rc_cc(spark, source):
    """Coverholder-prefixed files per UMR, risk, catastrophe code and period."""
    return _screened_export(spark, source, "umr-risk_code-lloyds_cat_code", "", "export_by_umr_rc_cc")


def export_by_umr_risk_code(spark, source):
    """Coverholder-prefixed files per UMR, risk code and period."""
    return _screened_export(spark, source, "umr-risk_code", "", "export_by_umr_risk_code")


def export_by_umr_cat_code(spark, source):
    """Coverholder-prefixed files per UMR, catastrophe code and period."""
    return _screened_export(spark, source, "umr-lloyds_cat_code", "", "export_by_umr_cat_code")


def export_by_umr(spark, source):
    """Coverholder-prefixed files per UMR and period."""
    return _screened_export(spark, source, "umr", "", "export_by_umr")


def export_by_tpa(spark, source):
    """Files per canonical TPA and period; billing matched on BDX key and TPA."""
    return _screened_export(spark, source, "tpa", "", "export_by_tpa")


def export_by_coverholder(spark, source):
    """Files per canonical coverholder and period; billing matched on BDX key and coverholder."""
    return _screened_export(spark, source, "coverholder", "", "export_by_coverholder")


def export_by_underwriter(spark, source):
    """Files per bridged underwriter and period; billing matched on BDX key and underwriter."""
    return _screened_export(spark, source, "underwriter", "", "export_by_underwriter")


def export_combined_by_underwriter(spark, source):
    """Blank mode grouped by underwriter: files per underwriter and period."""
    return _screened_export(spark, source, "", "Underwriter", "export_combined_by_underwriter")


def export_combined_by_coverholder(spark, source):
    """Blank mode grouped by coverholder: files per coverholder and period."""
    return _screened_export(spark, source, "", "Coverholder", "export_combined_by_coverholder")


def claim_export(spark: SparkSession, source: str) -> DataFrame:
    """Role-restricted export: a coverholder caller (the two roots with the smallest ids),
    flag-screened, one file per coverholder, UMR and period, grouped by underwriter."""
    t = load_tables(spark, source)
    return export_rows(
        t, WIDE, flags=SCREEN, flag_grain=GRAIN, export_by="umr", group_by_selection="Underwriter",
        umr_criteria="Active", role="Coverholder", role_value=smallest_roots(t, "Coverholder", 2),
    )


def write_export_files(spark: SparkSession, source: str) -> DataFrame:
    """The broker-grouped admin export stored for request id 1, laid out by folder and file, read back."""
    t = load_tables(spark, source)
    with steps_until_stored(spark):
        write_export(export_rows(t, BASIC, export_by="", group_by_selection="Broker", umr_criteria="Active"), 1, by_file=True)
    return read_export(spark, 1)


def file_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Rows per file of a flag-screened admin by-UMR export grouped by coverholder, before de-duplication."""
    t = load_tables(spark, source)
    return export_manifest(
        t, BASIC, flags=SCREEN, flag_grain=GRAIN, export_by="umr", group_by_selection="Coverholder",
        umr_criteria="Active",
    )


# ---- the export set and its billing -------------------------------------------------------


def export_set(t) -> DataFrame:
    """Admin export set: claim rows with a period whose stored BDX key is an active register key."""
    contracts = access.contracts_in_scope(t.register, "Active")
    rows = access.claims_in_scope(t.claims, contracts).where(F.col(PERIOD).isNotNull())
    return rows.withColumn("BDX_Key", bdx_key())


def anchor_month_job(spark: SparkSession, source: str) -> DataFrame:
    """The billing anchor month of the admin export."""
    return anchor_month(export_set(load_tables(spark, source)))


def matched_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct export key paired with every billing row it matches."""
    t = load_tables(spark, source)
    return match_transactions(export_set(t), t.billing, "BDX_Key", billing_match("bdx", "BDX_Key"))


def _sums(t) -> DataFrame:
    rows = export_set(t)
    return balance_sums(rows, t.billing, "BDX_Key", billing_match("bdx", "BDX_Key"), anchor_bounds(rows))


def current_month_sum(spark: SparkSession, source: str) -> DataFrame:
    """Per export key, the billed amount within the anchor month."""
    s = _sums(load_tables(spark, source))
    return s.where(F.col("current_rows") > 0).select("export_key", F.col("current_amount").alias("Amount"))


def previous_month_sum(spark: SparkSession, source: str) -> DataFrame:
    """Per export key, the billed amount over all months before the anchor month."""
    s = _sums(load_tables(spark, source))
    return s.where(F.col("previous_rows") > 0).select("export_key", F.col("previous_amount").alias("Amount"))


def export_balances(spark: SparkSession, source: str) -> DataFrame:
    """Both sums repeated on every exported claim row of a key, 0 when nothing matches."""
    t = load_tables(spark, source)
    rows = export_set(t).select("id", "BDX_Key", PERIOD).dropDuplicates(["id"])
    sums = balance_sums(rows, t.billing, "BDX_Key", billing_match("bdx", "BDX_Key"), anchor_bounds(rows))
    return attach_balances(rows, sums, "BDX_Key").select("id", "BDX_Key", "current_month_sum", "previous_month_sum")


# ---- files -----------------------------------------------------------------------------------


def _section_broker_files(claims: DataFrame) -> DataFrame:
    rows = claims.select("id", PERIOD, UMR, "Section_No").dropDuplicates(["id"]).withColumns(
        {"sn": key_parts()["sn"], "Broker": F.coalesce(broker(), F.lit(""))}
    )
    return with_file_names(rows, "sn", "Broker", prefix=False, combined=False)


def export_file_names(spark: SparkSession, source: str) -> DataFrame:
    """Folders and file name of every claim row for a by-section export grouped by broker."""
    rows = _section_broker_files(load_tables(spark, source).claims)
    return rows.select("id", "Reporting_Period_End_Date_Folder", "Group_By_Selection_Folder", "FileName")


def file_numbers_job(spark: SparkSession, source: str) -> DataFrame:
    """Dense file numbers by file name, ignoring folders."""
    return file_numbers(_section_broker_files(load_tables(spark, source).claims))


def distinct_export_rows_job(spark: SparkSession, source: str) -> DataFrame:
    """Claim rows collapsed on the chosen columns UMR, period, status and indemnity reserve."""
    claims = load_tables(spark, source).claims
    return distinct_export_rows(claims, [UMR, PERIOD, "Claim_Status", "Reserve_Indemnity"])


# ---- flags -----------------------------------------------------------------------------------


def claim_integrity_flags(spark: SparkSession, source: str) -> DataFrame:
    """Check results attached to claim rows; unchecked rows drop out."""
    t = load_tables(spark, source)
    return attach_integrity_flags(t.claims, t.checks)


def flag_group_labels(spark: SparkSession, source: str) -> DataFrame:
    """Worst-flag label of every contract-period group of checked claim rows."""
    t = load_tables(spark, source)
    return worst_flag(t.claims, t.checks, GRAIN)


def flag_filter(spark: SparkSession, source: str) -> DataFrame:
    """Claim rows of clean and non-critical groups."""
    t = load_tables(spark, source)
    labels = worst_flag(t.claims, t.checks, GRAIN)
    return filter_by_flags(t.claims, labels, GRAIN, SCREEN).select("id").distinct()


def flag_label_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per period, how many contracts fall under each worst-flag label."""
    t = load_tables(spark, source)
    labels = worst_flag(t.claims, t.checks, GRAIN)
    return labels.groupBy(PERIOD, "Flag").agg(F.count(F.lit(1)).alias("groups"))
