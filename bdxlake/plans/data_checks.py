"""Data checks and operations views over the loaded tables, each a function of (spark, source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from bdxlake.functions.keys import UMR, bdx_key, broker, section_key
from bdxlake.functions.text import fold
from bdxlake.sources.tables import load_tables

PERIOD = "Reporting_Period_End_Date"


def stored_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Claim rows whose stored section or BDX key disagrees with the keys of their columns."""
    claims = load_tables(spark, source).claims
    rows = claims.select(
        "id", "UMR_Risk_Section", section_key().alias("section_key"),
        "UMR_Risk_Cat_Section", bdx_key().alias("bdx_key"),
    )
    same = F.col("UMR_Risk_Section").eqNullSafe(F.col("section_key")) & F.col("UMR_Risk_Cat_Section").eqNullSafe(
        F.col("bdx_key")
    )
    return rows.where(~same).dropDuplicates(["id"])


def unregistered_claim_keys(spark: SparkSession, source: str) -> DataFrame:
    """Stored BDX keys of claim rows that match no register row."""
    t = load_tables(spark, source)
    registered = t.register.select(fold("umr_rc_cc_sn").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    rows = t.claims.where(F.col("UMR_Risk_Cat_Section").isNotNull()).join(
        registered, fold("UMR_Risk_Cat_Section") == F.col("_k"), "left_anti"
    )
    return rows.groupBy("UMR_Risk_Cat_Section").agg(
        F.count_distinct("id").alias("rows"), F.count_distinct(PERIOD).alias("periods")
    )


def party_reference_check(spark: SparkSession, source: str) -> DataFrame:
    """Bridged parties that do not exist, or whose parent does not exist."""
    t = load_tables(spark, source)
    bridged = t.bridge.groupBy("role", "party_id").agg(F.count_distinct("section_key").alias("sections"))
    party = t.parties.select("role", F.col("id").alias("party_id"), F.col("parent_id").alias("_pid"), F.lit(True).alias("_known"))
    parent = t.parties.select("role", F.col("id").alias("_pid"), F.lit(True).alias("_parent_known"))
    rows = bridged.join(party, ["role", "party_id"], "left").join(parent, ["role", "_pid"], "left")
    issue = (
        F.when(F.col("_known").isNull(), F.lit("unknown_party"))
        .when(F.col("_pid").isNotNull() & F.col("_parent_known").isNull(), F.lit("missing_parent"))
    )
    return rows.select("role", "party_id", issue.alias("issue"), "sections").where(F.col("issue").isNotNull()).distinct()


def redelivered_claim_rows(spark: SparkSession, source: str) -> DataFrame:
    """Per UMR, how many loaded rows are re-delivered copies."""
    claims = load_tables(spark, source).claims
    per = claims.groupBy(UMR).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))
    return per.withColumn("copies", F.col("rows") - F.col("ids")).where(F.col("copies") > 0)


def late_claim_rows(spark: SparkSession, source: str) -> DataFrame:
    """Per period, claim rows loaded more than 60 days after the period ended."""
    claims = load_tables(spark, source).claims
    rows = claims.where(F.col(PERIOD).isNotNull()).select("id", PERIOD, "modified_on").dropDuplicates(["id"])
    delay = F.datediff(F.to_date("modified_on"), F.col(PERIOD))
    return rows.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > 60, F.lit(1))).alias("late"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def unchecked_claim_rows(spark: SparkSession, source: str) -> DataFrame:
    """Per UMR, claim rows that no data-quality check names."""
    t = load_tables(spark, source)
    checked = t.checks.select(F.col("data_row_id").alias("id"), F.lit(True).alias("_checked")).distinct()
    rows = t.claims.select(UMR, "id").distinct().join(checked, "id", "left")
    return rows.groupBy(UMR).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_checked").isNull(), F.lit(1))).alias("unchecked")
    )


def billing_without_claims(spark: SparkSession, source: str) -> DataFrame:
    """Billing keys that match no claim row's BDX key."""
    t = load_tables(spark, source)
    claim_keys = t.claims.select(F.upper(bdx_key()).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    billed = t.billing.where(F.col("bdx_key").isNotNull()).select(fold("bdx_key").alias("bdx_key"), "amount")
    orphan = billed.join(claim_keys, F.col("bdx_key") == F.col("_k"), "left_anti")
    return orphan.groupBy("bdx_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )


def integrity_rule_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per period and rule, how many distinct claim rows fail it."""
    t = load_tables(spark, source)
    fails = t.checks.select(F.col("data_row_id").alias("id"), F.explode("failed_rules").alias("rule")).distinct()
    rows = t.claims.select("id", PERIOD).distinct()
    return fails.join(rows, "id").groupBy(PERIOD, "rule").agg(F.count_distinct("id").alias("failures"))


def broker_claim_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per broker, distinct UMRs, claims and claim rows."""
    claims = load_tables(spark, source).claims
    return claims.groupBy(broker().alias("Broker")).agg(
        F.count_distinct(UMR).alias("umrs"),
        F.count_distinct("Claim_Reference").alias("claims"),
        F.count_distinct("id").alias("rows"),
    )


def approx_claims_per_umr(spark: SparkSession, source: str) -> DataFrame:
    """Per UMR, a HyperLogLog++ estimate of distinct claims (1% relative standard error) and exact rows."""
    claims = load_tables(spark, source).claims.where(F.col(UMR).isNotNull())
    # Copies go first: next to an exact distinct count, Spark would keep a sketch for every single row.
    rows = claims.select(UMR, "id", "Claim_Reference").dropDuplicates([UMR, "id"])
    return rows.groupBy(UMR).agg(
        F.approx_count_distinct("Claim_Reference", rsd=0.01).cast("double").alias("claims_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def billing_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Per reporting year, approximate median and 95th percentile of billed amounts."""
    billing = load_tables(spark, source).billing.where(
        F.col("reporting_period_end_date").isNotNull() & F.col("amount").isNotNull()
    )
    q = F.percentile_approx("amount", [0.5, 0.95], 10000)
    return billing.groupBy(F.year("reporting_period_end_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "year", "n",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p95"),
    )


def monthly_billing_balances(spark: SparkSession, source: str) -> DataFrame:
    """Per BDX key and period: billed amount, running total to date and number of postings.

    Postings are summed per key and period first; the running total is a
    window over the few periods of one key.
    """
    return running_balances(monthly_amounts(load_tables(spark, source).billing))


def monthly_amounts(billing: DataFrame) -> DataFrame:
    """Billed amount and number of postings per BDX key and period."""
    return (
        billing.where(F.col("bdx_key").isNotNull() & F.col("reporting_period_end_date").isNotNull())
        .groupBy(fold("bdx_key").alias("bdx_key"), "reporting_period_end_date")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("month_amount"),
            F.count(F.lit(1)).alias("entries"),
        )
    )


def running_balances(monthly: DataFrame) -> DataFrame:
    """Monthly amounts with the running total of their key."""
    w = Window.partitionBy("bdx_key").orderBy("reporting_period_end_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "bdx_key", "reporting_period_end_date", "month_amount",
        F.sum("month_amount").over(w).cast("decimal(28,2)").alias("running_amount"), "entries",
    )


def critical_flag_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predicted critical-flag probability of unchecked and held-out claim rows.

    The held-out area under the ROC curve is written beside the shared
    folder's other results and logged.
    """
    import json

    from bdxlake.operators.model import critical_flag_model
    from bdxlake.session import area

    t = load_tables(spark, source)
    result = critical_flag_model(t.claims, t.checks)
    spark.createDataFrame([(json.dumps({"held_out_auc": result.held_out_auc}),)], "value string").write.mode(
        "overwrite"
    ).text(area(spark, "critical_flag_model", "metrics"))
    return result.scores


def party_root_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Every party's ultimate root, depth and path status."""
    from bdxlake.operators.hierarchy import resolve_roots

    return resolve_roots(load_tables(spark, source).parties)


def incurred_development(spark: SparkSession, source: str) -> DataFrame:
    """Loss development: total incurred per year of account and months of development.

    Development is the number of months from the start of the year of
    account to the reporting period. Each claim row id counts once; rows
    without a year, period or incurred amount are left out. The sums combine
    map-side, so a hot contract adds work but no single large group.
    """
    claims = load_tables(spark, source).claims
    rows = claims.where(
        F.col("Year_of_Account").isNotNull() & F.col(PERIOD).isNotNull() & F.col("Total_Incurred").isNotNull()
    ).select("id", "Year_of_Account", PERIOD, "Total_Incurred").dropDuplicates(["id"])
    start = F.make_date(F.col("Year_of_Account"), F.lit(1), F.lit(1))
    months = (
        (F.year(PERIOD) - F.year(start)) * 12 + F.month(PERIOD) - F.month(start)
    ).cast("int")
    return rows.groupBy("Year_of_Account", months.alias("development_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Total_Incurred").cast("decimal(28,2)").alias("incurred"),
    )
