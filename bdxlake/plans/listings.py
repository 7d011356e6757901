"""What changed between claims listings: reserves, gaps and reports to send again.

A listing is what one contract reported for one period. Each job is a function
of (spark, source folder).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bdxlake.functions.keys import TESTED_RESERVES, UMR
from bdxlake.functions.text import blank_to_zero, filled, fold
from bdxlake.sources.ingest import newest_versions
from bdxlake.sources.tables import CLAIM_COLUMNS, load_tables

PERIOD = "Reporting_Period_End_Date"
MONEY = "decimal(28,2)"


def reserve_movement(spark: SparkSession, source: str) -> DataFrame:
    """Per contract, currency and period: how reserves moved since the listing before.

    opening + new + changed - dropped = closing. Reserves of claims that the
    listing no longer names count as dropped. Rows without a contract, claim
    reference or period are left out, and re-delivered rows count once.
    """
    rows = (
        load_tables(spark, source)
        .claims.where(filled(UMR) & filled("Claim_Reference") & F.col(PERIOD).isNotNull())
        .select("id", UMR, "Settlement_Currency", "Claim_Reference", PERIOD, *TESTED_RESERVES)
        .dropDuplicates(["id"])
    )
    reserve = sum((F.coalesce(F.col(c).cast(MONEY), F.lit(0)) for c in TESTED_RESERVES), F.lit(0))
    contract = [fold(UMR).alias("umr"), fold(blank_to_zero("Settlement_Currency")).alias("currency")]
    claims = rows.groupBy(*contract, PERIOD, fold("Claim_Reference").alias("claim")).agg(
        F.sum(reserve).cast(MONEY).alias("reserve")
    )
    listing = ["umr", "currency", PERIOD]
    # Windows order one contract's periods, then one claim's: neither holds all claims of a large contract.
    periods = Window.partitionBy("umr", "currency").orderBy(PERIOD)
    listings = claims.select(*listing).distinct().withColumns(
        {"earlier": F.lag(PERIOD).over(periods), "later": F.lead(PERIOD).over(periods)}
    )
    one_claim = Window.partitionBy("umr", "currency", "claim").orderBy(PERIOD)
    placed = claims.join(listings, listing).withColumns(
        {
            "known": F.coalesce(F.lag(PERIOD).over(one_claim) == F.col("earlier"), F.lit(False)),
            "before": F.lag("reserve").over(one_claim),
            "stays": F.coalesce(F.lead(PERIOD).over(one_claim) == F.col("later"), F.lit(False)),
        }
    )

    def entry(period: str, **amounts: Column) -> Column:
        names = ["opening", "new", "changed", "dropped", "closing"]
        money = [amounts.get(n, F.lit(0)).cast(MONEY).alias(n) for n in names]
        return F.struct(F.col(period).alias(PERIOD), *money, amounts.get("gone", F.lit(0)).cast("long").alias("gone"))

    now = F.col("reserve")
    here = entry(
        PERIOD,
        new=F.when(~F.col("known"), now).otherwise(0),
        changed=F.when(F.col("known"), now - F.col("before")).otherwise(0),
        closing=now,
    )
    lost = ~F.col("stays")
    following = entry("later", opening=now, dropped=F.when(lost, now).otherwise(0), gone=lost.cast("int"))
    entries = placed.select("umr", "currency", F.explode(F.array(here, following)).alias("e")).select("umr", "currency", "e.*")

    def total(name: str) -> Column:
        return F.sum(name).cast(MONEY).alias(f"{name}_reserve")

    return (
        entries.where(F.col(PERIOD).isNotNull())
        .groupBy(*listing)
        .agg(*map(total, ["opening", "new", "changed", "dropped", "closing"]), F.sum("gone").alias("dropped_claims"))
    )


def missing_listings(spark: SparkSession, source: str) -> DataFrame:
    """Runs of months in which an active contract sent no listing.

    A contract owes one for every month from its first listed month, or from
    the first month of any contract if it never sent one, to the latest month
    of any contract.
    """
    t = load_tables(spark, source)
    # Months are counted from year 0, so neighbours differ by one.
    month = F.year(PERIOD) * 12 + F.month(PERIOD) - 1
    listed = t.claims.where(filled(UMR)).select(fold(UMR).alias("umr"), month.alias("month"))
    listed = listed.where(F.col("month").isNotNull()).distinct()
    span = listed.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    active = t.register.where(F.col("bdx_status") & filled("umr")).select(fold("umr").alias("umr")).distinct()
    known = active.join(listed, "umr", "left").withColumn("span", span)
    known = known.withColumn("at", F.coalesce("month", F.col("span.first") - 1))
    following = F.lead("at").over(Window.partitionBy("umr").orderBy("at"))
    gaps = known.withColumn("next", F.coalesce(following, F.col("span.last") + 1)).where("next - at > 1")

    def first_day(months: Column) -> Column:
        return F.make_date(F.floor(months / 12).cast("int"), (months % 12 + 1).cast("int"), F.lit(1))

    return gaps.select(
        "umr",
        first_day(F.col("at") + 1).alias("first_missing"),
        first_day(F.col("next") - 1).alias("last_missing"),
        (F.col("next") - F.col("at") - 1).cast("int").alias("months"),
        first_day(F.col("month")).alias("last_listed"),
    )


def reports_to_reissue(spark: SparkSession, source: str) -> DataFrame:
    """Reports (contract and period) whose rows the corrections feed changed, added or took away.

    Only the newest correction of a row counts, and only if it is not older
    than the row. Claims are cut down to the corrected ids before anything
    else happens to them.
    """
    t = load_tables(spark, source)
    after = newest_versions(None, t.updates)
    before = t.claims.join(t.updates.select("id"), "id", "left_semi").dropDuplicates(["id"])

    def version(rows: DataFrame, name: str) -> DataFrame:
        named = filled(UMR) & F.col(PERIOD).isNotNull()
        report = F.when(named, F.struct(fold(UMR).alias("umr"), F.col(PERIOD)))
        content = F.struct(*[c for c in CLAIM_COLUMNS if c != "modified_on"])
        return rows.select("id", report.alias(f"{name}_report"), content.alias(name), F.col("modified_on").alias(f"{name}_on"))

    pairs = version(after, "new").join(version(before, "old"), "id", "left")
    pairs = pairs.where(F.col("old_on").isNull() | (F.col("new_on") >= F.col("old_on")))
    same = F.col("old_report").eqNullSafe(F.col("new_report"))

    def entry(report: str, kind: str) -> Column:
        return F.struct(F.col(report).alias("report"), F.lit(kind).alias("kind"))

    moved = F.array(entry("old_report", "removed"), entry("new_report", "added"))
    changed = F.when(~F.col("old").eqNullSafe(F.col("new")), F.array(entry("new_report", "changed")))
    entries = pairs.select(F.explode(F.when(same, changed).otherwise(moved)).alias("e")).where("e.report is not null")
    counts = [F.count_if(F.col("e.kind") == k).alias(f"{k}_rows") for k in ("changed", "added", "removed")]
    return entries.groupBy(F.col("e.report.umr").alias("umr"), F.col(f"e.report.{PERIOD}").alias(PERIOD)).agg(*counts)
