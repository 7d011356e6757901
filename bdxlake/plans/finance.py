"""What listings say was paid, reserved and incurred, against billing and against earlier listings.

Each job is a function of (spark, source folder). Re-delivered claim rows
count once. Windows run over sums per period, so none holds the rows of a
large contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bdxlake.functions.keys import TESTED_RESERVES, UMR, bdx_key, broker, claim_open_flag
from bdxlake.functions.text import blank_to_zero, filled, fold
from bdxlake.sources.tables import load_tables

PERIOD = "Reporting_Period_End_Date"
MONEY = "decimal(28,2)"
PAID = {"indemnity": "Indemnity", "fees": "Fees"}


def _amount(*columns: str) -> Column:
    """The sum of money columns in a row, NULL as 0."""
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0)).cast(MONEY)


def _total(column: Column | str) -> Column:
    return F.sum(column).cast(MONEY)


def _named_claims(claims: DataFrame, *columns: str) -> DataFrame:
    """Claim rows, each id once, with umr, currency and claim reference in their comparison form.

    Rows without a contract, claim reference or period are left out.
    """
    named = claims.where(filled(UMR) & filled("Claim_Reference") & F.col(PERIOD).isNotNull())
    return named.select(
        "id",
        fold(UMR).alias("umr"),
        fold(blank_to_zero("Settlement_Currency")).alias("currency"),
        fold("Claim_Reference").alias("claim_reference"),
        PERIOD,
        *columns,
    ).dropDuplicates(["id"])


def paid_against_billed(spark: SparkSession, source: str) -> DataFrame:
    """Per BDX key and month, payments in the claims listings against billing, with running totals of both.

    A month is listed if either side has a row in it. Postings repeated in
    the billing table count each time, as they do in exports.
    """
    t = load_tables(spark, source)
    nothing = F.lit(0).cast(MONEY)
    paid = (
        t.claims.where(filled(UMR) & F.col(PERIOD).isNotNull())
        .select("id", fold(bdx_key()).alias("bdx_key"), F.trunc(PERIOD, "month").alias("month"),
                _amount(*[f"Paid_This_Month_{name}" for name in PAID.values()]).alias("paid"))
        .dropDuplicates(["id"])
        .select("bdx_key", "month", "paid", nothing.alias("billed"))
    )
    billed = t.billing.where(filled("bdx_key") & F.col("reporting_period_end_date").isNotNull()).select(
        fold("bdx_key").alias("bdx_key"),
        F.trunc("reporting_period_end_date", "month").alias("month"),
        nothing.alias("paid"),
        _amount("amount").alias("billed"),
    )
    months = paid.unionByName(billed).groupBy("bdx_key", "month").agg(*[_total(c).alias(c) for c in ("paid", "billed")])
    so_far = Window.partitionBy("bdx_key").orderBy("month")
    running = months.withColumns({f"{c}_to_date": F.sum(c).over(so_far).cast(MONEY) for c in ("paid", "billed")})
    return running.withColumn("difference", (F.col("paid_to_date") - F.col("billed_to_date")).cast(MONEY))


def paid_carry_forward_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Claims whose earlier payments do not follow from the claim's listing before.

    What a listing calls previously paid should be what the one before called
    previously paid plus what it paid. The differences are given per claim
    and period, where there are any.
    """
    paid = [f"{when}_{name}" for when in ("Previously_Paid", "Paid_This_Month") for name in PAID.values()]
    claim = ["umr", "currency", "claim_reference"]
    rows = _named_claims(load_tables(spark, source).claims, *paid)
    periods = rows.groupBy(*claim, PERIOD).agg(*[_total(_amount(c)).alias(c) for c in paid])
    one_claim = Window.partitionBy(*claim).orderBy(PERIOD)

    def difference(name: str) -> Column:
        due = F.lag(F.col(f"Previously_Paid_{name}") + F.col(f"Paid_This_Month_{name}")).over(one_claim)
        return (F.col(f"Previously_Paid_{name}") - due).cast(MONEY)

    compared = periods.select(
        *claim, PERIOD, F.lag(PERIOD).over(one_claim).alias("previous_period"),
        *[difference(name).alias(f"{kind}_difference") for kind, name in PAID.items()],
    )
    # A claim's first period has no difference, only NULL.
    return compared.where("indemnity_difference <> 0 or fees_difference <> 0")


def portfolio_position(spark: SparkSession, source: str) -> DataFrame:
    """Claims, open claims, reserves and incurred of every contract as last listed, with subtotals.

    A claim stands as in its own latest period. Subtotals have no umr (per
    currency and broker) or neither umr nor broker (per currency).
    """
    rows = _named_claims(load_tables(spark, source).claims, "Claim_Status", *TESTED_RESERVES, "Total_Incurred")
    periods = rows.groupBy("currency", "umr", "claim_reference", PERIOD).agg(
        F.max(claim_open_flag()).alias("open"),
        _total(_amount(*TESTED_RESERVES)).alias("reserve"),
        _total(_amount("Total_Incurred")).alias("incurred"),
    )
    latest = F.max(PERIOD).over(Window.partitionBy("umr", "claim_reference"))
    claims = periods.withColumn("latest", latest).where(F.col(PERIOD) == F.col("latest"))
    contracts = claims.groupBy("currency", "umr").agg(
        F.count("*").alias("claims"), F.sum("open").alias("open_claims"),
        *[_total(c).alias(c) for c in ("reserve", "incurred")],
    )
    levels = [["currency", "broker", "umr"], ["currency", "broker"], ["currency"]]
    return contracts.withColumn("broker", broker("umr")).groupingSets(levels, "currency", "broker", "umr").agg(
        *[F.sum(c).alias(c) for c in ("claims", "open_claims")], *[_total(c).alias(c) for c in ("reserve", "incurred")]
    )
