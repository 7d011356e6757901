"""Billing balances of an export: anchor month, key matching and the two sums.

Billing is pre-aggregated to one row per match key before it meets the
export keys, so a contract holding a tenth of all postings is summed
map-side instead of being shuffled row by row into one join task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bdxlake.functions.text import blank_to_zero, fold

FAR_FUTURE = "2099-01-01"


def anchor_month(rows: DataFrame) -> DataFrame:
    """One row (anchor_start, anchor_end): the month of the latest period, and the next month.

    With no period, both come from 2099-01-01.
    """
    latest = F.coalesce(F.max("Reporting_Period_End_Date"), F.lit(FAR_FUTURE).cast("date"))
    start = F.trunc(latest, "MM")
    return rows.agg(start.alias("anchor_start")).select(
        "anchor_start", F.add_months("anchor_start", 1).alias("anchor_end")
    )


def anchor_bounds(rows: DataFrame) -> tuple[Column, Column]:
    """The anchor month as columns over one scalar subquery, evaluated once per query."""
    start = anchor_month(rows).select("anchor_start").scalar()
    return start, F.add_months(start, 1)


@dataclass(frozen=True)
class Match:
    """How export rows find their billing rows: pairs of (export side, billing side) expressions."""

    export_side: tuple[Column, ...]
    billing_side: tuple[Column, ...]


def _bk(*parts: Column) -> Column:
    out = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit("_"))
        out.append(p)
    return F.concat(*out)


#: The billing columns that make up each computed key.
_COMPUTED = {
    "umr_rc_cc_sn": ("umr", "risk_code", "cat_code", "section_no"),
    "umr_rc_cc": ("umr", "risk_code", "cat_code"),
    "umr_rc": ("umr", "risk_code"),
    "umr_cc": ("umr", "cat_code"),
    "umr": ("umr",),
}


def billing_match(kind: str, key: str) -> Match:
    """The join condition of one export mode, by `kind`, for export key column `key`."""
    def part(column: str) -> Column:
        return F.col(column) if column == "umr" else blank_to_zero(column)

    if kind == "bdx":
        pairs = [("BDX_Key", "bdx_key")]
    elif kind == "computed":
        pairs = [(key, _bk(*map(part, _COMPUTED[key])))]
    elif kind == "umr_sn":
        pairs = [("Unique_Market_Reference_UMR", "umr"), ("sn", part("section_no"))]
    elif kind == "umr_cc":
        pairs = [("Unique_Market_Reference_UMR", "umr"), ("cc", part("cat_code"))]
    elif kind in ("tpa", "coverholder", "underwriter"):
        pairs = [("BDX_Key", "bdx_key"), (key, kind)]
    else:
        raise ValueError(f"unknown billing match: {kind!r}")
    return Match(tuple(fold(p[0]) for p in pairs), tuple(fold(p[1]) for p in pairs))


def export_pairs(rows: DataFrame, key: str, match: Match) -> DataFrame:
    """Distinct (export key, match values) of the export, so claim rows never multiply amounts."""
    return rows.select(
        F.col(key).alias("_key"), *[e.alias(f"_m{i}") for i, e in enumerate(match.export_side)]
    ).distinct()


def match_transactions(rows: DataFrame, billing: DataFrame, key: str, match: Match) -> DataFrame:
    """(export_key, txn_id, reporting_period_end_date, amount): every billing row each key matches."""
    pairs = export_pairs(rows, key, match)
    b = billing.select(
        "txn_id", "reporting_period_end_date", "amount",
        *[e.alias(f"_m{i}") for i, e in enumerate(match.billing_side)],
    )
    on = [f"_m{i}" for i in range(len(match.export_side))]
    return pairs.join(b, on).select(
        F.col("_key").alias("export_key"), "txn_id", "reporting_period_end_date", "amount"
    )


def balance_sums(rows: DataFrame, billing: DataFrame, key: str, match: Match, anchor: tuple[Column, Column]) -> DataFrame:
    """(export_key, current_amount, previous_amount, current_rows, previous_rows) per export key.

    current: billing periods in the anchor month [A, B); previous: every period
    before A (cumulative). Sums are NULL when only NULL amounts matched.
    """
    a, b = anchor
    period = F.col("reporting_period_end_date")
    in_cur = (period >= a) & (period < b)
    before = period < a
    on = [f"_m{i}" for i in range(len(match.export_side))]
    pre = (
        billing.where(period < b)
        .select(period, "amount", *[e.alias(f"_m{i}") for i, e in enumerate(match.billing_side)])
        .groupBy(*on)
        .agg(
            F.sum(F.when(in_cur, F.col("amount"))).alias("_cur"),
            F.sum(F.when(before, F.col("amount"))).alias("_prev"),
            F.count(F.when(in_cur, F.lit(1))).alias("_ncur"),
            F.count(F.when(before, F.lit(1))).alias("_nprev"),
        )
    )
    pairs = export_pairs(rows, key, match)
    return (
        pairs.join(pre, on)
        .groupBy(F.col("_key").alias("export_key"))
        .agg(
            F.sum("_cur").cast("decimal(28,2)").alias("current_amount"),
            F.sum("_prev").cast("decimal(28,2)").alias("previous_amount"),
            F.sum("_ncur").alias("current_rows"),
            F.sum("_nprev").alias("previous_rows"),
        )
    )


def monthly_balances(billing: DataFrame, matches: Mapping[str, Match]) -> DataFrame:
    """Billed amounts per match key and month, with the total to date, for several ways of matching at once.

    Returns (kind, match, month, next_month, amount, to_date), `kind` being
    the name in `matches` and `match` the joined billing-side values. A row
    holds from its month until `next_month` (NULL for the latest), so any
    month's balance is one row. Postings without a match value or period are
    left out; they are summed before anything is shuffled.
    """
    sides = [F.struct(F.lit(kind).alias("kind"), match_text(m.billing_side).alias("match")) for kind, m in matches.items()]
    postings = billing.where(F.col("reporting_period_end_date").isNotNull()).select(
        F.trunc("reporting_period_end_date", "MM").alias("month"), "amount", F.explode(F.array(*sides)).alias("side")
    )
    monthly = (
        postings.where(F.col("side.match").isNotNull())
        .groupBy("side.kind", "side.match", "month")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    )
    by_key = Window.partitionBy("kind", "match").orderBy("month")  # a row per month and key
    return monthly.withColumns(
        {"next_month": F.lead("month").over(by_key), "to_date": F.sum("amount").over(by_key).cast("decimal(28,2)")}
    )


def match_text(values: tuple[Column, ...]) -> Column:
    """The match values of one side as one text; NULL if any is."""
    parts = [values[0]]
    for v in values[1:]:
        parts += [F.lit("\x1f"), v]
    return F.concat(*parts)


def balances_at(pairs: DataFrame, balances: DataFrame) -> DataFrame:
    """Per (request_id, export_key), the amount billed in the anchor month and before it.

    `pairs` holds the distinct match values of every export key with their
    export's `anchor` month; each reads one row of `balances`, the one that
    holds in that month.
    """
    held = (F.col("month") <= F.col("anchor")) & F.coalesce(F.col("anchor") < F.col("next_month"), F.lit(True))
    current = F.when(F.col("month") == F.col("anchor"), F.col("amount")).otherwise(0)
    return (
        pairs.join(balances, ["kind", "match"])
        .where(held)
        .groupBy("request_id", "export_key")
        .agg(
            F.sum(current).cast("decimal(28,2)").alias("current_month_sum"),
            F.sum(F.col("to_date") - current).cast("decimal(28,2)").alias("previous_month_sum"),
        )
    )


def attach_balances(rows: DataFrame, sums: DataFrame, key: str, single_key: bool = False) -> DataFrame:
    """Repeat both sums on every row of an export key; 0 when unmatched or the key is NULL.

    With `single_key` (combined mode: one key for the whole export) the sums
    are one row, so they are broadcast rather than shuffling every export
    row to the one task that owns the key.
    """
    s = sums.select(
        F.col("export_key").alias("_ek"),
        F.col("current_amount").alias("_cm"),
        F.col("previous_amount").alias("_pm"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    if single_key:
        s = F.broadcast(s)
    return (
        rows.join(s, F.col(key) == F.col("_ek"), "left")
        .withColumn("current_month_sum", F.coalesce(F.col("_cm"), zero))
        .withColumn("previous_month_sum", F.coalesce(F.col("_pm"), zero))
        .drop("_ek", "_cm", "_pm")
    )
