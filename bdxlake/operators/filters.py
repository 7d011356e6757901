"""Filters on the register and claims, search, paging and one-row-per-key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bdxlake.functions.text import fold, like_to_regex

STATUS_OPTIONS = {"ACTIVE": [True], "INACTIVE": [False], "ALL": [True, False]}
OPEN_OPTIONS = {"TRUE": ["1", "0,1"], "FALSE": ["0"], "ALL": ["0", "1", "0,1"]}


def _option(value: str | None, table: dict, what: str) -> list:
    key = (value or "").rstrip().upper()
    if key not in table:
        raise ValueError(f"unknown {what}: {value!r}")
    return table[key]


def filter_contract_status(
    contracts: DataFrame, umr_criteria: str | None = "Active", fcp_status: str | None = None
) -> DataFrame:
    """'Active', 'Inactive' or 'All' on bdx_status (and fcp_status if given); NULL never passes."""
    out = contracts.where(F.col("bdx_status").isin(_option(umr_criteria, STATUS_OPTIONS, "contract status")))
    if fcp_status is not None:
        out = out.where(F.col("fcp_status").isin(_option(fcp_status, STATUS_OPTIONS, "FCP status")))
    return out


def filter_umrs(df: DataFrame, umrs: Sequence[str] | None, column: str) -> DataFrame:
    """Keep rows whose UMR is listed (ignoring case, trailing spaces); None means no filter."""
    if umrs is None:
        return df
    wanted = sorted({u.rstrip().upper() for u in umrs if u is not None})
    if not wanted:
        return df.where(F.lit(False))
    return df.where(fold(column).isin(wanted))


def filter_periods(claims: DataFrame, dates: Sequence[date | str] | None) -> DataFrame:
    """Keep claim rows of the listed reporting periods; NULL periods never match, nor do items that are no date."""
    if dates is None:
        return claims
    wanted = [F.lit(d).try_cast("date") for d in dates]
    if not wanted:
        return claims.where(F.lit(False))
    return claims.where(F.col("Reporting_Period_End_Date").isin(wanted))


def ordered_range(text_or_pair) -> tuple[date, date]:
    """Start and end of a range given as 'd1,d2' text or a pair, in either order."""
    if isinstance(text_or_pair, str):
        parts = [p.strip() for p in text_or_pair.split(",") if p.strip()]
    else:
        parts = list(text_or_pair)
    dates = sorted(date.fromisoformat(str(p)) for p in parts)
    if len(dates) < 2:
        raise ValueError(f"a date range needs two dates: {text_or_pair!r}")
    return dates[0], dates[1]


def filter_date_range(df: DataFrame, column: str, start: date, end: date) -> DataFrame:
    """Inclusive range on the calendar date of `column`; of a list of dates, one in the range will do.

    Written as a half-open timestamp range so the bounds push into the scan.
    """
    c = F.col(column)
    lo = F.lit(start).cast("date")
    hi = F.date_add(F.lit(end).cast("date"), 1)
    kind = dict(df.dtypes)[column]
    if kind == "array<date>":
        return df.where(F.exists(c, lambda day: (day >= lo) & (day < hi)))
    if kind == "date":
        return df.where((c >= lo) & (c < hi))
    return df.where((c >= lo.cast("timestamp_ntz")) & (c < hi.cast("timestamp_ntz")))


def filter_open_status(df: DataFrame, reserve: str | None = "All", claim_status: str | None = "All") -> DataFrame:
    """'True' keeps '1' and '0,1', 'False' keeps '0', 'All' keeps all three."""
    df = df.where(F.col("reserve_status").isin(_option(reserve, OPEN_OPTIONS, "reserve option")))
    return df.where(F.col("claim_status").isin(_option(claim_status, OPEN_OPTIONS, "claim option")))


def search_contracts(contracts: DataFrame, text: str | None) -> DataFrame:
    """LIKE '%text%' on UMR, risk code, section or catastrophe code, keeping wildcards.

    The text is turned into an escaped regex and passed as a literal, never
    spliced into SQL. None means no search.
    """
    if text is None:
        return contracts
    rx = like_to_regex(text)
    hit = None
    for c in ["umr", "risk_code", "section_no", "cat_code"]:
        t = F.coalesce(F.col(c).rlike(rx), F.lit(False))
        hit = t if hit is None else (hit | t)
    return contracts.where(hit)


def one_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per key; with no order, identical copies collapse by dropDuplicates."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _sort_keys(df: DataFrame, sort: Sequence[tuple[str, str]]) -> list[tuple[str, bool]]:
    """(column, descending) of validated (column, direction) pairs."""
    keys = []
    for column, direction in sort:
        if column not in df.columns:
            raise ValueError(f"unknown sort column: {column!r}")
        d = direction.strip().lower()
        if d not in ("asc", "desc"):
            raise ValueError(f"unknown sort direction: {direction!r}")
        keys.append((column, d == "desc"))
    return keys


def _sort_value(df: DataFrame, column: str, value: Column) -> Column:
    """How a value of `column` sorts: text ignoring case and trailing spaces."""
    return fold(value) if isinstance(df.schema[column].dataType, StringType) else value


def _ordered(df: DataFrame, keys: Sequence[tuple[str, bool]], tie: str) -> DataFrame:
    """NULL sorts below every value."""
    values = [(_sort_value(df, c, F.col(c)), down) for c, down in keys]
    return df.orderBy(*[v.desc_nulls_last() if down else v.asc_nulls_first() for v, down in values], F.col(tie).asc())


def sort_and_page(df: DataFrame, sort: Sequence[tuple[str, str]], page: int, page_size: int, tie: str = "id") -> DataFrame:
    """A 1-based page of `df` ordered by validated (column, direction) pairs, then `tie`.

    Text sorts ignoring case and trailing spaces.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    out = _ordered(df, _sort_keys(df, sort), tie)
    if page > 1:
        out = out.offset((page - 1) * page_size)
    return out.limit(page_size)


def page_after(
    df: DataFrame, sort: Sequence[tuple[str, str]], last: Mapping[str, object] | None, page_size: int, tie: str = "id"
) -> DataFrame:
    """The rows that follow `last`, the last row of the page before, in the order of `sort_and_page`.

    `last` needs the sort columns and `tie`; None gives the first page. Every
    page costs the same however far down it lies, and rows that come or go
    on earlier pages neither repeat nor hide any.
    """
    if page_size < 1:
        raise ValueError("page_size starts at 1")
    keys = _sort_keys(df, sort)
    if last is not None:
        level, after = F.lit(True), F.lit(False)
        for column, down in keys:
            kind = df.schema[column].dataType
            here, seen = (_sort_value(df, column, v) for v in (F.col(column), F.lit(last[column]).cast(kind)))
            lower, upper = (here, seen) if down else (seen, here)
            beyond = F.coalesce(upper > lower, upper.isNotNull() & lower.isNull())
            after, level = after | (level & beyond), level & here.eqNullSafe(seen)
        df = df.where(after | (level & (F.col(tie) > F.lit(last[tie]))))
    return _ordered(df, keys, tie).limit(page_size)


def total_records(df: DataFrame) -> DataFrame:
    """One row: the number of rows before paging."""
    return df.agg(F.count(F.lit(1)).alias("TotalRecords"))
