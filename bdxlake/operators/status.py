"""Contract status from claims: reserve and open-claim flags rolled up per BDX key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bdxlake.functions.keys import bdx_key, claim_open_flag, reserve_flag
from bdxlake.functions.text import fold
from bdxlake.sources.tables import REGISTER_COLUMNS


def with_row_flags(claims: DataFrame) -> DataFrame:
    """Add ReserveFlag and ClaimStatusFlag (0/1) to every claim row."""
    return claims.withColumns({"ReserveFlag": reserve_flag(), "ClaimStatusFlag": claim_open_flag()})


def _status(lo: Column, hi: Column) -> Column:
    # Sorted distinct flags joined by ',': min and max of a 0/1 flag say it all.
    return F.when(lo == hi, lo.cast("string")).otherwise(F.lit("0,1"))


def contract_status(claims: DataFrame) -> DataFrame:
    """(bdx_key, reserve_status, claim_status) over every claim row with a UMR.

    One aggregation computes both roll-ups; min/max combine map-side, so
    repeated rows change nothing and a hot key costs no more than any other.
    """
    flagged = claims.select(
        bdx_key().alias("bdx_key"),
        reserve_flag().alias("r"),
        claim_open_flag().alias("c"),
    ).where(F.col("bdx_key").isNotNull())
    return flagged.groupBy("bdx_key").agg(
        _status(F.min("r"), F.max("r")).alias("reserve_status"),
        _status(F.min("c"), F.max("c")).alias("claim_status"),
    )


def displayed(status: Column) -> Column:
    """The page shows '0,1' as '1'."""
    return F.when(status == "0,1", F.lit("1")).otherwise(status)


def attach_contract_status(register: DataFrame, status: DataFrame) -> DataFrame:
    """Register rows joined to their key's status; rows without claims drop out.

    Keys compare ignoring case and trailing spaces. Statuses stay raw here
    ('0,1' kept) so that filters see every value; use `displayed` to show them.
    """
    s = status.select(fold("bdx_key").alias("_sk"), "reserve_status", "claim_status")
    s = s.groupBy("_sk").agg(
        _merge("reserve_status").alias("reserve_status"), _merge("claim_status").alias("claim_status")
    )
    return register.join(s, fold("umr_rc_cc_sn") == F.col("_sk")).select(
        *REGISTER_COLUMNS, "reserve_status", "claim_status"
    )


def _merge(c: str) -> Column:
    # Keys differing only in case fold together; their statuses merge.
    lo = F.min(F.when(F.col(c).startswith("0"), 0).otherwise(1))
    hi = F.max(F.when(F.col(c).endswith("1"), 1).otherwise(0))
    return _status(lo, hi)
