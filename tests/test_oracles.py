"""Every job with reference SQL matches DuckDB over the same tables."""

import decimal
import os

import duckdb
import pytest

from bdxlake.jobs import JOBS
from bdxlake.plans.oracles import ORACLES

TABLES = ["bdx_rows", "bdx_row_updates", "integrity_checks", "billing_entries", "umr_register",
          "party_tree", "party_sections", "export_requests"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    df = JOBS[name](spark, source)
    want = con.execute(ORACLES[name])
    assert len(df.columns) == len(want.description)
    assert rows_of(df.collect()) == rows_of(want.fetchall())
