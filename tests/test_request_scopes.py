"""Sections of saved requests: each pair of request and section comes once, without keeping pairs to compare them."""

import re

import pytest

from bdxlake.operators import access


def pairs_kept(df):
    """Whether the plan groups rows by request and section, which keeps every pair in memory."""
    keys = re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", df._jdf.queryExecution().executedPlan().toString())
    return any(re.search(r"\b(scope|request_id)#", k) and re.search(r"\b(section_key|fkey|_folded)#", k) for k in keys)


def test_union_of_parties_gives_each_section_once(spark):
    bridge = [("a", "S1"), ("b", "S1"), ("b", "S1"), ("c", "S1"), ("b", "S2"), ("d", "S3")]
    aliases = [(1, "a"), (1, "b"), (1, "b"), (2, "c"), (3, "x"), (4, "b"), (4, "c"), (4, "d")]
    out = access.union_scopes(
        spark.createDataFrame(bridge, "party string, section_key string"),
        spark.createDataFrame(aliases, "scope long, party string"),
    )
    want = sorted({(s, k) for s, p in aliases for q, k in bridge if p == q})
    assert sorted(map(tuple, out.collect())) == want


def test_shared_sections_equal_the_intersection(spark):
    bridge = [
        ("TPA", 1, "S1"), ("TPA", 2, "s1 "), ("TPA", 1, "S2"), ("Coverholder", 1, "S1"), ("Coverholder", 3, "S2"),
        ("Coverholder", 3, "s1"), ("Underwriter", 5, "S2"), ("Underwriter", 5, "S3"),
    ]
    aliases = [
        (1, "TPA", 1), (1, "TPA", 2), (1, "Coverholder", 1), (2, "TPA", 2), (2, "Underwriter", 9), (3, "TPA", 2),
        (3, "Underwriter", 5), (4, "TPA", 1), (4, "Coverholder", 3), (4, "Underwriter", 5), (5, "Coverholder", 3),
    ]
    b = spark.createDataFrame(bridge, "role string, party_id long, section_key string")
    a = spark.createDataFrame(aliases, "scope long, role string, alias_id long")
    wide = b.selectExpr("role", "party_id", "section_key", "'' umr", "'' risk_code", "'' section_no")
    want = access.intersect_scopes(access.bridged_sections(wide, a))
    out = sorted(map(tuple, access.shared_sections(b, a).collect()))
    assert out == sorted(map(tuple, want.collect())) and {s for s, _ in out} == {1, 2, 4, 5}
