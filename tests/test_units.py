"""Building blocks checked against brute force and hand-made odd inputs."""

import os
import random
import re
from datetime import date

import pytest

from bdxlake.functions.ranks import dense_number
from bdxlake.functions.text import blank_to_zero, fold, like_to_regex
from bdxlake.operators.hierarchy import resolve_roots
from bdxlake.operators.requests import (
    explode_request_values,
    export_column_order,
    request_date_ranges,
    request_flag_labels,
    request_validation,
)
from bdxlake.operators.filters import ordered_range, page_after, search_contracts, sort_and_page
from bdxlake.operators.search_index import find_contracts
from bdxlake.session import safe_name
from bdxlake.sources.sinks import read_export, write_export
from bdxlake.sources.tables import PARTY_SCHEMA, REQUEST_SCHEMA, load_tables


def test_blank_to_zero_and_fold(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("0",), ("Ab ",), (" x",)], "v string")
    got = [tuple(r) for r in df.select(blank_to_zero("v"), fold("v")).collect()]
    assert got == [("0", None), ("0", ""), ("0", ""), ("0", "0"), ("Ab ", "AB"), (" x", " X")]


@pytest.mark.parametrize("text", ["gl", "b0[1-4]_7", "100%", "a.b", "x[^ab]y", "[", "_"])
def test_like_to_regex_matches_brute_force(text):
    rx = re.compile(like_to_regex(text).replace("(?is)", ""), re.I | re.S)

    def like(s):
        # Reference matcher: dynamic programming over the LIKE pattern '%text%'.
        pat = "%" + text + "%"
        tokens, i = [], 0
        while i < len(pat):
            if pat[i] == "[" and "]" in pat[i + 1:]:
                j = pat.index("]", i + 1)
                tokens.append(("class", pat[i + 1:j]))
                i = j + 1
                continue
            tokens.append(("any" if pat[i] == "%" else "one" if pat[i] == "_" else "lit", pat[i]))
            i += 1

        def match_class(body, ch):
            neg = body.startswith("^")
            body = body[1:] if neg else body
            hit, k = False, 0
            while k < len(body):
                if k + 2 < len(body) and body[k + 1] == "-":
                    hit |= body[k].lower() <= ch.lower() <= body[k + 2].lower()
                    k += 3
                else:
                    hit |= body[k].lower() == ch.lower()
                    k += 1
            return hit != neg

        memo = {}

        def go(ti, si):
            if (ti, si) in memo:
                return memo[(ti, si)]
            if ti == len(tokens):
                res = si == len(s)
            else:
                kind, val = tokens[ti]
                if kind == "any":
                    res = any(go(ti + 1, k) for k in range(si, len(s) + 1))
                elif si == len(s):
                    res = False
                elif kind == "one":
                    res = go(ti + 1, si + 1)
                elif kind == "class":
                    res = match_class(val, s[si]) and go(ti + 1, si + 1)
                else:
                    res = val.lower() == s[si].lower() and go(ti + 1, si + 1)
            memo[(ti, si)] = res
            return res

        return go(0, 0)

    rnd = random.Random(7)
    alphabet = "abgGlL0123478_%.[]^xy"
    samples = ["GL", "xglx", "B027", "b0x7", "100%", "a.b", "axb", "xzy", "[", "_"]
    samples += ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(300)]
    for s in samples:
        assert bool(rx.match(s)) == like(s), (text, s)


def test_dense_number_matches_sorted_ranks(spark):
    rnd = random.Random(3)
    values = [None] + ["".join(rnd.choice("ab-(_)Z") for _ in range(rnd.randint(0, 5))) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(5)
    got = {r["name"]: r["n"] for r in dense_number(df, "name", "n").collect()}
    distinct = sorted({v for v in values if v is not None})
    want = {None: 1, **{v: i + 2 for i, v in enumerate(distinct)}}
    assert got == want


def test_resolve_roots_with_cycles_and_dangling(spark):
    rows = [("TPA", 1, "Root", None), ("TPA", 2, "Child", 1), ("TPA", 3, "Grandchild", 2),
            ("TPA", 4, "Orphan", 99), ("TPA", 5, "Loop A", 6), ("TPA", 6, "Loop B", 5),
            ("TPA", 7, "Under orphan", 4), ("Coverholder", 1, "Other root", None)]
    out = resolve_roots(spark.createDataFrame(rows, PARTY_SCHEMA))
    got = {(r["role"], r["id"]): (r["root_id"], r["root_name"], r["depth"], r["status"]) for r in out.collect()}
    assert got[("TPA", 1)] == (1, "Root", 0, "ok")
    assert got[("TPA", 3)] == (1, "Root", 2, "ok")
    assert got[("TPA", 4)] == (None, None, 0, "dangling")
    assert got[("TPA", 7)] == (None, None, 1, "dangling")
    assert got[("TPA", 5)][3] == "cycle" and got[("TPA", 6)][3] == "cycle"
    assert got[("Coverholder", 1)] == (1, "Other root", 0, "ok")
    assert len(got) == 8


def _requests(spark, rows):
    full = [(rid, None, role, value, "umr", "", crit, "Lead", params, flags, cols, grain)
            for rid, role, value, crit, params, flags, cols, grain in rows]
    return spark.createDataFrame(full, REQUEST_SCHEMA)


# Saved requests below are made up for the tests, including the broken ones.
ODD_REQUESTS = [
    (1, "admin", None, "Active",
     '[{"name": "TPA_Name", "type": "list", "value": ["A, Inc", " B\\t"]}, {"name": "modified_on", "value": "2024-03-31, ,2023-10-01"}]',
     '[{"name": "Critical_Error_Flag", "value": 1}, {"name": "Non_Critical_Flag", "value": 1}, {"name": "No Flag", "value": 1}]',
     '["Patient_Name", "TPA_Name", "Coverholder_Name", "TPA_Name", "BDX_Key", "Nope"]', '["Unique_Market_Reference_UMR"]'),
    (2, "tpa ", "X", "all",
     '[{"name": "Coverholder_Name", "value": []}, {"name": "modified_on", "value": "2024-01-01"}]',
     "[]", "[]", "[]"),
    (3, "Broker", "", "Sometimes", '[{"name": "TPA_Name", "value": ["A"', "[]", "[]", "[]"),
]


def test_request_parsing(spark):
    req = _requests(spark, ODD_REQUESTS)
    values = sorted(tuple(r) for r in explode_request_values(req).collect())
    assert values == sorted([(1, "TPA_Name", "A, Inc"), (1, "TPA_Name", "B"), (1, "modified_on", "2024-03-31"),
                             (1, "modified_on", ""), (1, "modified_on", "2023-10-01"), (2, "Coverholder_Name", ""),
                             (2, "modified_on", "2024-01-01")])
    ranges = [tuple(r) for r in request_date_ranges(req).collect()]
    assert ranges == [(1, "modified_on", date(2023, 10, 1), date(2024, 3, 31))]
    labels = {r["request_id"]: (r["screened"], list(r["labels"])) for r in request_flag_labels(req).collect()}
    assert labels == {1: (True, ["Critical_Error_Flag", "No Flag", "Non_Critical_Flag"]), 2: (False, []), 3: (False, [])}
    cols = [(r["position"], r["column_name"]) for r in export_column_order(req).where("request_id = 1").orderBy("position").collect()]
    assert cols == [(1, "Coverholder_Name"), (2, "TPA_Name")]
    reasons = sorted(tuple(r) for r in request_validation(req).collect())
    assert reasons == sorted([(2, "one_date_range"), (3, "bad_json"), (3, "unknown_role"),
                              (3, "unknown_umr_criteria")])


def test_ordered_range_and_paging(spark):
    assert ordered_range("2024-03-31,2023-10-01") == (date(2023, 10, 1), date(2024, 3, 31))
    with pytest.raises(ValueError):
        ordered_range("2024-03-31")
    df = spark.createDataFrame([(i, f"u{i % 3}") for i in range(1, 26)], "id long, umr string")
    pages = [sort_and_page(df, [("umr", "asc")], p, 10).collect() for p in (1, 2, 3)]
    ids = [r["id"] for page in pages for r in page]
    assert sorted(ids) == list(range(1, 26)) and len(pages[2]) == 5
    with pytest.raises(ValueError):
        sort_and_page(df, [("id; drop table", "asc")], 1, 10)


@pytest.mark.parametrize("order", [[("a", "asc"), ("n", "desc")], [("a", "desc"), ("n", "asc")], []])
def test_pages_continued_from_the_last_row_equal_numbered_pages(spark, order):
    values = [None, "", "x", "X ", "y"]
    df = spark.createDataFrame([(i, values[i % 5], None if i % 3 == 0 else i % 4) for i in range(1, 48)], "id long, a string, n int")
    last, page = None, 0
    while rows := page_after(df, order, last, 7).collect():
        page += 1
        assert rows == sort_and_page(df, order, page, 7).collect()
        last = rows[-1].asDict()
    assert page == 7


@pytest.mark.parametrize(
    "text", ["b3180", "GL", "", "%", "t[1-2]c", "B0870%00[0-3]_", "0000_1", "zzzz", "b0zzz%000", "CAT2", "[^a-c]0000", "T22", "b3180a%000", "[000"]
)
def test_indexed_search_equals_a_search_of_the_register(spark, data_dir, text):
    for folder in ("sf0.001", "odd"):
        source = os.path.join(data_dir, folder)
        want = search_contracts(load_tables(spark, source).register, text).select("id").distinct()
        found = [r["id"] for r in find_contracts(spark, source, text).collect()]
        assert sorted(found) == sorted(r["id"] for r in want.collect())


def test_export_round_trip_keeps_blank_and_null_apart(spark):
    rows = [(1, "RptDate-2024-01-31", "", "a/b-(x)"), (2, "RptDate-2024-01-31", None, "a/b-(x)"),
            (3, "RptDate-2024-02-29", "None", None)]
    df = spark.createDataFrame(rows, "FileNumber long, Reporting_Period_End_Date_Folder string, "
                                     "Group_By_Selection_Folder string, FileName string")
    write_export(df, "round_trip", by_file=True)
    write_export(df, "round_trip", by_file=True)
    back = read_export(spark, "round_trip")
    assert back.columns == df.columns
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])


@pytest.mark.parametrize("bad", ["../x", "a/b", "", ".hidden", "x" * 200, "a b"])
def test_unsafe_export_ids_are_refused(bad):
    with pytest.raises(ValueError):
        safe_name(bad)
