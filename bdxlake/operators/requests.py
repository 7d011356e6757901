"""Saved export requests: unpacking their JSON parameters as Spark jobs.

A request stores its filters, flag switches, column choice and flag grain
as JSON text. Everything here parses that text with `from_json` over the
whole requests table, so a table of thousands of requests is one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bdxlake.functions.text import clean_item, fold
from bdxlake.sources.catalogue import APPENDED, BLOCKED, CATALOGUE

# A value keeps its own type, so that text which looks like an array stays text.
PARAM_TYPE = "array<struct<name:string,type:string,value:variant>>"
FLAG_TYPE = "array<struct<name:string,value:string>>"
NAMES_TYPE = "array<string>"

# Roles a caller may have; 'admin' sees everything.
ROLES = ["admin", "Coverholder", "TPA", "Underwriter"]
PARTY_ROLES = ["Coverholder", "TPA", "Underwriter"]

# Request parameters that select parties, and the role each one selects.
PARTY_PARAMETERS = {
    "TPA_Name": "TPA",
    "Coverholder_Name": "Coverholder",
    "Underwriter_Name": "Underwriter",
}

# The eleven named export modes; '' (blank) is the twelfth, combined or grouped.
EXPORT_BY_MODES = [
    "umr-risk_code-lloyds_cat_code-section_no-settlement_currency-year_of_account",
    "umr-risk_code-lloyds_cat_code-section_no",
    "umr-risk_code-lloyds_cat_code",
    "umr-risk_code",
    "umr-lloyds_cat_code",
    "umr",
    "section_no",
    "lloyds_cat_code",
    "tpa",
    "coverholder",
    "underwriter",
]

UMR_CRITERIA = ["Active", "Inactive", "All"]

FLAG_LABELS = ["Critical_Error_Flag", "Non_Critical_Flag", "No Flag"]


def is_json_array(text: Column, type_: str) -> Column:
    """True when `text` is a well-formed JSON array of the given element type."""
    return F.coalesce(
        F.ltrim(text).startswith("[") & F.from_json(text, type_).isNotNull(), F.lit(False)
    )


def canonical(value: Column, choices: list[str]) -> Column:
    """Map `value` to the choice it equals ignoring case and trailing spaces, else NULL."""
    out = F.lit(None).cast("string")
    for c in reversed(choices):
        out = F.when(fold(value) == c.upper(), F.lit(c)).otherwise(out)
    return out


def request_parameters(requests: DataFrame, json_col: str = "parameters") -> DataFrame:
    """One row per request and parameter object: (request_id, ordinal, name, raw, items).

    `items` holds the elements of an array value; `raw` is the text of any other.
    """
    parsed = requests.where(is_json_array(F.col(json_col), PARAM_TYPE)).select(
        "request_id", F.posexplode(F.from_json(json_col, PARAM_TYPE)).alias("ordinal", "p")
    )
    items = F.try_variant_get("p.value", "$", NAMES_TYPE)
    return parsed.select(
        "request_id",
        "ordinal",
        F.col("p.name").alias("name"),
        F.when(items.isNull(), F.col("p.value").cast("string")).alias("raw"),
        items.alias("items"),
    )


def explode_request_values(requests: DataFrame, json_col: str = "parameters") -> DataFrame:
    """(request_id, name, value): one row per listed value of each request parameter.

    A JSON array gives its elements (commas inside an element stay); any other
    value is split on commas. Each item is cleaned of line breaks, tabs and
    no-break spaces and trimmed; an empty list or string gives one item ''.
    """
    params = request_parameters(requests, json_col)
    items = F.coalesce("items", F.split("raw", ","))
    items = F.when(F.size(items) == 0, F.array(F.lit(""))).otherwise(items)
    return params.select(
        "request_id", "name", F.explode(items).alias("value")
    ).select("request_id", "name", clean_item(F.col("value")).alias("value"))


def range_dates(raw: Column) -> Column:
    """The dates of comma-separated text, blanks and non-dates dropped, ascending."""
    pieces = F.transform(F.split(raw, ","), lambda p: F.try_to_date(F.trim(p), "yyyy-MM-dd"))
    return F.array_sort(F.filter(pieces, lambda d: d.isNotNull()))


def request_date_ranges(requests: DataFrame, range_names: tuple[str, ...] = ("modified_on",)) -> DataFrame:
    """(request_id, name, start, end) from the two smallest dates of a range parameter.

    Input order does not matter; a value with fewer than two dates gives no row.
    """
    params = request_parameters(requests).where(
        F.col("name").isin(list(range_names)) & F.col("raw").isNotNull()
    )
    dates = range_dates(F.col("raw"))
    return (
        params.select("request_id", "ordinal", "name", dates.alias("d"))
        .where(F.size("d") >= 2)
        .select("request_id", "name", F.col("d")[0].alias("start"), F.col("d")[1].alias("end"))
    )


def request_flag_labels(requests: DataFrame) -> DataFrame:
    """(request_id, screened, labels): the worst-flag labels a request's switches let through.

    An empty switch list means no screening. With both flag switches present,
    0/0 keeps only clean groups, one switch on adds that label, and both on
    keep the labels switched on (clean groups only if 'No Flag' is on too).
    With either switch absent, the labels switched on are kept.
    """
    flags = F.from_json("flags", FLAG_TYPE)
    valid = requests.where(is_json_array(F.col("flags"), FLAG_TYPE)).select(
        "request_id", flags.alias("f")
    )

    def value_of(name: str) -> Column:
        hit = F.filter("f", lambda e: e["name"] == name)
        return F.when(F.size(hit) > 0, hit[0]["value"].try_cast("int"))

    on = F.transform(
        F.filter("f", lambda e: e["value"].try_cast("int") == 1), lambda e: e["name"]
    )
    crit, non = value_of("Critical_Error_Flag"), value_of("Non_Critical_Flag")
    both = crit.isNotNull() & non.isNotNull()
    labels = (
        F.when(both & (crit == 0) & (non == 0), F.array(F.lit("No Flag")))
        .when(both & (crit == 0) & (non == 1), F.array(F.lit("No Flag"), F.lit("Non_Critical_Flag")))
        .when(both & (crit == 1) & (non == 0), F.array(F.lit("Critical_Error_Flag"), F.lit("No Flag")))
        .otherwise(on)
    )
    screened = F.size("f") > 0
    labels = F.when(screened, F.array_sort(F.array_distinct(labels))).otherwise(
        F.array().cast("array<string>")
    )
    return valid.select("request_id", screened.alias("screened"), labels.alias("labels"))


def export_column_order(requests: DataFrame) -> DataFrame:
    """(request_id, position, column_name): chosen columns, cleaned and in catalogue order.

    Duplicates, unknown names, blocked names and the always-appended BDX_Key are dropped.
    """
    spark = requests.sparkSession
    catalogue = spark.createDataFrame(
        [(c, i + 1) for i, c in enumerate(CATALOGUE) if c not in BLOCKED and c != APPENDED],
        "column_name string, catalogue_position int",
    )
    chosen = (
        requests.where(is_json_array(F.col("columns"), NAMES_TYPE))
        .select("request_id", F.explode(F.from_json("columns", NAMES_TYPE)).alias("column_name"))
        .distinct()
    )
    # The catalogue is a fixed list of 150 names, so broadcasting it is bounded.
    kept = chosen.join(F.broadcast(catalogue), "column_name")
    w = Window.partitionBy("request_id").orderBy("catalogue_position")
    return kept.select(
        "request_id",
        F.row_number().over(w).cast("int").alias("position"),
        "column_name",
    )


def request_validation(requests: DataFrame) -> DataFrame:
    """(request_id, reason): one row per failed check; runnable requests give none."""
    role = canonical(F.col("role"), ROLES)
    export_by = F.col("export_by")
    known_mode = F.coalesce(
        fold(export_by).isin([m.upper() for m in EXPORT_BY_MODES] + [""]), F.lit(False)
    )
    bad_json = ~(
        is_json_array(F.col("parameters"), PARAM_TYPE)
        & is_json_array(F.col("flags"), FLAG_TYPE)
        & is_json_array(F.col("columns"), NAMES_TYPE)
        & is_json_array(F.col("flag_grain"), NAMES_TYPE)
    )
    checks = [
        ("bad_json", bad_json),
        ("unknown_role", role.isNull()),
        (
            "missing_role_value",
            role.isNotNull() & (role != "admin")
            & F.coalesce(F.rtrim(F.col("role_value")) == "", F.lit(True)),
        ),
        ("unknown_export_by", ~known_mode),
        ("unknown_umr_criteria", canonical(F.col("umr_criteria"), UMR_CRITERIA).isNull()),
    ]
    base = requests.select(
        "request_id",
        F.array(*[F.when(test, F.lit(reason)) for reason, test in checks]).alias("r"),
    ).select("request_id", F.explode(F.filter("r", lambda x: x.isNotNull())).alias("reason"))
    short_ranges = (
        request_parameters(requests)
        .where((F.col("name") == "modified_on") & F.col("raw").isNotNull())
        .where(F.size(range_dates(F.col("raw"))) < 2)
        .select("request_id", F.lit("one_date_range").alias("reason"))
    )
    return base.unionByName(short_ranges).distinct()
