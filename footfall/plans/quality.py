"""Row checks: quarantine rows whose packed fields cannot be read, and report repeated deliveries.

Each check is a column of reasons computed inside the scan stage; splitting a table into clean and
quarantined rows is two filters over the same reasons column, so no row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.packed import integer_or_null, text_array
from footfall.operators.places import PLACE_ID
from footfall.plans.analytics import row_digest

BLOCK_GROUP = r"^[0-9]{12}\z"

# JSON building blocks: whitespace, an integer number, a string holding an integer, a string key.
# Every token starts with a character no other token can, so the quantifiers are possessive and
# the groups atomic: a match never backtracks, which keeps long hourly arrays linear to check.
_WS = r"[ \t\n\r]*+"
_INT = r"-?+(?:0|[1-9][0-9]*+)"
_ELEMENT = rf'(?>{_INT}|"-?+[0-9]++"|null)'
_KEY = r'"(?:[^"\\]++|\\.)*+"'
_PAIR = rf"{_KEY}{_WS}:{_WS}{_INT}"
#: Counts may be written as strings here.
_TEXT_PAIR = rf'{_KEY}{_WS}:{_WS}(?>{_INT}|"-?+[0-9]++")'
COUNT_OBJECT_LENIENT = rf"^{_WS}\{{{_WS}(?:{_TEXT_PAIR}{_WS}(?:,{_WS}{_TEXT_PAIR}{_WS})*+)?+\}}{_WS}$"
COUNT_ARRAY = rf"^{_WS}\[{_WS}(?:{_ELEMENT}{_WS}(?:,{_WS}{_ELEMENT}{_WS})*+)?+\]{_WS}$"
COUNT_OBJECT = rf"^{_WS}\{{{_WS}(?:{_PAIR}{_WS}(?:,{_WS}{_PAIR}{_WS})*+)?+\}}{_WS}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bad_count_array(text: Column | str) -> Column:
    """Non-NULL text that is not a JSON array of integers, integer strings or nulls.

    Matched against the exact grammar in one pass.
    """
    text = _col(text)
    return text.isNotNull() & ~text.rlike(COUNT_ARRAY)


def has_null_element(text: Column | str) -> Column:
    """A readable JSON array that holds a ``null`` element, whatever its other elements are."""
    return F.coalesce(F.exists(text_array(text), lambda e: e.isNull()), F.lit(False))


def bad_count_map(text: Column | str) -> Column:
    """Non-NULL text that is not a JSON object whose values are all integers.

    Matched against the exact grammar in one pass; measured faster than parsing the map.
    """
    text = _col(text)
    return text.isNotNull() & ~text.rlike(COUNT_OBJECT)


def bad_block_group(code: Column | str) -> Column:
    return ~F.coalesce(_col(code).rlike(BLOCK_GROUP), F.lit(False))


def reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the failing checks' names, in the order given."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda r: r.isNotNull())


def weekly_pattern_checks() -> list[tuple[str, Column]]:
    return [("bad_daily", bad_count_array("visits_by_day")),
            ("null_daily_element", has_null_element("visits_by_day")),
            ("bad_hourly", bad_count_array("visits_by_each_hour")),
            ("bad_home_map", bad_count_map("visitor_home_cbgs")),
            ("bad_poi_cbg", bad_block_group("poi_cbg"))]


def distancing_checks() -> list[tuple[str, Column]]:
    return [("bad_origin", bad_block_group("origin_census_block_group")),
            ("bad_device_count", integer_or_null("device_count").isNull()),
            ("bad_home_count", integer_or_null("completely_home_device_count").isNull()),
            ("bad_destinations", bad_count_map("destination_cbgs"))]


def with_reasons(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    return df.withColumn("reasons", reasons(checks))


def split_rows(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with all columns plus ``reasons``)."""
    tagged = with_reasons(df, checks)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return clean, bad


def quarantine(df: DataFrame, checks: list[tuple[str, Column]], side_table: str,
               mode: str = "append") -> DataFrame:
    """Write quarantined rows to a side table (Parquet) and return the clean rows."""
    clean, bad = split_rows(df, checks)
    bad.write.mode(mode).parquet(side_table)
    return clean


def validate_weekly_patterns(patterns: DataFrame) -> DataFrame:
    """Weekly rows with unreadable packed fields or block groups, with the reasons."""
    _, bad = split_rows(patterns, weekly_pattern_checks())
    return bad.select(PLACE_ID, "date_range_start", "dt", "reasons")


def validate_social_distancing(distancing: DataFrame) -> DataFrame:
    """Distancing rows with missing origins, unreadable counts or destination maps."""
    _, bad = split_rows(distancing, distancing_checks())
    return bad.select("origin_census_block_group", "date_range_start", "dt", "reasons")


def delivery_quality(tables: dict[str, tuple[DataFrame, list[tuple[str, Column]]]]) -> DataFrame:
    """Rows and quarantined rows per table, delivery date and reason.

    ``tables`` maps a table name to (rows, checks). Each delivery date gets one row with reason
    ``all`` counting every row, plus one row per failing reason; a row with two reasons counts
    under both. One grouped count per table, partially aggregated before its shuffle.
    """
    parts = []
    for name, (df, checks) in tables.items():
        tagged = df.select("dt", F.explode(F.array_union(F.array(F.lit("all")),
                                                         reasons(checks))).alias("reason"))
        parts.append(tagged.groupBy("dt", "reason").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "dt", "reason", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pattern_duplicates(patterns: DataFrame) -> DataFrame:
    """Place-weeks delivered more than once: copies, differing copies and delivery dates."""
    rows = patterns.select(PLACE_ID, "date_range_start", "dt",
                           row_digest(patterns, exclude=("dt",)).alias("_row"))
    grouped = rows.groupBy(PLACE_ID, "date_range_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_row").alias("distinct_rows"),
        F.sort_array(F.collect_set("dt")).alias("dts"))
    return grouped.where(F.col("rows") > 1)
