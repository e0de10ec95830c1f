"""Weekly patterns as a typed table: packed cells are parsed once, when a delivery is written.

The visit products read typed tables like the delivered ones, without parsing any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import day_of
from footfall.functions.packed import count_array, count_map
from footfall.operators.places import PLACE_ID
from footfall.plans.quality import COUNT_ARRAY, COUNT_OBJECT_LENIENT

NUMBER = r"^[ \t\n\r]*[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?[ \t\n\r]*\z"
BLANK = r"^[ \t\n\r]*\z"


def one_count_each(counts: Column) -> Column:
    """The map with one of the counts of a key that was written twice."""
    keys = F.array_distinct(F.map_keys(counts))
    return F.when(F.size(keys) == F.size(F.map_keys(counts)), counts) \
        .when(counts.isNotNull(), F.map_from_arrays(keys, F.transform(keys, lambda k: F.element_at(
            F.map_values(counts), F.array_position(F.map_keys(counts), k).cast("int")))))


def _parsed(column: str) -> Column:
    """The value of a packed cell that can be read whole, else NULL."""
    text = F.col(column)
    if column == "median_dwell":
        return F.when(text.rlike(NUMBER), F.trim(text, F.lit(" \t\n\r")).try_cast("double"))
    if column == "visitor_home_cbgs":
        return F.when(text.rlike(COUNT_OBJECT_LENIENT), count_map(column))
    return F.when(text.rlike(COUNT_ARRAY), count_array(column))


PACKED = ("visits_by_day", "visits_by_each_hour", "visitor_home_cbgs", "median_dwell")


def typed_patterns(patterns: DataFrame) -> DataFrame:
    """All weekly rows with their packed columns as arrays, maps and numbers.

    A cell that cannot be read whole is NULL; ``unreadable`` lists its column and ``texts`` keeps
    its text. NULL and blank cells are NULL.
    """
    parsed = patterns.select("*", *(_parsed(c).alias(f"read_{c}") for c in PACKED))
    lost = {c: F.col(f"read_{c}").isNull() & F.col(c).isNotNull() & ~F.col(c).rlike(BLANK) for c in PACKED}
    texts = F.filter(F.array(*(F.when(lost[c], F.struct(F.lit(c).alias("column"), F.col(c).alias("text"))) for c in PACKED)),
                     lambda cell: cell.isNotNull())
    values = {c: F.col(f"read_{c}") for c in PACKED} | {"visitor_home_cbgs": one_count_each(F.col("read_visitor_home_cbgs"))}
    # The texts are taken in a step of their own, before the columns' names stand for values.
    return parsed.withColumn("texts", texts).select(
        *(values.get(c, F.col(c)).alias(c) for c in patterns.columns), day_of("date_range_start").alias("week_start"),
        "texts", F.col("texts.column").alias("unreadable"))


def write_typed(patterns: DataFrame, path: str, quarantine: str) -> None:
    """Write the deliveries among the rows to a typed table partitioned by ``dt``, replacing those
    partitions only, and the text of unreadable cells to a side table alike."""
    typed = typed_patterns(patterns)
    cells = typed.where(F.size("texts") > 0).select(PLACE_ID, "week_start", "dt", F.inline("texts"))
    for rows, target in ((typed.drop("texts"), path), (cells, quarantine)):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(target)
