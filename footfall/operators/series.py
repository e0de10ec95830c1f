"""Unpack packed daily, hourly and map columns into rows.

All unpacking uses generators (``posexplode`` / ``explode``) that run inside the scan's
stage: no shuffle, no Python. An element's position in the array is its offset from the
row's start date, so nothing depends on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.dates import day_of
from footfall.functions.packed import count_array, count_map


def counts_in(df: DataFrame, column: str) -> Column:
    """A column's counts as an array: parsed from JSON text unless the table is typed."""
    typed = isinstance(df.schema[column].dataType, T.ArrayType)
    return F.col(column) if typed else count_array(column)


def explode_days(df: DataFrame, values: str | Column = "visits_by_day",
                 start: str = "date_range_start", keep: list[str | Column] | None = None,
                 date_name: str = "date", value_name: str = "visits") -> DataFrame:
    """One row per element of a daily JSON array; element ``i`` falls on the start date + ``i``.

    ``values`` names the JSON text column, or is an already parsed ``array<bigint>`` column.
    NULL, empty or unreadable arrays give no rows; a NULL element gives a NULL value.
    """
    keep = list(df.columns) if keep is None else keep
    counts = counts_in(df, values) if isinstance(values, str) else values
    exploded = df.select(*keep, day_of(start).alias("_start"),
                         F.posexplode(counts).alias("_pos", value_name))
    return (exploded
            .withColumn(date_name, F.date_add("_start", F.col("_pos")))
            .drop("_start", "_pos"))


def explode_hours(df: DataFrame, values: str = "visits_by_each_hour", start: str = "date_range_start",
                  keep: list[str | Column] | None = None, hour_name: str = "hour_start",
                  value_name: str = "visits") -> DataFrame:
    """One row per element of an hourly JSON array, stamped with the local wall-clock hour.

    Element ``h`` covers midnight of the start date + ``h`` hours, as ``timestamp_ntz``.
    """
    keep = list(df.columns) if keep is None else keep
    exploded = df.select(*keep, day_of(start).cast("timestamp_ntz").alias("_start"),
                         F.posexplode(counts_in(df, values)).alias("_pos", value_name))
    return (exploded
            .withColumn(hour_name, F.col("_start") + F.make_dt_interval(hours=F.col("_pos")))
            .drop("_start", "_pos"))


def explode_counts(df: DataFrame, values: str, keep: list[str | Column] | None = None,
                   key_name: str = "key", value_name: str = "count",
                   entry_filter=None) -> DataFrame:
    """One row per entry of a JSON object of code to count.

    ``entry_filter(key, value)`` optionally drops entries before they become rows.
    """
    keep = list(df.columns) if keep is None else keep
    typed = isinstance(df.schema[values].dataType, T.MapType)
    counts = F.col(values) if typed else count_map(values)
    if entry_filter is not None:
        counts = F.map_filter(counts, entry_filter)
    return df.select(*keep, F.explode(counts).alias(key_name, value_name))


def series_extremes(values: str | Column) -> tuple[Column, Column]:
    """Largest and smallest element of a JSON count array (or parsed array), ignoring NULLs."""
    arr = count_array(values) if isinstance(values, str) else values
    return F.array_max(arr), F.array_min(arr)
