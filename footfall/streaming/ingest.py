"""Land delivery rows as they arrive, each exactly once, resuming after a stop.

A file-source stream remembers which files it has read in its checkpoint, and the file sink
commits each micro-batch atomically in its own log, so a restart neither loses nor repeats rows
and a run with no new files adds nothing. ``trigger(availableNow=True)`` drains whatever has
arrived and stops, which suits a scheduled job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from footfall.functions.dates import day_of
from footfall.functions.packed import integer_or_null


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A file-source stream over a delivery folder (Parquet, or CSV with a header)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.load(folder)


def land_stream(stream: DataFrame, out: str, checkpoint: str, partition_by: str = "dt",
                transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Drain a stream into a partitioned Parquet table with exactly-once file commits."""
    rows = transform(stream) if transform else stream
    query = (rows.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .partitionBy(partition_by)
             .trigger(availableNow=True)
             .start(out))
    query.awaitTermination()


def typed_distancing(rows: DataFrame) -> DataFrame:
    """Distancing rows with the day and the two device counts read as integers."""
    return rows.select(
        "origin_census_block_group", "date_range_start", "destination_cbgs", "device_count",
        "completely_home_device_count", "dt",
        day_of("date_range_start").alias("day"),
        integer_or_null("device_count").alias("device_count_n"),
        integer_or_null("completely_home_device_count").alias("completely_home_device_count_n"))


def typed_weekly_patterns(rows: DataFrame) -> DataFrame:
    """Weekly rows with their week start as a date."""
    return rows.select("safegraph_place_id", "date_range_start", "visits_by_day", "poi_cbg", "dt",
                       day_of("date_range_start").alias("week_start"))


def read_landed(spark: SparkSession, out: str, columns: list[str],
                schema: T.StructType | None = None) -> DataFrame:
    """The landed table in its declared column order.

    With ``schema`` (the landed rows' schema), a stream that had no rows to land reads as an
    empty table instead of failing on a folder without files.
    """
    if schema is None:
        return spark.read.parquet(out).select(*columns)
    try:
        return spark.read.schema(schema).parquet(out).select(*columns)
    except AnalysisException:
        return spark.createDataFrame([], schema).select(*columns)


DISTANCING_COLUMNS = ["origin_census_block_group", "date_range_start", "destination_cbgs",
                      "device_count", "completely_home_device_count", "dt", "day",
                      "device_count_n", "completely_home_device_count_n"]
WEEKLY_COLUMNS = ["safegraph_place_id", "date_range_start", "visits_by_day", "poi_cbg", "dt",
                  "week_start"]


def with_dt(schema: T.StructType) -> T.StructType:
    """A delivery schema plus its ``dt`` date."""
    if "dt" in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField("dt", T.DateType())])
