"""Land a vendor feed's files as they appear: a file-listing stream feeding the batch landing.

The stream lists new files under the feed's folder (file names, sizes and times only, never
their content). Each micro-batch routes its files, drops destinations the table already holds
and lands the rest. What is landed is derived from the table's own rows (their ``dt`` and source
key), so there is no separate ledger that could fall out of step with the table, and a file
delivered again under a new name for an existing destination is not loaded twice.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.deliveries import (destination, land_pending, pending_deliveries,
                                         register_landed, route_deliveries)


# Columns of Spark's file-listing source; the content column is never selected, so not read.
FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def _strip_scheme(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path).rstrip("/")


def landed_destinations(spark: SparkSession, table_root: str, table: str, feed: str) -> DataFrame:
    """Landing keys of the files a table already holds, rebuilt from its rows."""
    try:
        rows = spark.read.parquet(f"{table_root.rstrip('/')}/{table}")
    except AnalysisException:
        return spark.createDataFrame([], "key string")
    if "source_key" not in rows.columns:
        return spark.createDataFrame([], "key string")
    dt = F.col("dt") if "dt" in rows.columns else F.lit(None).cast("date")
    files = rows.select(F.col("source_key").alias("key"), dt.alias("_dt")).distinct() \
        .withColumn("feed", F.lit(feed)).withColumn("last_modified", F.lit(None).cast("timestamp"))
    routed = route_deliveries(files.select("feed", "key", "last_modified")) \
        .join(files.select("key", "_dt"), "key")
    return routed.where(F.col("table_name") == table).select(
        destination(F.col("table_name"), F.col("_dt"), F.col("target")).alias("key"))


def stream_feed(spark: SparkSession, feed: str, source_root: str, table_root: str, table: str,
                checkpoint: str, database: str = "default", max_files: int | None = None) -> None:
    """Drain a feed folder's new files into ``table`` and register the new partitions."""
    base = re.escape(_strip_scheme(source_root))
    reader = spark.readStream.format("binaryFile").schema(FILE_LISTING) \
        .option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(source_root).select("path", "modificationTime", "length")

    def land(batch: DataFrame, _batch_id: int) -> None:
        listing = batch.select(
            F.lit(feed).alias("feed"),
            F.regexp_extract("path", rf"^(?:file:(?://)?)?{base}/(.*)$", 1).alias("key"),
            F.col("length").alias("size"), F.col("modificationTime").alias("last_modified"))
        routed = route_deliveries(listing).where(F.col("table_name") == table)
        pending = pending_deliveries(routed, landed_destinations(spark, table_root, table, feed))
        land_pending(spark, pending, source_root, table_root)
        register_landed(spark, table_root, table, database)

    query = (files.writeStream.foreachBatch(land)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
