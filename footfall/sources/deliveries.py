"""Vendor deliveries: route listed files to tables, find the ones not landed yet and land them.

The vendor bucket listing (``key``, ``feed``, ``size``, ``last_modified``) and the landing area
listing (``key``, ``size``, ``last_modified``) are DataFrames, so routing is a projection and
"not landed yet" is an anti-join; nothing is compared file by file on one machine. A file is
identified by its destination, never by its size or content, and when several sources share one
destination only the smallest source key is loaded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.sources.catalog import register_table
from footfall.sources.tables import PARTITIONED, SCHEMAS

ROUTE_COLUMNS = ["feed", "key", "table_name", "dt", "target"]
# Place snapshots delivered in this folder are a known bad delivery and are never loaded.
EXCLUDED_PLACE_FOLDER = "2020/11/06/11/"
# The feeds that deliver each table.
TABLE_FEEDS = {
    "weekly_patterns": ["weekly_backfill", "weekly_current"],
    "social_distancing": ["social_distancing"],
    "home_panel_summary": ["panel_backfill", "panel_current"],
    "monthly_patterns": ["monthly_patterns"],
    "core_poi": ["core_places"],
    "brand_info": ["core_places"],
    "geo_supplement": ["geo_supplement"],
}
# Delivered files have fewer columns than this.
MOST_COLUMNS = 64
# The block-group column each landed table is filtered on by area.
AREA_CODES = {"weekly_patterns": "poi_cbg", "social_distancing": "origin_census_block_group",
              "home_panel_summary": "census_block_group"}
ID_COLUMNS = {**{table: "safegraph_place_id" for table in TABLE_FEEDS}, "brand_info": "brand_id",
              "social_distancing": "origin_census_block_group", "home_panel_summary": "census_block_group"}


def file_name(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def extension(name: Column) -> Column:
    """Everything after the first dot of a file name ('' without a dot)."""
    return F.regexp_extract(name, r"^[^.]*\.(.*)$", 1)


def flat_key(key: Column) -> Column:
    return F.regexp_replace(key, "/", "-")


def leading_date(key: Column) -> Column:
    """The date in a key that starts with ``YYYY/MM/DD/``, else NULL."""
    parts = F.regexp_extract(key, r"^([0-9]{4})/([0-9]{2})/([0-9]{2})/", 0)
    return F.when(parts != "", F.try_to_date(F.substring(key, 1, 10), "yyyy/MM/dd"))


def leading_month(key: Column) -> Column:
    """First day of the month in a key that starts with ``YYYY/MM/``, else NULL."""
    ok = F.regexp_extract(key, r"^([0-9]{4})/([0-9]{2})/", 0) != ""
    return F.when(ok, F.try_to_date(F.concat(F.substring(key, 1, 7), F.lit("/01")),
                                    "yyyy/MM/dd"))


def name_date(name: Column) -> Column:
    """The date written in the first 10 characters of a file name, else NULL."""
    return F.substring(name, 1, 10).try_cast("date")


def route_deliveries(listing: DataFrame) -> DataFrame:
    """Keep or drop each listed vendor file and derive its table, partition date and target."""
    key, feed = F.col("key"), F.col("feed")
    name = file_name(key)
    ext = extension(name)
    rules = [
        # (feed, kept when, table, dt, target)
        ("social_distancing", F.lit(True), F.lit("social_distancing"), name_date(name), name),
        ("weekly_backfill", ext == "csv.gz", F.lit("weekly_patterns"), name_date(name),
         flat_key(key)),
        ("weekly_current", ext == "csv.gz", F.lit("weekly_patterns"), leading_date(key),
         flat_key(key)),
        ("panel_backfill", ext == "csv", F.lit("home_panel_summary"), name_date(name), name),
        ("panel_current", ext == "csv", F.lit("home_panel_summary"), leading_date(key),
         flat_key(key)),
        ("monthly_patterns", name != "_SUCCESS", F.lit("monthly_patterns"),
         F.lit(None).cast("date"), flat_key(key)),
        ("core_places", ext.isin("csv.gz", "csv") & ~key.startswith(EXCLUDED_PLACE_FOLDER),
         F.when(ext == "csv.gz", F.lit("core_poi")).otherwise(F.lit("brand_info")),
         leading_month(key),
         F.concat(F.date_format(leading_month(key), "yyyyMM"), F.lit("-"), name)),
        ("geo_supplement", ext == "csv.gz", F.lit("geo_supplement"),
         F.to_date(F.col("last_modified")), name),
    ]

    def pick(i: int) -> Column:
        expr = None
        for rule in rules:
            cond = feed == rule[0]
            expr = F.when(cond, rule[i]) if expr is None else expr.when(cond, rule[i])
        return expr

    routed = listing.select("feed", "key", pick(1).alias("_keep"), pick(2).alias("table_name"),
                            pick(3).alias("dt"), pick(4).alias("target"))
    return routed.where(F.coalesce(F.col("_keep"), F.lit(False))).select(*ROUTE_COLUMNS)


def destination(table: Column, dt: Column, target: Column) -> Column:
    """Landing key ``<table>/dt=<dt>/<target>``, or ``<table>/<target>`` without a date."""
    return F.when(dt.isNull(), F.concat(table, F.lit("/"), target)) \
        .otherwise(F.concat(table, F.lit("/dt="), F.date_format(dt, "yyyy-MM-dd"), F.lit("/"),
                            target))


def pending_deliveries(routed: DataFrame, landed: DataFrame) -> DataFrame:
    """Routed files whose destination is not landed; one (the smallest key) per destination."""
    with_dest = routed.withColumn("_dest", destination(F.col("table_name"), F.col("dt"),
                                                       F.col("target")))
    missing = with_dest.join(landed.select(F.col("key").alias("_dest")), "_dest", "left_anti")
    first = missing.groupBy("table_name", "dt", "target") \
        .agg(F.min(F.struct("key", "feed")).alias("_src"))
    return first.select(F.col("_src.feed").alias("feed"), F.col("_src.key").alias("key"),
                        "table_name", "dt", "target")


def pending_for(listing: DataFrame, landed: DataFrame, feeds: list[str],
                table: str | None = None) -> DataFrame:
    """Pending files of some feeds (and optionally one destination table)."""
    routed = route_deliveries(listing.where(F.col("feed").isin(feeds)))
    if table is not None:
        routed = routed.where(F.col("table_name") == table)
    return pending_deliveries(routed, landed)


# ---- landing files ----

def read_weekly_layouts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Weekly pattern CSV files of all layouts as one table with the 25 columns of the schema."""
    return read_by_header(spark, paths, "weekly_patterns").drop("source_file", "unread")


def read_by_header(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """CSV files of one table with their columns found by name, each row's ``source_file`` and its
    ``unread`` cells.

    Files may order their columns as they like. All of them are read in one pass: a file is read
    from its start by one task, so its first row names the columns of the rows after it. A column
    that a file lacks is NULL. A cell that does not fit its column's type is NULL there, and
    ``unread`` keeps the cell's text, as a JSON object of column to text.
    """
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    cells = [f"c{i}" for i in range(MOST_COLUMNS)]

    def by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, place = None, {}
        for batch in batches:
            files = batch["source_file"]
            starts = [0] + (np.flatnonzero(pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)) + 1).tolist()
            for start, end in zip(starts, starts[1:] + [batch.num_rows]):
                part = batch.slice(start, end - start)
                if files[start].as_py() != file:
                    file, header = files[start].as_py(), [part[c][0].as_py() for c in cells]
                    if header[-1] is not None:
                        raise ValueError(f"{file} has more than {MOST_COLUMNS - 1} columns")
                    place = {name.strip("\ufeff "): c for name, c in zip(header, cells) if name}
                    if not set(place) & set(names):
                        raise ValueError(f"{file} names no column of {table}")
                    part = part.slice(1)
                yield pa.RecordBatch.from_arrays(
                    [part[place[n]] if n in place else pa.nulls(part.num_rows, pa.string()) for n in names]
                    + [part["source_file"]], names=[*names, "source_file"])

    # Cells may hold line breaks, so files are never split.
    rows = spark.read.schema(", ".join(f"{c} string" for c in cells)).option("multiLine", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(paths) \
        .select(*cells, F.col("_metadata.file_path").alias("source_file")) \
        .mapInArrow(by_name, ", ".join(f"`{n}` string" for n in [*names, "source_file"]))
    typed = {f.name: _typed(f) for f in schema.fields if f.dataType != T.StringType()}
    unread = F.map_from_entries(F.filter(F.array(*(
        F.when(value.isNull() & (F.trim(name) != ""), F.struct(F.lit(name).alias("key"), F.col(name).alias("value")))
        for name, value in typed.items())), lambda entry: entry.isNotNull())) if typed else F.create_map()
    return rows.select(*(typed.get(n, F.col(n)).alias(n) for n in names), "source_file",
                       F.when(F.size(unread) > 0, F.to_json(unread)).alias("unread"))


def _typed(field: T.StructField) -> Column:
    """A text cell in its column's type; whole numbers may be written with decimals (``12.0``)."""
    value = F.col(field.name).try_cast(field.dataType)
    if field.dataType != T.IntegerType():
        return value
    number = F.col(field.name).try_cast("double")
    return F.coalesce(value, F.when(number == F.floor(number), number).try_cast("int"))


def not_landed(spark: SparkSession, pending: DataFrame, table_root: str, table: str) -> DataFrame:
    """The table's pending files whose rows it does not hold yet.

    The table's own ``source_key`` column is the record of what was landed, so a run that
    committed its rows but stopped before the landing listing caught up does not land them
    twice.
    """
    mine = pending.where(F.col("table_name") == table).select("key", "dt")
    try:
        landed = spark.read.parquet(f"{table_root.rstrip('/')}/{table}")
    except AnalysisException:
        return mine
    if "source_key" not in landed.columns:
        return mine
    return mine.join(landed.select(F.col("source_key").alias("key")).distinct(), "key", "left_anti")


def land_pending(spark: SparkSession, pending: DataFrame, source_root: str,
                 table_root: str) -> int:
    """Copy each pending file's rows into its table under its ``dt`` partition.

    Rows carry their source key. Writes append new partitions (or new files in an existing
    partition); a rerun after landing finds nothing pending. Returns the number of files landed.
    """
    base, count = source_root.rstrip("/"), 0
    for table in TABLE_FEEDS:
        # The names of the new files are what a Spark read takes; their rows stay on the executors.
        items = not_landed(spark, pending, table_root, table).collect()
        if not items:
            continue
        count += len(items)
        paths = [f"{base}/{f['key']}" for f in items]
        keys = spark.createDataFrame([(f"{base}/{f['key']}", f["key"], f["dt"]) for f in items],
                                     "path string, source_key string, dt date")
        rows = read_by_header(spark, paths, table)
        # File paths come percent-encoded; a plus sign stands for itself.
        path = F.url_decode(F.replace(F.col("source_file"), F.lit("+"), F.lit("%2B")))
        rows = rows.withColumn("path", F.regexp_replace(path, "^file:(//)?", ""))
        keys = keys.withColumn("path", F.regexp_replace("path", "^file:(//)?", ""))
        unknown = F.raise_error(F.concat(F.lit("no delivery is listed for "), F.col("source_file")))
        landed = rows.join(keys, "path", "left") \
            .withColumn("source_key", F.coalesce("source_key", unknown.cast("string"))) \
            .drop("path", "source_file")
        code = AREA_CODES.get(table)
        if code:
            # Sorted files give tight row-group statistics for the products' code filters.
            landed = landed.sortWithinPartitions(*["dt"] * (table in PARTITIONED), code)
        target = f"{table_root.rstrip('/')}/{table}"
        if table in PARTITIONED:
            landed.write.mode("append").partitionBy("dt").parquet(target)
        else:
            landed.drop("dt").write.mode("append").parquet(target)
    return count


def sync_table(spark: SparkSession, listing: DataFrame, landed: DataFrame, feeds: list[str],
               table: str, source_root: str, table_root: str, database: str = "default") -> int:
    """Land one table's pending deliveries and make its new partitions visible to readers.

    ``landed`` is the landing area listing; a rerun after landing finds nothing pending and
    copies nothing. Returns the number of files landed.
    """
    pending = pending_for(listing, landed, feeds, table)
    count = land_pending(spark, pending, source_root, table_root)
    register_landed(spark, table_root, table, database)
    return count


def landed_contents(spark: SparkSession, table_root: str) -> DataFrame:
    """What the landed tables hold: rows and distinct ids per table and delivery date."""
    parts = []
    for table, column in ID_COLUMNS.items():
        rows = spark.read.parquet(f"{table_root.rstrip('/')}/{table}")
        dt = F.col("dt") if "dt" in rows.columns else F.lit(None)
        parts.append(rows.groupBy(F.lit(table).alias("table_name"), dt.cast("date").alias("dt")).agg(
            F.count("*").alias("rows"), F.count_distinct(F.when(F.col(column) != "", F.col(column))).alias("ids")))
    return reduce(DataFrame.unionByName, parts)


def sync_all(spark: SparkSession, listing: DataFrame, landed: DataFrame, source_root: str,
             table_root: str, database: str = "default") -> dict[str, int]:
    """Land the pending deliveries of every feed; returns the number of files landed per table."""
    return {table: sync_table(spark, listing, landed, feeds, table, source_root, table_root, database)
            for table, feeds in TABLE_FEEDS.items()}


def register_landed(spark: SparkSession, table_root: str, table: str,
                    database: str = "default") -> None:
    """Register a landed table and its partitions whenever it holds data.

    Registration is idempotent, so doing it on every run also covers a run that committed rows
    but stopped before registering them.
    """
    path = f"{table_root.rstrip('/')}/{table}"
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return
    register_table(spark, table, path, database)
