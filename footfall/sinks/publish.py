"""Publish products: replace only the written quarters, as Parquet or gzip-compressed CSV.

Partitioned publishing uses dynamic partition overwrite: Spark writes the new files to a staging
folder and swaps in only the partitions present in the new result when the job commits, so a job
that fails leaves the previous output readable and other quarters are never touched. A computed
quarter with no rows is replaced by an empty partition through a static ``INSERT OVERWRITE``, so
it does not keep stale rows.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import work_dir


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        return w.format("csv").option("header", True).option("compression", "gzip") \
            .option("escape", '"')
    if fmt == "parquet":
        return w.format("parquet")
    raise ValueError(f"format must be parquet or csv, not {fmt!r}")


def _computed(df: DataFrame) -> DataFrame:
    """The result written to the shared work folder and read back in the same order. Replacing a
    whole table deletes the old files first, so nothing may fail once that has begun."""
    path = work_dir(df.sparkSession, "publish")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet",
            sort_by: list[str] | None = None) -> None:
    """Write a product; with ``partition_by`` only the partitions present are replaced.

    ``sort_by`` orders rows within each output file (NULLs last).
    """
    if sort_by:
        # The writer sorts by partition again unless the rows already come in that order.
        keys = [k for k in sort_by if k != partition_by]
        first = [F.col(partition_by)] if partition_by else []
        df = df.sortWithinPartitions(*first, *[F.asc_nulls_last(k) for k in keys])
    if not partition_by:
        df = _computed(df)
    writer = _writer(df, fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)


def publish_single(df: DataFrame, path: str, fmt: str = "parquet",
                   sort_by: list[str] | None = None) -> None:
    """Write a whole product as one sorted file (for small products published as one file)."""
    # Only the writing is one task; what leads up to it stays distributed.
    out = _computed(df).repartition(1)
    if sort_by:
        out = out.sortWithinPartitions(*[F.asc_nulls_last(k) for k in sort_by])
    _writer(out, fmt).save(path)


def publish_quarters(spark: SparkSession, df: DataFrame, path: str, quarters: list[str],
                     fmt: str = "parquet", sort_by: list[str] | None = None,
                     column: str = "quarter") -> None:
    """Replace the given quarters of a table partitioned by ``quarter``; others stay as they are.

    Quarters in ``quarters`` that the new result lacks are overwritten with an empty partition.
    """
    # Kept on executor disks so that listing the written quarters does not recompute the product.
    df = df.where(F.col(column).isin(list(quarters))).persist(StorageLevel.DISK_ONLY)
    try:
        publish(df, path, partition_by=column, fmt=fmt, sort_by=sort_by)
        present = {r[0] for r in df.select(column).distinct().collect()}
    finally:
        df.unpersist()
    empty = [q for q in quarters if q not in present]
    if not empty:
        return
    table = f"published_{uuid.uuid4().hex[:8]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields
                        if f.name != column)
    options = "OPTIONS (header 'true', compression 'gzip')" if fmt == "csv" else ""
    spark.sql(f"CREATE TABLE `{table}` ({columns}, `{column}` string) USING {fmt} {options} "
              f"PARTITIONED BY (`{column}`) LOCATION '{path}'")
    nothing = df.drop(column).limit(0)
    nothing.createOrReplaceTempView(f"{table}_empty")
    try:
        spark.sql(f"ALTER TABLE `{table}` RECOVER PARTITIONS")
        for q in empty:
            spark.sql(f"INSERT OVERWRITE TABLE `{table}` PARTITION (`{column}` = '{q}') "
                      f"SELECT * FROM `{table}_empty`")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{table}`")
        spark.catalog.dropTempView(f"{table}_empty")


def publish_quarter(spark: SparkSession, df: DataFrame, path: str, quarter: str,
                    fmt: str = "parquet", sort_by: list[str] | None = None) -> None:
    """Publish one period's product as quarter ``quarter`` of its table, replacing only it."""
    publish_quarters(spark, df.withColumn("quarter", F.lit(quarter)), path, [quarter], fmt,
                     sort_by)


def read_published(spark: SparkSession, path: str, fmt: str = "parquet",
                   schema: str | None = None) -> DataFrame:
    """Read a published table (all quarters) back.

    Pass ``schema`` when a partition column holds codes, so that values such as ``06`` are read
    as text rather than inferred as numbers.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').csv(path)
    return reader.parquet(path)
