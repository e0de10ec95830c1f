"""Register landed tables in the session catalog and make their partitions visible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.tables import PARTITIONED, SCHEMAS

LANDED_KEY = r"^([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"


def landed_partitions(landed: DataFrame) -> DataFrame:
    """One row per (table, dt) named by the landed keys ``<table>/dt=YYYY-MM-DD/<file>``.

    Keys without ``dt=`` belong to unpartitioned tables and give no row.
    """
    parts = landed.select(F.regexp_extract("key", LANDED_KEY, 1).alias("table_name"),
                          F.regexp_extract("key", LANDED_KEY, 2).alias("_dt"))
    return parts.where(F.col("table_name") != "") \
        .select("table_name", F.col("_dt").cast("date").alias("dt")).distinct()


def _ddl(name: str) -> str:
    """Column list of a landed table: its fixed schema, what landing adds and ``dt``."""
    schema = SCHEMAS.get(name)
    if schema is None:
        return ""
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
    cols += ["`source_key` string", "`unread` string"]
    if name in PARTITIONED:
        cols.append("`dt` date")
    return f"({', '.join(cols)}) "


def register_table(spark: SparkSession, name: str, location: str, database: str = "default") -> None:
    """Declare a landed Parquet table if absent and pick up partitions added since.

    Tables without a fixed schema take that of their files.
    """
    partition = "PARTITIONED BY (dt) " if name in PARTITIONED and name in SCHEMAS else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` {_ddl(name)}USING parquet "
              f"{partition}LOCATION '{location}'")
    if name in PARTITIONED:
        spark.sql(f"ALTER TABLE `{database}`.`{name}` RECOVER PARTITIONS")


def register_tables(spark: SparkSession, root: str, names: list[str],
                    database: str = "default") -> None:
    """Register every named table stored as ``<root>/<name>``."""
    for name in names:
        register_table(spark, name, f"{root.rstrip('/')}/{name}", database)


def table_partitions(spark: SparkSession, name: str, database: str = "default") -> DataFrame:
    """The partitions a registered table currently exposes, as (table_name, dt)."""
    shown = spark.sql(f"SHOW PARTITIONS `{database}`.`{name}`")
    return shown.select(F.lit(name).alias("table_name"),
                        F.regexp_extract("partition", r"dt=([0-9-]+)", 1).cast("date").alias("dt"))
