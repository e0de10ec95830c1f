"""One current row per place and week, kept up to date as deliveries arrive.

Vendors deliver a week again when they correct it. The table is partitioned by week, so merging a
delivery reads and replaces only the weeks that it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import day_of
from footfall.operators.places import PLACE_ID
from footfall.session import work_dir

# The newest delivery wins; these break ties between its rows.
PRECEDENCE = ["dt", "raw_visit_counts", "visits_by_day", "poi_cbg"]


def current_rows(patterns: DataFrame) -> DataFrame:
    """The current weekly row of each place and week, with its first delivery date.

    Takes weekly rows or rows of this function's own result, so results can be merged in any order.
    The maximum of one struct picks a whole row, combined before the shuffle.
    """
    first = F.least("first_dt", "dt") if "first_dt" in patterns.columns else F.col("dt")
    values = [c for c in patterns.columns if c not in (PLACE_ID, "week_start", "first_dt")]
    row = F.struct(*PRECEDENCE, *[c for c in values if c not in PRECEDENCE])
    best = patterns.groupBy(PLACE_ID, day_of("date_range_start").alias("week_start")) \
        .agg(F.max(row).alias("row"), F.min(first).alias("first_dt"))
    return best.select(PLACE_ID, *[F.col(f"row.{c}").alias(c) for c in values], "first_dt", "week_start")


def write_current(rows: DataFrame, path: str) -> None:
    """Write current rows, replacing the weeks they contain and no others.

    The hint gathers small weeks in few files and splits large ones by their measured size.
    """
    rows.hint("rebalance", "week_start").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("week_start").parquet(path)


def merge_delivery(spark: SparkSession, delivery: DataFrame, path: str) -> None:
    """Merge newly delivered weekly rows into the table at ``path``.

    What reaches the driver is the list of the delivery's weeks. The merged weeks are staged before
    they replace the ones they were read from; merging a delivery again changes nothing.
    """
    fresh = current_rows(delivery)
    weeks = [r[0] for r in fresh.select("week_start").distinct().collect()]
    # Rows without a start date are a week of their own, which ``isin`` would never match.
    week = F.col("week_start")
    mine = F.when(week.isNull(), F.lit(None in weeks)).otherwise(week.isin([w for w in weeks if w is not None]))
    held = spark.read.schema(fresh.schema).parquet(path).where(mine)
    staged = work_dir(spark, "merged-weeks")
    current_rows(held.unionByName(fresh)).write.parquet(staged)
    write_current(spark.read.schema(fresh.schema).parquet(staged), path)
