"""Keep products current as rows arrive: running device counts and refreshed quarters.

Both jobs keep their state in their output tables, not in a streaming state store, and every
write is keyed so that a micro-batch retried after a failure replaces its own earlier output
instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.areas import NYC, StudyArea, county_of, in_region
from footfall.functions.dates import day_of, iso_year_week, quarter_label
from footfall.functions.packed import integer_or_null
from footfall.operators.quarters import tag_quarters
from footfall.plans.trips import state_trips
from footfall.sinks.publish import publish

ORIGIN = "origin_census_block_group"
MEASURES = ("device_count", "completely_home_device_count")


def county_partials(rows: DataFrame, area: StudyArea = NYC) -> DataFrame:
    """Partial device sums per raw start text and region county of some rows."""
    region = rows.where(in_region(ORIGIN, area))
    return region.groupBy("date_range_start", county_of(ORIGIN).alias("origin_fips")).agg(
        *[F.sum(integer_or_null(m)).alias(m) for m in MEASURES])


def stream_county_device_counts(stream: DataFrame, out: str, checkpoint: str,
                                area: StudyArea = NYC) -> None:
    """Drain a distancing stream into per-batch partial county sums under ``out``.

    Each micro-batch overwrites its own ``batch=<id>`` partition, so a retried batch replaces
    rather than repeats its sums. ``current_county_device_counts`` folds the partials.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        county_partials(batch, area).withColumn("batch", F.lit(batch_id)) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch").parquet(out)

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


PARTIALS_SCHEMA = ("date_range_start string, origin_fips string, device_count bigint, "
                   "completely_home_device_count bigint, batch bigint")


def current_county_device_counts(spark: SparkSession, out: str) -> DataFrame:
    """The running county device counts: all batch partials summed per start text and county.

    Read with the partials' schema, so that a stream whose batches held no region rows (and so
    wrote no files) gives an empty result.
    """
    try:
        partials = spark.read.schema(PARTIALS_SCHEMA).parquet(out)
    except AnalysisException:
        partials = spark.createDataFrame([], PARTIALS_SCHEMA)
    summed = partials.groupBy("date_range_start", "origin_fips").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    return summed.select("date_range_start",
                         iso_year_week(day_of("date_range_start")).alias("year_week"),
                         "origin_fips", *MEASURES)


def touched_quarters(batch: DataFrame) -> list[str]:
    """Quarters whose strict interior (first day < dt < last day) holds a row of the batch."""
    q_first = F.trunc("dt", "quarter")
    q_last = F.last_day(F.add_months(q_first, 2))
    inside = batch.where((F.col("dt") > q_first) & (F.col("dt") < q_last))
    return sorted(r[0] for r in inside.select(quarter_label("dt")).distinct().collect())


def stream_refresh_quarters(stream: DataFrame, history: Callable[[], DataFrame],
                            product: Callable[[DataFrame, list[str]], DataFrame], out: str,
                            checkpoint: str) -> None:
    """Recompute and replace the published quarters of a product that received rows.

    ``history`` returns the full input table including the rows of the batch (the landed table
    the ingestion stream writes); ``product(history, quarters)`` computes those quarters with a
    ``quarter`` column. Only touched quarters are recomputed, from one scan, and replaced by
    dynamic partition overwrite; late rows touch and so refresh their old quarter.
    """
    def refresh(batch: DataFrame, _batch_id: int) -> None:
        quarters = touched_quarters(batch)
        if quarters:
            publish(product(history(), quarters), out, partition_by="quarter")

    query = (stream.writeStream.foreachBatch(refresh)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_refresh_state_trips(stream: DataFrame, history: Callable[[], DataFrame], out: str,
                               checkpoint: str, area: StudyArea = NYC) -> None:
    """Keep the published quarters of city state trips current as distancing rows arrive."""
    def product(rows: DataFrame, quarters: list[str]) -> DataFrame:
        return state_trips(tag_quarters(rows, quarters, "neither"), area,
                           extra_keys=("quarter",), sort=False)

    stream_refresh_quarters(stream, history, product, out, checkpoint)
