"""How widely counties draw their visitors, from stored weekly summaries.

Distinct counts do not add up over weeks, but their sketches do: each delivery adds one sketch per
county and week, and any period's count is the union of its sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.areas import county_of
from footfall.functions.dates import day_of
from footfall.operators.series import explode_counts

#: 2 ** 14 registers: a standard error of 0.8 %; small sets are exact.
PRECISION = 14


def weekly_catchments(patterns: DataFrame) -> DataFrame:
    """(county, week_start, homes): a sketch of the visitors' home block groups."""
    return explode_counts(patterns.where(F.col("poi_cbg").isNotNull()), "visitor_home_cbgs",
                          keep=[county_of("poi_cbg").alias("county"), day_of("date_range_start").alias("week_start")],
                          key_name="home") \
        .groupBy("county", "week_start").agg(F.hll_sketch_agg("home", F.lit(PRECISION)).alias("homes"))


def add_catchments(delivery: DataFrame, path: str) -> None:
    """Add a delivery's sketches to the stored ones; nothing earlier is read. Adding it again, or
    rows of a week already there, changes no count."""
    weekly_catchments(delivery).write.mode("append").parquet(path)


def rolling_catchment(catchments: DataFrame) -> DataFrame:
    """Estimated distinct home block groups per county over the 13 and 52 weeks up to each week.

    A county has one sketch a week after the first step, so the join within a county is as small as
    its number of weeks.
    """
    weeks = catchments.groupBy("county", "week_start").agg(F.hll_union_agg("homes").alias("homes"))
    to = weeks.select("county", F.col("week_start").alias("to"))
    age = F.date_diff("to", "week_start")
    return to.join(weeks, "county").where(age.between(0, 357)).groupBy("county", F.col("to").alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age <= 84, F.col("homes")))).alias("home_cbgs_13w"),
        F.hll_sketch_estimate(F.hll_union_agg("homes")).alias("home_cbgs_52w"))
