"""Combined views over the quarterly state-trip product and the device counts.

The quarterly product is computed per quarter from that quarter's deliveries; a week that
straddles two quarters therefore has a row in each. Combining re-sums those rows into one per
week, origin and destination, counting a missing side as 0 and dropping NULL keys, as a dataframe
``groupby().sum()`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.areas import NYC, StudyArea
from footfall.functions.dates import quarters_between
from footfall.operators.aggregates import ordered, resum
from footfall.operators.places import attach_labels
from footfall.operators.quarters import tag_quarters
from footfall.plans.panel import DEVICE_MEASURES, weekly_state_devices
from footfall.plans.trips import TRIP_SPLIT, state_trips

TRIP_KEYS = ["year_week", "origin", "destination"]
# Quarters whose state-trip outputs are combined.
COMBINED_QUARTERS = quarters_between("2019Q1", "2020Q4")


def quarterly_state_trips(distancing: DataFrame, quarters: list[str] = COMBINED_QUARTERS,
                          area: StudyArea = NYC, closed: str = "neither") -> DataFrame:
    """State trips of every quarter from one scan, with a ``quarter`` column."""
    return state_trips(tag_quarters(distancing, quarters, closed), area, extra_keys=("quarter",),
                       sort=False)


def combine_quarters(parts: DataFrame) -> DataFrame:
    """Re-sum stacked quarterly state-trip rows into one row per week, origin and destination."""
    return resum(parts, TRIP_KEYS, list(TRIP_SPLIT), fill_zero=True, drop_null_keys=True)


def combined_state_trips(distancing: DataFrame, quarters: list[str] = COMBINED_QUARTERS,
                         area: StudyArea = NYC) -> DataFrame:
    """Stacked quarterly city state trips with straddling weeks merged into one row.

    Summing the per-quarter sums equals summing every row of the listed quarters once, so the
    rows are tagged with their quarter (dropping deliveries on quarter boundaries) and grouped a
    single time; a side with no values becomes 0 and NULL keys are dropped.
    """
    tagged = tag_quarters(distancing, quarters, "neither")
    weekly = state_trips(tagged, area, sort=False)
    kept = weekly.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    return kept.select(*TRIP_KEYS, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m)
                                     for m in TRIP_SPLIT])


def named_state_trips(trips: DataFrame, states: DataFrame) -> DataFrame:
    """Trips with the origin's state name (``fips``, ``state``); NULL for the city or unknowns."""
    return attach_labels(trips, states, "origin", "fips", ["state"])


def state_trips_with_devices(trips: DataFrame, devices: DataFrame) -> DataFrame:
    """Trips with the origin's weekly device counts attached; no rate is computed."""
    d = devices.select(F.col("year_week").alias("_yw"), "state", *DEVICE_MEASURES)
    joined = trips.join(d, (trips["year_week"] == d["_yw"]) & (trips["origin"] == d["state"]),
                        "left")
    return joined.select(*[trips[c] for c in trips.columns], d["state"],
                         *[d[m] for m in DEVICE_MEASURES])


def combined_state_trips_with_devices(distancing: DataFrame, area: StudyArea = NYC) -> DataFrame:
    return state_trips_with_devices(combined_state_trips(distancing, area=area),
                                    weekly_state_devices(distancing, area))


def preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (NULLs last), each with the product's total row count.

    The count is a scalar subquery, so the preview stays one lazy plan; ``limit`` after a sort
    becomes a per-task top-n followed by a merge of at most ``n`` rows per task.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    return ordered(df, keys).limit(n).withColumn("total_rows", total)
