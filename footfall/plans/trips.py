"""Trip products: origin-destination flows unpacked from the daily distancing rows.

Each distancing row holds an origin block group and a JSON map of destination block group to
device count. Edges are filtered inside the map (``map_filter``) before they become rows, so
only edges the product keeps are generated, and every weekly split is a partial aggregation
before its shuffle: a hot origin or destination reduces to one row per key within each task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.areas import (NYC, StudyArea, borough_of, county_of, in_city, in_region,
                                      state_or_city)
from footfall.functions.dates import day_of, iso_year_week, quarter_label
from footfall.operators.aggregates import distinct_count, filter_period, ordered
from footfall.operators.quarters import tag_quarters
from footfall.operators.series import explode_counts

ORIGIN = "origin_census_block_group"
TRIP_SPLIT = ("weekday_trips", "weekend_trips", "all_trips")


def trip_edges(distancing: DataFrame) -> DataFrame:
    """Every row's destination map as (origin, day, dt, destination, trips) edges."""
    return explode_counts(distancing, "destination_cbgs",
                          keep=[ORIGIN, day_of("date_range_start").alias("day"), "dt"],
                          key_name="destination_cbg", value_name="trips")


def _split(edges: DataFrame, keys: list[str | Column]) -> DataFrame:
    return edges.groupBy(*keys).agg(*[c.cast("bigint").alias(n) for c, n in zip(
        [F.sum(F.when(~(F.weekday("day") >= 5), F.col("trips"))),
         F.sum(F.when(F.weekday("day") >= 5, F.col("trips"))),
         F.sum("trips")], TRIP_SPLIT)])


def county_trips(rows: DataFrame, area: StudyArea = NYC, extra_keys: tuple[str, ...] = (),
                 sort: bool = True) -> DataFrame:
    """Weekly county-to-county trips among the region's states for already-filtered rows."""
    rows = rows.where(in_region(ORIGIN, area))
    edges = explode_counts(
        rows, "destination_cbgs",
        keep=[*extra_keys, county_of(ORIGIN).alias("fips_county_origin"),
              day_of("date_range_start").alias("day")],
        key_name="destination", value_name="trips",
        entry_filter=lambda k, _v: in_region(k, area))
    out = _split(edges, [*extra_keys, iso_year_week("day").alias("year_week"),
                         "fips_county_origin",
                         county_of("destination").alias("fips_county_destination")])
    if not sort:
        return out
    return ordered(out, [*extra_keys, "year_week", "fips_county_origin",
                         "fips_county_destination"])


def weekly_county_trips(distancing: DataFrame, start: date, end: date, area: StudyArea = NYC,
                        closed: str = "neither", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Weekly weekday/weekend trips between counties when both ends are in the region."""
    return county_trips(filter_period(distancing, start, end, closed), area, extra_keys)


def state_trips(rows: DataFrame, area: StudyArea = NYC, extra_keys: tuple[str, ...] = (),
                sort: bool = True) -> DataFrame:
    """Weekly trips with either end in the city, each end labelled with the city or its state."""
    origin_in_city = in_city(ORIGIN, area)
    edges = explode_counts(
        rows, "destination_cbgs",
        keep=[*extra_keys, state_or_city(ORIGIN, area).alias("origin"),
              day_of("date_range_start").alias("day")],
        key_name="destination_cbg", value_name="trips",
        entry_filter=lambda k, _v: origin_in_city | in_city(k, area))
    out = _split(edges, [*extra_keys, iso_year_week("day").alias("year_week"), "origin",
                         state_or_city("destination_cbg", area).alias("destination")])
    if not sort:
        return out
    return ordered(out, [*extra_keys, "year_week", "origin", "destination"])


def weekly_state_trips(distancing: DataFrame, start: date, end: date, area: StudyArea = NYC,
                       closed: str = "neither", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Weekly trips into, out of and within the city, by state at the other end."""
    return state_trips(filter_period(distancing, start, end, closed), area, extra_keys)


def backfill_weekly_county_trips(distancing: DataFrame, quarters: list[str],
                                 area: StudyArea = NYC, closed: str = "neither") -> DataFrame:
    """County trips of every quarter at once, each quarter computed from its own deliveries."""
    tagged = tag_quarters(distancing, quarters, closed)
    return county_trips(tagged, area, extra_keys=("quarter",))


def quarter_to_date_state_trips(distancing: DataFrame, today: date | Column,
                                area: StudyArea = NYC) -> DataFrame:
    """City state trips delivered since the start of ``today``'s quarter, labelled by quarter.

    ``today`` may be a date or a scalar column (such as the newest delivery date).
    """
    today = F.lit(today) if isinstance(today, date) else today
    start = F.trunc(today, "quarter")
    rows = distancing.where((F.col("dt") > start) & (F.col("dt") < today))
    out = state_trips(rows, area)
    return out.select(quarter_label(today).alias("quarter"), *out.columns)


def top_city_destinations(distancing: DataFrame, n: int = 10, area: StudyArea = NYC) -> DataFrame:
    """Per ISO week, the ``n`` destination block groups receiving most trips from city origins.

    Trips are summed per week and destination first (a partial aggregation), and the ranking is a
    window over those sums, so the sort per week handles one row per destination.
    """
    rows = distancing.where(in_city(ORIGIN, area))
    edges = explode_counts(rows, "destination_cbgs",
                           keep=[ORIGIN, day_of("date_range_start").alias("day")],
                           key_name="destination_cbg", value_name="trips",
                           entry_filter=lambda k, _v: k != F.col(ORIGIN))
    summed = edges.groupBy(iso_year_week("day").alias("year_week"), "destination_cbg") \
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    w = Window.partitionBy("year_week").orderBy(F.desc_nulls_last("trips"),
                                                F.asc("destination_cbg"))
    ranked = summed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("year_week", F.col("rank").cast("int"), "destination_cbg", "trips")


def approx_origins_per_destination_county(distancing: DataFrame,
                                          rsd: float | None = None) -> DataFrame:
    """Distinct origin block groups sending trips to each destination county per ISO week.

    Exact unless ``rsd`` asks for a HyperLogLog++ estimate (see ``distinct_count``).
    """
    rows = distancing.where(F.col(ORIGIN).isNotNull())
    edges = explode_counts(rows, "destination_cbgs",
                           keep=[ORIGIN, day_of("date_range_start").alias("day")],
                           key_name="destination_cbg", value_name="trips",
                           entry_filter=lambda _k, v: v > 0)
    return distinct_count(edges, [iso_year_week("day").alias("year_week"),
                                  county_of("destination_cbg").alias("destination_county")],
                          ORIGIN, "origins", rsd)


def weekly_borough_trips(distancing: DataFrame, start: date, end: date, area: StudyArea = NYC,
                         closed: str = "neither", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Weekly weekday/weekend trips between the city's boroughs (both ends in the city).

    Grouping is on the county codes, which map one to one to boroughs; labels are added after
    the aggregation.
    """
    rows = filter_period(distancing, start, end, closed).where(in_city(ORIGIN, area))
    edges = explode_counts(rows, "destination_cbgs",
                           keep=[*extra_keys, county_of(ORIGIN).alias("_o"), day_of("date_range_start").alias("day")],
                           key_name="destination", value_name="trips",
                           entry_filter=lambda k, _v: in_city(k, area))
    out = _split(edges, [*extra_keys, iso_year_week("day").alias("year_week"), "_o",
                         county_of("destination").alias("_d")])
    labelled = out.select(*extra_keys, "year_week", borough_of("_o", area).alias("origin_borough"),
                          borough_of("_d", area).alias("destination_borough"), *TRIP_SPLIT)
    return ordered(labelled, [*extra_keys, "year_week", "origin_borough", "destination_borough"])
