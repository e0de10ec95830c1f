"""Place visit products: daily and weekly visits of city places, unpacked from weekly patterns.

Every product takes the ``weekly_patterns`` and (where it attaches place attributes)
``core_poi`` DataFrames plus a delivery period, and returns a lazy DataFrame. The period filter
is a bare predicate on ``dt``, so a partitioned table is pruned to the period's deliveries.

Scale notes. The city filter is OR-ed ``startswith`` on ``poi_cbg`` and reaches the Parquet
reader. Daily arrays are unpacked with ``posexplode`` inside the scan stage. Where a product
aggregates, visits are first summed per place (partial aggregation runs before the shuffle), so
a place or block group holding a large share of the rows sends only one row per key and day into
the place join instead of all of its raw rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.areas import (NYC, StudyArea, borocode_of, borough_of, code_level,
                                      county_of, in_city)
from footfall.functions.dates import day_of, iso_year_week
from footfall.operators.aggregates import filter_period, ordered, split_sums
from footfall.operators.places import PLACE_ID, attach_places, place_dimension
from footfall.operators.series import counts_in, explode_counts, explode_days, explode_hours, series_extremes
from footfall.session import checkpoint_root

INDUSTRY_LEVELS = {2: "sector", 3: "subsector"}


def city_patterns(patterns: DataFrame, start: date, end: date, area: StudyArea = NYC,
                  closed: str = "neither") -> DataFrame:
    """Weekly rows of city places delivered in the period."""
    return filter_period(patterns, start, end, closed).where(in_city("poi_cbg", area))


def daily_nyc_poivisits(patterns: DataFrame, poi: DataFrame, start: date, end: date,
                        area: StudyArea = NYC, closed: str = "neither", snapshot: date | None = None,
                        extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per city weekly row, day and matching place row, with place attributes.

    Weekly rows are joined before their days are unpacked, so the join moves a seventh of the
    rows it would move after unpacking.
    """
    weekly = city_patterns(patterns, start, end, area, closed).select(
        *extra_keys, PLACE_ID, "location_name", "poi_cbg", "date_range_start", "visits_by_day")
    dim = place_dimension(poi, ["naics_code", "street_address", "latitude", "longitude"], area,
                          snapshot)
    joined = attach_places(weekly, dim)
    daily = explode_days(joined, keep=[*extra_keys, "location_name", "street_address", "poi_cbg", "naics_code",
                                       "latitude", "longitude"])
    out = daily.select(
        *extra_keys,
        "date",
        F.col("location_name").alias("poi"),
        F.col("street_address").alias("address"),
        "poi_cbg",
        "naics_code",
        F.col("visits").cast("bigint").alias("visits"),
        "latitude",
        "longitude",
    )
    # Ordered by date and block group; the other columns only break ties, so that the range
    # partitioning behind the sort can split a block group holding a large share of the rows.
    return ordered(out, [*extra_keys, "date", "poi_cbg", "poi", "address", "naics_code", "visits", "latitude",
                         "longitude"])


def daily_visits_by_industry(patterns: DataFrame, poi: DataFrame, start: date, end: date,
                             naics_width: int = 2, by_zip: bool = False, area: StudyArea = NYC,
                             closed: str = "neither", snapshot: date | None = None,
                             extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily city visits per county (and postal code) and NAICS sector or subsector.

    ``naics_width`` 2 gives a ``sector`` column, 3 a ``subsector`` column. Places missing from
    the snapshot, or with a NULL code, form a NULL group; an empty code forms ``''``.
    """
    weekly = city_patterns(patterns, start, end, area, closed)
    return industry_visits(weekly, poi, naics_width, by_zip, area, snapshot, extra_keys)


def industry_visits(weekly: DataFrame, poi: DataFrame, naics_width: int = 2,
                    by_zip: bool = False, area: StudyArea = NYC, snapshot: date | None = None,
                    extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily visits per county (and postal code) and NAICS level of already-filtered rows.

    ``extra_keys`` are weekly-row columns carried as leading group keys (e.g. ``quarter``).
    """
    code_name = INDUSTRY_LEVELS[naics_width]
    fact_keys = [*extra_keys, county_of("poi_cbg").alias("fips_county")]
    if by_zip:
        fact_keys.append(F.col("postal_code").alias("zipcode"))
    zip_key = ["zipcode"] if by_zip else []
    # Places are joined to the weekly rows; days are unpacked after it and summed where they are.
    facts = weekly.select(PLACE_ID, "date_range_start", "visits_by_day", *fact_keys)
    dim = place_dimension(poi, ["naics_code", "top_category", "sub_category"], area, snapshot)
    daily = explode_days(attach_places(facts, dim), keep=[
        *extra_keys, "fips_county", *zip_key, code_level("naics_code", naics_width).alias(code_name)])
    summed = daily.groupBy(*extra_keys, "date", "fips_county", *zip_key, code_name) \
        .agg(F.sum("visits").cast("bigint").alias("total_visits"))
    columns = [*extra_keys, "date", borough_of("fips_county", area).alias("borough"),
               borocode_of("fips_county", area).alias("borocode"), *zip_key,
               "fips_county", code_name, "total_visits"]
    order = [*extra_keys, "date", "borocode", *zip_key]
    return ordered(summed.select(*columns), order)


def weekly_nyc_poivisits(patterns: DataFrame, poi: DataFrame, start: date, end: date,
                         area: StudyArea = NYC, closed: str = "neither", snapshot: date | None = None,
                         extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Weekday, weekend and total visits per ISO week of each city place's attributes.

    The place id is not a key: places whose name, address, block group, NAICS code and
    coordinates all match are merged.
    """
    weekly = city_patterns(patterns, start, end, area, closed)
    daily = explode_days(weekly, keep=[*extra_keys, PLACE_ID, "location_name", "poi_cbg"])
    names = ("visits_weekday", "visits_weekend", "visits_total")
    per_place = daily.groupBy(*extra_keys, PLACE_ID, "location_name", "poi_cbg",
                              iso_year_week("date").alias("year_week")) \
        .agg(*split_sums("date", "visits", names))
    dim = place_dimension(poi, ["naics_code", "street_address", "latitude", "longitude"], area,
                          snapshot)
    joined = attach_places(per_place, dim)
    summed = joined.groupBy(
        *extra_keys, "year_week", F.col("location_name").alias("poi"), F.col("street_address").alias("address"),
        "poi_cbg", "naics_code", "latitude", "longitude",
    ).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
    out = summed.select(*extra_keys, "year_week", "poi", "address", "poi_cbg", "naics_code", *names,
                        "latitude", "longitude")
    return ordered(out, [*extra_keys, "year_week", "poi_cbg"])


def ops_weekly_nyc_poivisits(patterns: DataFrame, start: date, end: date,
                             area: StudyArea = NYC, closed: str = "neither",
                             extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Weekly visit split per city place with visitors, dwell and daily and hourly extremes."""
    weekly = city_patterns(patterns, start, end, area, closed) \
        .withColumn("_days", counts_in(patterns, "visits_by_day")) \
        .withColumn("_hours", counts_in(patterns, "visits_by_each_hour"))
    max_day, min_day = series_extremes(F.col("_days"))
    max_hour, min_hour = series_extremes(F.col("_hours"))
    row_keys = [
        *extra_keys,
        PLACE_ID,
        F.col("location_name").alias("poi"),
        "poi_cbg",
        F.col("raw_visitor_counts").alias("visitors_total"),
        max_day.alias("max_visits_per_day"),
        min_day.alias("min_visits_per_day"),
        max_hour.alias("max_visits_per_hour"),
        min_hour.alias("min_visits_per_hour"),
        "median_dwell",
    ]
    daily = explode_days(weekly, values=F.col("_days"), keep=row_keys)
    names = ("visits_weekday", "visits_weekend", "visits_total")
    summed = daily.groupBy(
        *extra_keys, PLACE_ID, iso_year_week("date").alias("year_week"), "poi", "poi_cbg", "visitors_total",
        "max_visits_per_day", "min_visits_per_day", "max_visits_per_hour", "min_visits_per_hour",
        "median_dwell",
    ).agg(*split_sums("date", "visits", names))
    out = summed.select(
        *extra_keys, PLACE_ID, "year_week", "poi", "poi_cbg",
        *[F.col(n).cast("bigint").alias(n) for n in names],
        "visitors_total", "max_visits_per_day", "min_visits_per_day", "max_visits_per_hour",
        "min_visits_per_hour", "median_dwell")
    return ordered(out, [*extra_keys, "year_week", "poi_cbg"])


def weekly_nyc_poivisits_by_visitor_home_cbg(patterns: DataFrame, start: date, end: date,
                                             area: StudyArea = NYC, closed: str = "neither",
                                             extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per city weekly row and entry of its visitor home map (keys as written)."""
    weekly = city_patterns(patterns, start, end, area, closed)
    return explode_counts(
        weekly, "visitor_home_cbgs",
        keep=[*extra_keys, iso_year_week(day_of("date_range_start")).alias("year_week"),
              F.col("location_name").alias("poi"), "poi_cbg"],
        key_name="visitor_home_cbg", value_name="visits")


def daily_place_visits(patterns: DataFrame) -> DataFrame:
    """Every weekly row's daily array as dated rows, for all places and deliveries."""
    return explode_days(patterns, keep=[PLACE_ID, "poi_cbg", "dt"]) \
        .select(PLACE_ID, "poi_cbg", "dt", "date", "visits")


def hourly_place_visits(patterns: DataFrame) -> DataFrame:
    """Every weekly row's hourly array as rows stamped with the local hour (no zone shift)."""
    return explode_hours(patterns, keep=[PLACE_ID, "dt"]) \
        .select(PLACE_ID, "dt", "hour_start", "visits")


def visitor_home_flows(patterns: DataFrame) -> DataFrame:
    """Every weekly row's visitor home map as (place, week, home block group, visitors) rows."""
    return explode_counts(
        patterns, "visitor_home_cbgs",
        keep=[PLACE_ID, "poi_cbg", day_of("date_range_start").alias("week_start")],
        key_name="visitor_home_cbg", value_name="visitors")


def borough_visitor_home_share(patterns: DataFrame, start: date, end: date,
                               area: StudyArea = NYC, closed: str = "neither") -> DataFrame:
    """Weekly visitors to each borough's places by where they live: same borough, another
    borough of the city, or outside the city (including non-US home keys).

    Visitor counts come from the home maps; one grouped sum per week and borough.
    """
    weekly = city_patterns(patterns, start, end, area, closed)
    flows = explode_counts(weekly, "visitor_home_cbgs",
                           keep=[iso_year_week(day_of("date_range_start")).alias("year_week"),
                                 county_of("poi_cbg").alias("fips_county")],
                           key_name="home", value_name="visitors")
    same = county_of("home") == F.col("fips_county")
    other_city = in_city("home", area) & ~same
    v = F.col("visitors")
    summed = flows.groupBy("year_week", "fips_county").agg(
        F.coalesce(F.sum(v), F.lit(0)).alias("visitors"),
        F.coalesce(F.sum(F.when(same, v)), F.lit(0)).alias("same_borough"),
        F.coalesce(F.sum(F.when(other_city, v)), F.lit(0)).alias("other_boroughs"),
        F.coalesce(F.sum(F.when(~same & ~other_city, v)), F.lit(0)).alias("outside_city"))
    share = F.when(F.col("visitors") > 0,
                   F.col("same_borough").cast("double") / F.col("visitors").cast("double"))
    out = summed.select("year_week", borough_of("fips_county", area).alias("borough"),
                        "fips_county", *[F.col(c).cast("bigint").alias(c) for c in
                                         ("visitors", "same_borough", "other_boroughs",
                                          "outside_city")],
                        share.alias("same_borough_share"))
    return ordered(out, ["year_week", "fips_county"])


DAILY_INDUSTRY_PRODUCTS = {
    "daily_borough_poivisits_by_sector": (2, False),
    "daily_borough_poivisits_by_subsector": (3, False),
    "daily_zip_poivisits_by_sector": (2, True),
    "daily_zip_poivisits_by_subsector": (3, True),
}


def daily_industry_family(patterns: DataFrame, poi: DataFrame, start: date, end: date,
                          area: StudyArea = NYC, closed: str = "neither",
                          snapshot: date | None = None,
                          extra_keys: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The four daily county/zip by sector/subsector products from one scan of the period.

    The weekly rows are unpacked, summed per place, day, county and postal code, and joined to
    the place dimension once; that place-level table is checkpointed and each product is a
    grouped sum over it. Each result equals the product computed on its own.
    """
    weekly = city_patterns(patterns, start, end, area, closed)
    daily = explode_days(weekly, keep=[*extra_keys, PLACE_ID, county_of("poi_cbg").alias("fips_county"),
                                       F.col("postal_code").alias("zipcode")])
    per_place = daily.groupBy(*extra_keys, PLACE_ID, "date", "fips_county", "zipcode") \
        .agg(F.sum("visits").alias("visits"))
    dim = place_dimension(poi, ["naics_code", "top_category", "sub_category"], area, snapshot)
    checkpoint_root(patterns.sparkSession)
    base = attach_places(per_place, dim).select(
        *extra_keys, "date", "fips_county", "zipcode", "naics_code", "visits").checkpoint()
    out = {}
    for name, (width, by_zip) in DAILY_INDUSTRY_PRODUCTS.items():
        code_name = INDUSTRY_LEVELS[width]
        zip_key = ["zipcode"] if by_zip else []
        summed = base.groupBy(*extra_keys, "date", "fips_county", *zip_key,
                              code_level("naics_code", width).alias(code_name)) \
            .agg(F.sum("visits").cast("bigint").alias("total_visits"))
        columns = [*extra_keys, "date", borough_of("fips_county", area).alias("borough"),
                   borocode_of("fips_county", area).alias("borocode"), *zip_key,
                   "fips_county", code_name, "total_visits"]
        out[name] = ordered(summed.select(*columns), [*extra_keys, "date", "borocode", *zip_key])
    return out
