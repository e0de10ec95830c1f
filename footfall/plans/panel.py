"""Device panel products: device counts from distancing rows and residents from the home panel.

All of these are single grouped sums with partial aggregation before the shuffle; the group
keys (day text, county or state) are few per day, so a hot county is combined map-side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.areas import (NYC, StudyArea, borocode_of, borough_of, county_of,
                                      in_city, in_region, state_or_city)
from footfall.functions.dates import calendar_year_week, day_of, iso_year_week, quarter_label
from footfall.functions.packed import integer_or_null
from footfall.operators.aggregates import ordered, resum

ORIGIN = "origin_census_block_group"
DEVICE_MEASURES = ("device_count", "completely_home_device_count")
PANEL_START = date(2019, 1, 1)


def _device_sums() -> list:
    return [F.sum(integer_or_null(m)).alias(m) for m in DEVICE_MEASURES]


def device_counts_by_county(distancing: DataFrame, area: StudyArea = NYC) -> DataFrame:
    """Device and stay-at-home sums per region county and raw start timestamp, all history.

    Grouping is on the raw timestamp text, so a county has one row per day (and per distinct
    UTC offset); the output shows only the ISO week, so rows of one week may repeat.
    """
    rows = distancing.where(in_region(ORIGIN, area))
    summed = rows.groupBy("date_range_start", county_of(ORIGIN).alias("origin_fips")) \
        .agg(*_device_sums())
    return summed.select(iso_year_week(day_of("date_range_start")).alias("year_week"),
                         "origin_fips", *DEVICE_MEASURES)


def device_counts_by_county_keyed(distancing: DataFrame, area: StudyArea = NYC) -> DataFrame:
    """``device_counts_by_county`` with its raw start text, which identifies each row."""
    rows = distancing.where(in_region(ORIGIN, area))
    summed = rows.groupBy("date_range_start", county_of(ORIGIN).alias("origin_fips")) \
        .agg(*_device_sums())
    return summed.select("date_range_start",
                         iso_year_week(day_of("date_range_start")).alias("year_week"),
                         "origin_fips", *DEVICE_MEASURES)


def device_counts_by_state(distancing: DataFrame, area: StudyArea = NYC) -> DataFrame:
    """Device and stay-at-home sums per state (city carved out) and raw start timestamp.

    Identical output rows are merged at the end, so two offsets of one day stay two rows unless
    their sums agree as well.
    """
    rows = distancing.where(F.col(ORIGIN).isNotNull())
    summed = rows.groupBy("date_range_start", state_or_city(ORIGIN, area).alias("state")) \
        .agg(*_device_sums())
    return summed.select(F.substring("date_range_start", 1, 10).alias("date"),
                         iso_year_week(day_of("date_range_start")).alias("year_week"),
                         "state", *DEVICE_MEASURES).distinct()


def weekly_county_devices(distancing: DataFrame, area: StudyArea = NYC) -> DataFrame:
    """Device-days per ISO week and region county, re-summed from the daily county counts."""
    return resum(device_counts_by_county(distancing, area), ["year_week", "origin_fips"],
                 list(DEVICE_MEASURES), drop_null_keys=False)


def weekly_state_devices(distancing: DataFrame, area: StudyArea = NYC) -> DataFrame:
    """Device-days per ISO week and state, re-summed from the daily state counts."""
    return resum(device_counts_by_state(distancing, area), ["year_week", "state"],
                 list(DEVICE_MEASURES), drop_null_keys=False)


def stay_home_share_by_county(distancing: DataFrame, area: StudyArea = NYC) -> DataFrame:
    """Share of devices that stayed completely home per region county and ISO week."""
    devices = integer_or_null("device_count")
    home = integer_or_null("completely_home_device_count")
    rows = distancing.where(in_region(ORIGIN, area) & devices.isNotNull() & home.isNotNull())
    summed = rows.groupBy(iso_year_week(day_of("date_range_start")).alias("year_week"),
                          county_of(ORIGIN).alias("county")) \
        .agg(F.sum(devices).alias("devices"), F.sum(home).alias("home_devices"))
    share = F.when(F.col("devices") != 0,
                   F.col("home_devices").cast("double") / F.col("devices").cast("double"))
    return summed.select("year_week", "county", "devices", "home_devices", share.alias("share"))


def weekly_nyc_summary(panel: DataFrame, since: date = PANEL_START, area: StudyArea = NYC,
                       iso_year: bool = False) -> DataFrame:
    """Resident devices in the city per week start, for deliveries on or after ``since``.

    The week label pairs the calendar year with the ISO week unless ``iso_year`` is set.
    """
    rows = panel.where(in_city("census_block_group", area) & (F.col("dt") >= F.lit(since)))
    summed = rows.groupBy(F.substring("date_range_start", 1, 10).alias("date")) \
        .agg(F.sum("number_devices_residing").cast("bigint").alias("number_devices_residing"))
    label = iso_year_week if iso_year else calendar_year_week
    out = summed.select("date", label(F.col("date").cast("date")).alias("year_week"),
                        "number_devices_residing")
    return ordered(out, ["date"])


def weekly_nyc_borough_summary(panel: DataFrame, since: date = PANEL_START, area: StudyArea = NYC,
                               iso_year: bool = False) -> DataFrame:
    """Resident devices per city county and week start, with borough labels."""
    rows = panel.where(in_city("census_block_group", area) & (F.col("dt") >= F.lit(since)))
    summed = rows.groupBy(F.substring("date_range_start", 1, 10).alias("date"),
                          county_of("census_block_group").alias("fips_county")) \
        .agg(F.sum("number_devices_residing").cast("bigint").alias("number_devices_residing"))
    label = iso_year_week if iso_year else calendar_year_week
    out = summed.select("date", label(F.col("date").cast("date")).alias("year_week"),
                        "fips_county", borough_of("fips_county", area).alias("borough"),
                        borocode_of("fips_county", area).alias("borocode"),
                        "number_devices_residing")
    return ordered(out, ["date", "fips_county"])


def late_deliveries(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows delivered in a different quarter from their data date, per table and quarter pair.

    ``tables`` maps a table name to a DataFrame with ``date_range_start`` and ``dt``.
    """
    parts = [df.select(F.lit(name).alias("table_name"),
                       quarter_label(day_of("date_range_start")).alias("data_quarter"),
                       quarter_label("dt").alias("dt_quarter"))
             for name, df in tables.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.where(F.col("data_quarter") != F.col("dt_quarter")) \
        .groupBy("table_name", "data_quarter", "dt_quarter") \
        .agg(F.count(F.lit(1)).alias("rows"))
