"""Place and county analytics built on the weekly patterns: trends, anomalies and ratios.

Exact repeated rows (a file delivered twice) are removed by a row digest: each row is reduced to
the columns a product needs plus a SHA-256 of the whole row, and duplicates are dropped on that
narrow projection. The shuffle then carries a few columns per row instead of the whole row with
its hourly arrays and home maps.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.areas import county_of
from footfall.functions.dates import day_of, quarter_label
from footfall.operators.aggregates import distinct_count
from footfall.operators.places import PLACE_ID
from footfall.operators.series import explode_counts, explode_days

TREND_ORIGIN = date(2019, 1, 7)


def row_digest(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """SHA-256 of a row's JSON form over all columns but ``exclude``; NULL equals NULL."""
    cols = [c for c in df.columns if c not in exclude]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def distinct_rows(df: DataFrame, columns: list[str | Column], exclude: tuple[str, ...] = ()) -> DataFrame:
    """The given columns of each distinct input row (exact repeats counted once); rows that differ
    only in the ``exclude`` columns are repeats too."""
    return df.select(*columns, row_digest(df, exclude).alias("_row")).dropDuplicates().drop("_row")


def weekly_place_visits(patterns: DataFrame) -> DataFrame:
    """Visits per place and week start: raw visit counts summed over distinct rows."""
    rows = distinct_rows(patterns, [PLACE_ID, day_of("date_range_start").alias("week_start"),
                                    "raw_visit_counts"])
    return rows.groupBy(PLACE_ID, "week_start") \
        .agg(F.sum("raw_visit_counts").cast("bigint").alias("visits"))


def place_week_over_week(patterns: DataFrame) -> DataFrame:
    """Each place's weekly visits with the previous week's and the relative change.

    A per-place window holds one row per week of that place, so its size is bounded by the
    number of weeks, whatever the number of raw rows.
    """
    weekly = weekly_place_visits(patterns)
    # Weeks can start on any day: each is compared with those of its own day of the week.
    w = Window.partitionBy(PLACE_ID, F.unix_date("week_start") % 7).orderBy("week_start")
    prev = F.when(F.date_diff("week_start", F.lag("week_start").over(w)) == 7,
                  F.lag("visits").over(w))
    out = weekly.withColumn("prev_visits", prev)
    change = F.when(F.col("prev_visits") != 0,
                    (F.col("visits") - F.col("prev_visits")).cast("double")
                    / F.col("prev_visits").cast("double"))
    return out.select(PLACE_ID, "week_start", "visits", "prev_visits", change.alias("change"))


def visit_anomalies(patterns: DataFrame, weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Place-weeks whose visits lie over ``threshold`` standard deviations from the mean of the
    place's ``weeks`` preceding weeks; only weeks with all of those weeks present qualify."""
    weekly = weekly_place_visits(patterns).where(F.col("visits").isNotNull())
    day = F.unix_date("week_start")
    # Partitioning by the day modulo 7 keeps only week starts on the row's own 7-day grid in the
    # frame, so a count of ``weeks`` means exactly the preceding ``weeks`` week starts exist.
    w = Window.partitionBy(PLACE_ID, day % 7).orderBy(day).rangeBetween(-7 * weeks, -7)
    stats = weekly.select(PLACE_ID, "week_start", "visits",
                          F.count("visits").over(w).alias("_n"),
                          F.avg("visits").over(w).alias("mean"),
                          F.stddev_pop("visits").over(w).alias("std"))
    flagged = stats.where((F.col("_n") == weeks) & (F.col("std") > 0)
                          & (F.abs(F.col("visits") - F.col("mean")) > threshold * F.col("std")))
    return flagged.select(PLACE_ID, "week_start", "visits", "mean", "std",
                          ((F.col("visits") - F.col("mean")) / F.col("std")).alias("z"))


def place_visit_trend(patterns: DataFrame, year: int = 2019, origin: date = TREND_ORIGIN,
                      min_weeks: int = 4) -> DataFrame:
    """Least-squares line of each place's weekly visits against weeks since ``origin``."""
    weekly = weekly_place_visits(patterns) \
        .where((F.year("week_start") == year) & F.col("visits").isNotNull())
    x = (F.date_diff("week_start", F.lit(origin)) / 7.0)
    y = F.col("visits").cast("double")
    fitted = weekly.groupBy(PLACE_ID).agg(F.count(F.lit(1)).alias("weeks"),
                                          F.regr_slope(y, x).alias("slope"),
                                          F.regr_intercept(y, x).alias("intercept"))
    return fitted.where(F.col("weeks") >= min_weeks) \
        .select(PLACE_ID, F.col("weeks").cast("bigint"), "slope", "intercept")


def county_visits_per_resident(patterns: DataFrame, panel: DataFrame) -> DataFrame:
    """Weekly visits in each county divided by the panel's resident devices in that county."""
    visits = distinct_rows(patterns.where(F.col("poi_cbg").isNotNull()),
                           [county_of("poi_cbg").alias("county"),
                            day_of("date_range_start").alias("week_start"), "raw_visit_counts"]) \
        .groupBy("county", "week_start") \
        .agg(F.sum("raw_visit_counts").cast("bigint").alias("visits"))
    residents = distinct_rows(panel, [county_of("census_block_group").alias("county"),
                                      day_of("date_range_start").alias("week_start"),
                                      "number_devices_residing"]) \
        .groupBy("county", "week_start") \
        .agg(F.sum("number_devices_residing").cast("bigint").alias("residents"))
    joined = visits.join(residents, ["county", "week_start"], "inner")
    ratio = F.when(F.col("residents") != 0,
                   F.col("visits").cast("double") / F.col("residents").cast("double"))
    return joined.select("county", "week_start", "visits", "residents",
                         ratio.alias("visits_per_resident"))


def county_visits_vs_2019(patterns: DataFrame, year: int = 2020, base: int = 2019) -> DataFrame:
    """Weekly county visits of ``year`` against the same ISO week of ``base``.

    One conditional aggregation per county and ISO week number compares both years without a
    self-join.
    """
    daily = explode_days(patterns.where(F.col("poi_cbg").isNotNull()),
                         keep=[county_of("poi_cbg").alias("county")]) \
        .where(F.col("visits").isNotNull())
    wy = F.extract(F.lit("YEAROFWEEK"), F.col("date"))
    summed = daily.groupBy("county", F.weekofyear("date").alias("iso_week")).agg(
        F.sum(F.when(wy == year, F.col("visits"))).alias("visits_2020"),
        F.sum(F.when(wy == base, F.col("visits"))).alias("visits_2019"),
        F.count(F.when(wy == year, F.lit(1))).alias("_n"))
    ratio = F.when(F.col("visits_2019") != 0,
                   F.col("visits_2020").cast("double") / F.col("visits_2019").cast("double"))
    return summed.where(F.col("_n") > 0).select(
        "county", F.col("iso_week").cast("int"), F.col("visits_2020").cast("bigint"),
        F.col("visits_2019").cast("bigint"), ratio.alias("ratio"))


def brand_weekly_visits(patterns: DataFrame) -> DataFrame:
    """Weekly visits and number of reporting places per brand id text."""
    rows = distinct_rows(patterns.where(F.col("safegraph_brand_ids").isNotNull()),
                         ["safegraph_brand_ids", day_of("date_range_start").alias("week_start"),
                          PLACE_ID, "raw_visit_counts"])
    return rows.groupBy("safegraph_brand_ids", "week_start").agg(
        F.count_distinct(PLACE_ID).alias("places"),
        F.sum("raw_visit_counts").cast("bigint").alias("visits"))


def home_county_visitor_matrix(patterns: DataFrame) -> DataFrame:
    """Weekly visitors from each home county to places in each county."""
    flows = explode_counts(patterns.where(F.col("poi_cbg").isNotNull()), "visitor_home_cbgs",
                           keep=[day_of("date_range_start").alias("week_start"),
                                 county_of("poi_cbg").alias("place_county")],
                           key_name="home_cbg", value_name="visitors",
                           entry_filter=lambda k, _v: k.rlike("^[0-9]{5}"))
    return flows.groupBy("week_start", "place_county", county_of("home_cbg").alias("home_county")) \
        .agg(F.sum("visitors").cast("bigint").alias("visitors"))


def approx_home_cbgs_by_county_week(patterns: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct visitor home block groups per place county and week.

    Exact unless ``rsd`` asks for a HyperLogLog++ estimate (see ``distinct_count``).
    """
    flows = explode_counts(patterns.where(F.col("poi_cbg").isNotNull()), "visitor_home_cbgs",
                           keep=[county_of("poi_cbg").alias("place_county"),
                                 day_of("date_range_start").alias("week_start")],
                           key_name="home_cbg", value_name="visitors")
    return distinct_count(flows, ["place_county", "week_start"], "home_cbg", "home_cbgs", rsd)


def approx_dwell_quantiles_by_county(patterns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of median dwell per county and quarter.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its rank error is at most
    ``1 / accuracy`` of the group size and each result is one of the group's values.
    """
    dwell = F.col("median_dwell").try_cast("double")
    rows = patterns.where(F.col("poi_cbg").isNotNull()).select(
        county_of("poi_cbg").alias("county"),
        quarter_label(day_of("date_range_start")).alias("quarter"), dwell.alias("v")) \
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    q = F.percentile_approx("v", [0.1, 0.5, 0.9], accuracy)
    summed = rows.groupBy("county", "quarter").agg(q.alias("_q"), F.count("v").alias("n"))
    return summed.select("county", "quarter", F.col("_q")[0].alias("p10"),
                         F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"), "n")
