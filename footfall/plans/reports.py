"""Reports that combine feeds or add names: recovery, markets, closures and feed comparisons.

Every report reads the whole delivery history. Large tables are summed before they are joined, and
labels are attached to the sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.areas import NYC, StudyArea, borough_of, code_level, county_of, in_city
from footfall.functions.dates import day_of, iso_year_week
from footfall.functions.packed import integer_or_null
from footfall.operators.aggregates import ordered
from footfall.operators.places import PLACE_ID, attach_labels, latest_snapshot
from footfall.operators.series import explode_counts, explode_days
from footfall.operators.spatial import DEFAULT_CELL
from footfall.plans.analytics import distinct_rows
from footfall.plans.places import place_zones
from footfall.plans.trips import ORIGIN, TRIP_SPLIT, county_trips
from footfall.plans.visits import industry_visits


def _share(part: Column | str, whole: str) -> Column:
    """part / whole as a fraction, NULL where ``whole`` is NULL or 0."""
    part = F.col(part) if isinstance(part, str) else part
    return F.when(F.col(whole) != 0, part.cast("double") / F.col(whole).cast("double"))


def named_daily_borough_visits(patterns: DataFrame, poi: DataFrame, sectors: DataFrame,
                               area: StudyArea = NYC) -> DataFrame:
    """Daily city visits per county and NAICS sector with the sector's name (NULL if unknown)."""
    daily = industry_visits(patterns.where(in_city("poi_cbg", area)), poi, 2, area=area)
    names = sectors.select(F.col("naics_code").alias("code"), F.col("sector").alias("sector_name"))
    named = attach_labels(daily, names, "sector", "code", ["sector_name"])
    return ordered(named.select("date", "borough", "borocode", "fips_county", "sector", "sector_name",
                                "total_visits"), ["date", "borocode"])


def named_county_trips(distancing: DataFrame, counties: DataFrame, area: StudyArea = NYC) -> DataFrame:
    """Weekly trips between the region's counties with the names of both ends (NULL if unknown)."""
    trips = county_trips(distancing, area, sort=False)
    for end in ("origin", "destination"):
        names = counties.select(F.col("fips").alias("code"), F.col("county").alias(f"county_{end}"),
                                F.col("state").alias(f"state_{end}"))
        trips = attach_labels(trips, names, f"fips_county_{end}", "code").drop("code")
    keys = ["year_week", "fips_county_origin", "fips_county_destination"]
    return ordered(trips.select(
        "year_week", "fips_county_origin", "county_origin", "state_origin", "fips_county_destination",
        "county_destination", "state_destination", *TRIP_SPLIT), keys)


def brand_market_share(patterns: DataFrame, brands: DataFrame) -> DataFrame:
    """Each brand's share of its county's weekly visits, with the brand's newest name.

    A row delivered again under another ``dt`` counts once. Places without a brand count in the
    county's total only.
    """
    rows = distinct_rows(patterns.where(F.col("poi_cbg").isNotNull()), [
        county_of("poi_cbg").alias("county"), day_of("date_range_start").alias("week_start"),
        "safegraph_brand_ids", "raw_visit_counts"], exclude=("dt",))
    summed = rows.groupBy("county", "week_start", "safegraph_brand_ids") \
        .agg(F.sum(F.coalesce("raw_visit_counts", F.lit(0))).cast("bigint").alias("visits"))
    total = F.sum("visits").over(Window.partitionBy("county", "week_start"))
    shares = summed.withColumn("county_visits", total).where(F.col("safegraph_brand_ids").isNotNull())
    names = latest_snapshot(brands).groupBy("brand_id").agg(F.min("brand_name").alias("brand_name"))
    return attach_labels(shares, names, "safegraph_brand_ids", "brand_id", ["brand_name"]).select(
        "county", "week_start", "safegraph_brand_ids", "brand_name", "visits", "county_visits",
        _share("visits", "county_visits").alias("share"))


def monthly_visits_by_county(monthly: DataFrame, poi: DataFrame, sectors: DataFrame) -> DataFrame:
    """Places and visits per month, county and NAICS sector of the monthly feed.

    A place's sector follows from its smallest code in the newest snapshot; places without one form
    a NULL sector. Visits are summed per place first, so a busy county is spread over its places.
    """
    rows = distinct_rows(monthly.where(F.col("poi_cbg").isNotNull()), [
        PLACE_ID, F.trunc(day_of("date_range_start"), "month").alias("month"),
        county_of("poi_cbg").alias("county"), "raw_visit_counts"])
    per_place = rows.groupBy(PLACE_ID, "month", "county") \
        .agg(F.sum(F.coalesce("raw_visit_counts", F.lit(0))).alias("visits"))
    codes = latest_snapshot(poi).where(F.col("naics_code") != "") \
        .groupBy(PLACE_ID).agg(code_level(F.min("naics_code"), 2).alias("sector"))
    summed = per_place.join(codes, PLACE_ID, "left").groupBy("month", "county", "sector") \
        .agg(F.count("*").alias("places"), F.sum("visits").cast("bigint").alias("visits"))
    names = sectors.select(F.col("naics_code").alias("code"), F.col("sector").alias("sector_name"))
    return attach_labels(summed, names, "sector", "code", ["sector_name"]) \
        .select("month", "county", "sector", "sector_name", "places", "visits")


def monthly_vs_weekly_visits(monthly: DataFrame, patterns: DataFrame) -> DataFrame:
    """Days that both feeds report for a place, summed per month, and how far they differ.

    Of repeated reports of one day the greatest counts. Both feeds meet in one grouping by place
    and day instead of a join.
    """
    feeds = [explode_days(df, keep=[PLACE_ID], value_name=name).where(F.col(name).isNotNull())
             for df, name in ((monthly, "m"), (patterns, "w"))]
    days = feeds[0].unionByName(feeds[1], allowMissingColumns=True).groupBy(PLACE_ID, "date") \
        .agg(F.max("m").alias("m"), F.max("w").alias("w")) \
        .where(F.col("m").isNotNull() & F.col("w").isNotNull())
    return days.groupBy(PLACE_ID, F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days"), F.sum("m").alias("monthly_visits"), F.sum("w").alias("weekly_visits"),
        F.count_if(F.col("m") != F.col("w")).alias("days_differing"),
        F.sum(F.col("m") - F.col("w")).alias("difference"))


def place_closures(patterns: DataFrame) -> DataFrame:
    """Every unbroken run of weeks with visits of each place, and how long it was shut afterwards.

    Weeks start on Monday. ``status`` is open (the run reaches the table's newest week), reopened
    (another run follows) or closed.
    """
    monday = F.trunc(day_of("date_range_start"), "week")
    newest = patterns.select(F.max(monday)).scalar()
    active = patterns.where(F.col("raw_visit_counts") > 0).select(PLACE_ID, monday.alias("week")).distinct()
    by_week = Window.partitionBy(PLACE_ID).orderBy("week")
    # Within a run the week's date and its rank advance together.
    run = F.date_sub("week", 7 * F.row_number().over(by_week))
    runs = active.withColumn("run", run).groupBy(PLACE_ID, "run").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.count("*").alias("weeks"))
    following = F.lead("first_week").over(Window.partitionBy(PLACE_ID).orderBy("first_week"))
    runs = runs.withColumn("next_week", following).withColumn("newest", newest)
    status = F.when(F.col("last_week") == F.col("newest"), "open") \
        .when(F.col("next_week").isNotNull(), "reopened").otherwise("closed")
    shut = F.coalesce(F.date_diff("next_week", "last_week") - 7, F.date_diff("newest", "last_week"))
    return runs.select(PLACE_ID, "first_week", "last_week", "weeks", status.alias("status"),
                       F.floor(shut / 7).cast("bigint").alias("weeks_closed"))


def zone_visitor_origins(patterns: DataFrame, poi: DataFrame, zones: DataFrame, area: StudyArea = NYC,
                         cell: float = DEFAULT_CELL) -> DataFrame:
    """Weekly visitors to the places in each zone by home county.

    Only places inside a zone are unpacked, and their visitors are summed per place before a place
    is repeated for each of its zones.
    """
    membership = place_zones(poi, zones, area, cell).distinct()
    inside = patterns.join(membership.select(PLACE_ID), PLACE_ID, "left_semi")
    homes = explode_counts(inside, "visitor_home_cbgs",
                           keep=[PLACE_ID, day_of("date_range_start").alias("week_start")],
                           key_name="home", value_name="n", entry_filter=lambda k, _v: k.rlike("^[0-9]{5}"))
    per_place = homes.groupBy(PLACE_ID, "week_start", county_of("home").alias("home_county")) \
        .agg(F.sum("n").alias("n"))
    return per_place.join(membership, PLACE_ID).groupBy("zonename", "zonecolor", "week_start", "home_county") \
        .agg(F.sum("n").cast("bigint").alias("visitors"))


def borough_recovery_report(patterns: DataFrame, distancing: DataFrame, panel: DataFrame,
                            area: StudyArea = NYC, base: int = 2019) -> DataFrame:
    """Visits, incoming trips, people staying home and panel residents per borough and ISO week,
    with visits and trips relative to the same week of ``base``.

    A row delivered again under another ``dt`` counts once. Each feed is summed by itself; the
    small sums then meet in one grouping.
    """
    week = iso_year_week(day_of("date_range_start")).alias("year_week")
    keys = ["year_week", "fips_county"]
    visits = distinct_rows(patterns.where(in_city("poi_cbg", area)),
                           [week, county_of("poi_cbg").alias("fips_county"), "raw_visit_counts"], ("dt",)) \
        .groupBy(*keys).agg(F.sum("raw_visit_counts").alias("visits"))
    residents = distinct_rows(
        panel.where(in_city("census_block_group", area)),
        [week, county_of("census_block_group").alias("fips_county"), "number_devices_residing"], ("dt",)) \
        .groupBy(*keys).agg(F.sum("number_devices_residing").alias("residents"))
    origins = distancing.where(F.col(ORIGIN).isNotNull())
    edges = explode_counts(
        distinct_rows(origins, [week, ORIGIN, "destination_cbgs"], ("dt",)), "destination_cbgs",
        keep=["year_week", county_of(ORIGIN).alias("home")], key_name="destination", value_name="n",
        entry_filter=lambda k, _v: in_city(k, area) & (county_of(k) != county_of(ORIGIN)))
    inbound = edges.groupBy("year_week", county_of("destination").alias("fips_county")) \
        .agg(F.sum("n").alias("inbound_trips"))
    devices = distinct_rows(
        origins.where(in_city(ORIGIN, area)),
        [week, county_of(ORIGIN).alias("fips_county"), integer_or_null("device_count").alias("n"),
         integer_or_null("completely_home_device_count").alias("home")], ("dt",)) \
        .where(F.col("n").isNotNull() & F.col("home").isNotNull())
    home = devices.groupBy(*keys).agg(F.sum("home").alias("home"), F.sum("n").alias("n")) \
        .select(*keys, _share("home", "n").alias("stay_home_share"))
    measures = ["visits", "inbound_trips", "stay_home_share", "residents"]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [visits, inbound, home, residents]) \
        .groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures]) \
        .where(F.coalesce(*[F.col(m).cast("double") for m in measures]).isNotNull())
    same_week = Window.partitionBy("fips_county", F.substring("year_week", 6, 2))
    for name in ("visits", "inbound_trips"):
        then = F.max(F.when(F.substring("year_week", 1, 4) == str(base), F.col(name))).over(same_week)
        together = together.withColumn(f"{name}_{base}", then)
    return ordered(together.select(
        *keys, borough_of("fips_county", area).alias("borough"), *measures,
        _share("visits", f"visits_{base}").alias(f"visits_vs_{base}"),
        _share("inbound_trips", f"inbound_trips_{base}").alias(f"inbound_vs_{base}")), keys)


def industry_recovery(patterns: DataFrame, poi: DataFrame, subsectors: DataFrame, area: StudyArea = NYC) -> DataFrame:
    """Weekly visits and open places of each city industry (3-digit code) against the same ISO week of
    2019, with the industry's name.

    Visits are summed per place and week before the places' codes are attached. A place's code is
    the smallest of its newest rows; places without one are a group of their own.
    """
    day = day_of("date_range_start")
    weeks = distinct_rows(patterns.where(in_city("poi_cbg", area)), [
        PLACE_ID, F.extract(F.lit("YEAROFWEEK"), day).alias("year"), F.weekofyear(day).alias("iso_week"), "raw_visit_counts"], ("dt",)) \
        .where(F.col("year").isin(2019, 2020)).groupBy(PLACE_ID, "year", "iso_week") \
        .agg(F.coalesce(F.sum("raw_visit_counts"), F.lit(0)).alias("visits"),
             F.coalesce(F.bool_or(F.col("raw_visit_counts") > 0), F.lit(False)).alias("open"))
    codes = latest_snapshot(poi).where(F.col("naics_code") != "").groupBy(PLACE_ID) \
        .agg(code_level(F.min("naics_code"), 3).alias("subsector"))
    # A place has one row a week by now, so open places are counted by adding them up.
    summed = weeks.join(codes, PLACE_ID, "left").groupBy("subsector", "iso_week", "year") \
        .agg(F.sum(F.col("open").cast("bigint")).alias("places"), F.sum("visits").cast("bigint").alias("visits"))
    base = summed.where("year = 2019").select(F.col("subsector").alias("code"), F.col("iso_week").alias("week"),
                                              F.col("places").alias("places_2019"), F.col("visits").alias("visits_2019"))
    now = summed.where("year = 2020")
    both = now.join(base, now["subsector"].eqNullSafe(base["code"]) & (now["iso_week"] == base["week"]), "left")
    names = subsectors.select(F.col("naics_code").alias("naics"), F.col("subsector").alias("subsector_name"))
    named = both.join(names, both["subsector"] == names["naics"], "left")
    return ordered(named.select("subsector", "subsector_name", "iso_week", "places", "visits", "places_2019", "visits_2019",
                                _share("visits", "visits_2019").alias("ratio")), ["subsector", "iso_week"])


def panel_adjusted_visitors(patterns: DataFrame, panel: DataFrame) -> DataFrame:
    """Weekly visitors per county, each counted by how many panel devices its home county had that
    week against its average week of 2019; entries without both figures stay ``unadjusted``."""
    devices = distinct_rows(panel, [county_of("census_block_group").alias("home"), day_of("date_range_start").alias("week_start"),
                                    "number_devices_residing"], ("dt",)) \
        .groupBy("home", "week_start").agg(F.sum("number_devices_residing").alias("panel"))
    usual = devices.where(F.year("week_start") == 2019).groupBy("home").agg(F.avg("panel").alias("usual"))
    rates = devices.join(usual, "home").where("panel > 0 AND usual > 0") \
        .select("home", "week_start", (F.col("usual") / F.col("panel")).alias("rate"))
    rows = distinct_rows(patterns.where(F.col("poi_cbg").isNotNull()), [
        day_of("date_range_start").alias("week_start"), county_of("poi_cbg").alias("county"), "visitor_home_cbgs"], ("dt",))
    flows = explode_counts(rows, "visitor_home_cbgs", keep=["week_start", "county"], key_name="cbg", value_name="n",
                           entry_filter=lambda key, _n: key.rlike("^[0-9]{5}")) \
        .groupBy("week_start", "county", county_of("cbg").alias("home")).agg(F.sum("n").alias("n"))
    return flows.join(rates, ["home", "week_start"], "left").groupBy("week_start", "county").agg(
        F.sum("n").cast("bigint").alias("visitors"), F.sum(F.col("n") * F.col("rate")).alias("adjusted_visitors"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("unadjusted"))
