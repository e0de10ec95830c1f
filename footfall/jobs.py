"""Runnable jobs: each reads the named tables under one folder and returns a product.

Every job has the signature ``job(spark, root) -> DataFrame``. ``root`` holds one Parquet table
per name (``<root>/weekly_patterns.parquet`` and so on). Period products run over the whole
delivery history here; call the functions in ``footfall.plans`` directly for one period.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.dates import BACKFILL_QUARTERS
from footfall.operators.quarters import tag_quarters
from footfall.plans import (analytics, catchment, combine, current, graph, models, panel, periods, places, quality,
                            recipes, reports, trips, typed, visits)
from footfall.session import work_dir
from footfall.sinks import archives, publish
from footfall.streaming import ingest, refresh
from footfall.sources import catalog, deliveries
from footfall.sources.tables import Tables

# A period that contains every delivery: jobs run over whole tables.
WHOLE_HISTORY = (date(1970, 1, 1), date(9999, 12, 31))


def daily_nyc_poivisits(spark: SparkSession, root: str) -> DataFrame:
    """Daily visits of every city place, with address, NAICS code and coordinates."""
    t = Tables(spark, root)
    return visits.daily_nyc_poivisits(t.weekly_patterns, t.core_poi, *WHOLE_HISTORY)


def daily_borough_poivisits_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Daily city visits per county and 2-digit NAICS sector."""
    t = Tables(spark, root)
    return visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, *WHOLE_HISTORY,
                                           naics_width=2)


def daily_borough_poivisits_by_subsector(spark: SparkSession, root: str) -> DataFrame:
    """Daily city visits per county and 3-digit NAICS subsector."""
    t = Tables(spark, root)
    return visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, *WHOLE_HISTORY,
                                           naics_width=3)


def daily_zip_poivisits_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Daily city visits per postal code, county and 2-digit NAICS sector."""
    t = Tables(spark, root)
    return visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, *WHOLE_HISTORY,
                                           naics_width=2, by_zip=True)


def daily_zip_poivisits_by_subsector(spark: SparkSession, root: str) -> DataFrame:
    """Daily city visits per postal code, county and 3-digit NAICS subsector."""
    t = Tables(spark, root)
    return visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, *WHOLE_HISTORY,
                                           naics_width=3, by_zip=True)


def weekly_nyc_poivisits(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, weekend and total weekly visits of city places with their attributes."""
    t = Tables(spark, root)
    return visits.weekly_nyc_poivisits(t.weekly_patterns, t.core_poi, *WHOLE_HISTORY)


def ops_weekly_nyc_poivisits(spark: SparkSession, root: str) -> DataFrame:
    """Weekly visit split per city place with visitors, dwell and daily and hourly extremes."""
    t = Tables(spark, root)
    return visits.ops_weekly_nyc_poivisits(t.weekly_patterns, *WHOLE_HISTORY)


def weekly_nyc_poivisits_by_visitor_home_cbg(spark: SparkSession, root: str) -> DataFrame:
    """Visitors of each city place-week per home block group."""
    t = Tables(spark, root)
    return visits.weekly_nyc_poivisits_by_visitor_home_cbg(t.weekly_patterns, *WHOLE_HISTORY)


def daily_place_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly row's daily visits as dated rows."""
    return visits.daily_place_visits(Tables(spark, root).weekly_patterns)


def hourly_place_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly row's hourly visits as rows stamped with the local hour."""
    return visits.hourly_place_visits(Tables(spark, root).weekly_patterns)


def visitor_home_flows(spark: SparkSession, root: str) -> DataFrame:
    """Every place-week's visitor home map as rows."""
    return visits.visitor_home_flows(Tables(spark, root).weekly_patterns)


def backfill_daily_borough_visits(spark: SparkSession, root: str) -> DataFrame:
    """Daily borough-by-sector visits of every past quarter 2019Q1-2020Q3 in one job."""
    t = Tables(spark, root)
    tagged = tag_quarters(visits.city_patterns(t.weekly_patterns, *WHOLE_HISTORY),
                          BACKFILL_QUARTERS)
    return visits.industry_visits(tagged, t.core_poi, naics_width=2, extra_keys=("quarter",))


# ---- trips ----

def cbg_trip_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every distancing row's destination map as origin-destination-day edges."""
    return trips.trip_edges(Tables(spark, root).social_distancing)


def weekly_county_trips(spark: SparkSession, root: str) -> DataFrame:
    """Weekly trips between region counties, split weekday and weekend."""
    return trips.weekly_county_trips(Tables(spark, root).social_distancing, *WHOLE_HISTORY)


def weekly_state_trips(spark: SparkSession, root: str) -> DataFrame:
    """Weekly trips into, out of and within the city, labelled by state."""
    return trips.weekly_state_trips(Tables(spark, root).social_distancing, *WHOLE_HISTORY)


def backfill_weekly_county_trips(spark: SparkSession, root: str) -> DataFrame:
    """Weekly county trips of every past quarter 2019Q1-2020Q3 in one job."""
    return trips.backfill_weekly_county_trips(Tables(spark, root).social_distancing,
                                              BACKFILL_QUARTERS)


def quarter_to_date_state_trips(spark: SparkSession, root: str) -> DataFrame:
    """City state trips of the newest delivery's quarter to date."""
    sd = Tables(spark, root).social_distancing
    newest = sd.select(F.max("dt")).scalar()
    return trips.quarter_to_date_state_trips(sd, newest)


def top_city_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Top ten destination block groups of city trips per ISO week."""
    return trips.top_city_destinations(Tables(spark, root).social_distancing)


def approx_origins_per_destination_county(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct origin block groups per destination county and week."""
    return trips.approx_origins_per_destination_county(Tables(spark, root).social_distancing)


# ---- device panel ----

def device_counts_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Device and stay-at-home sums per region county and start timestamp."""
    return panel.device_counts_by_county(Tables(spark, root).social_distancing)


def device_counts_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Device and stay-at-home sums per state (city carved out) and start timestamp."""
    return panel.device_counts_by_state(Tables(spark, root).social_distancing)


def weekly_county_devices(spark: SparkSession, root: str) -> DataFrame:
    """Weekly device-days per region county."""
    return panel.weekly_county_devices(Tables(spark, root).social_distancing)


def weekly_state_devices(spark: SparkSession, root: str) -> DataFrame:
    """Weekly device-days per state, city carved out."""
    return panel.weekly_state_devices(Tables(spark, root).social_distancing)


def stay_home_share_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Share of devices staying completely home per region county and week."""
    return panel.stay_home_share_by_county(Tables(spark, root).social_distancing)


def weekly_nyc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Resident panel devices in the city per week start since 2019."""
    return panel.weekly_nyc_summary(Tables(spark, root).home_panel_summary)


def weekly_nyc_borough_summary(spark: SparkSession, root: str) -> DataFrame:
    """Resident panel devices per city county and week start since 2019."""
    return panel.weekly_nyc_borough_summary(Tables(spark, root).home_panel_summary)


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered in another quarter than their data date, per table."""
    t = Tables(spark, root)
    return panel.late_deliveries({"weekly_patterns": t.weekly_patterns,
                                  "social_distancing": t.social_distancing,
                                  "home_panel_summary": t.home_panel_summary})


# ---- combined views ----

def combined_state_trips(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly city state trips 2019Q1-2020Q4 stacked, straddling weeks merged."""
    return combine.combined_state_trips(Tables(spark, root).social_distancing)


def named_state_trips(spark: SparkSession, root: str) -> DataFrame:
    """Combined state trips with the origin state's name."""
    t = Tables(spark, root)
    return combine.named_state_trips(combine.combined_state_trips(t.social_distancing),
                                     t.fips_to_state)


def state_trips_with_devices(spark: SparkSession, root: str) -> DataFrame:
    """Combined state trips with the origin's weekly device counts."""
    return combine.combined_state_trips_with_devices(Tables(spark, root).social_distancing)


def preview_state_trips(spark: SparkSession, root: str) -> DataFrame:
    """First five combined state-trip rows in key order with the total row count."""
    return combine.preview(combine.combined_state_trips(Tables(spark, root).social_distancing),
                           combine.TRIP_KEYS)


# ---- places and zones ----

def poi_info(spark: SparkSession, root: str) -> DataFrame:
    """State places with their newest footprint and every city zone containing them."""
    t = Tables(spark, root)
    return places.poi_info(t.core_poi, t.geo_supplement, t.zones)


def place_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each state place point of the newest snapshot with every zone containing it."""
    t = Tables(spark, root)
    return places.place_zones(t.core_poi, t.zones)


def zone_weekly_visits(spark: SparkSession, root: str) -> DataFrame:
    """Weekly weekday, weekend and total visits to places inside each zone."""
    t = Tables(spark, root)
    return places.zone_weekly_visits(t.weekly_patterns, t.core_poi, t.zones, *WHOLE_HISTORY)


def place_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned place dimension over all place snapshots."""
    return places.place_history(Tables(spark, root).core_poi)


def place_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Places added, removed or recoded between consecutive place snapshots."""
    return places.place_snapshot_changes(Tables(spark, root).core_poi)


def place_visit_density(spark: SparkSession, root: str) -> DataFrame:
    """Weekly visits per thousand square feet of footprint."""
    t = Tables(spark, root)
    return places.place_visit_density(t.weekly_patterns, t.geo_supplement)


# ---- analytics ----

def place_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Each place's weekly visits with the previous week's and the change."""
    return analytics.place_week_over_week(Tables(spark, root).weekly_patterns)


def visit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Place-weeks far from the mean of the place's previous eight weeks."""
    return analytics.visit_anomalies(Tables(spark, root).weekly_patterns)


def place_visit_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares weekly visit trend of each place across 2019."""
    return analytics.place_visit_trend(Tables(spark, root).weekly_patterns)


def county_visits_per_resident(spark: SparkSession, root: str) -> DataFrame:
    """Weekly county visits per resident panel device."""
    t = Tables(spark, root)
    return analytics.county_visits_per_resident(t.weekly_patterns, t.home_panel_summary)


def county_visits_vs_2019(spark: SparkSession, root: str) -> DataFrame:
    """Weekly county visits of 2020 against the same ISO week of 2019."""
    return analytics.county_visits_vs_2019(Tables(spark, root).weekly_patterns)


def brand_weekly_visits(spark: SparkSession, root: str) -> DataFrame:
    """Weekly visits and reporting places per brand."""
    return analytics.brand_weekly_visits(Tables(spark, root).weekly_patterns)


def home_county_visitor_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Weekly visitors from each home county to places in each county."""
    return analytics.home_county_visitor_matrix(Tables(spark, root).weekly_patterns)


def approx_home_cbgs_by_county_week(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitor home block groups per county and week."""
    return analytics.approx_home_cbgs_by_county_week(Tables(spark, root).weekly_patterns)


def approx_dwell_quantiles_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Approximate dwell percentiles per county and quarter."""
    return analytics.approx_dwell_quantiles_by_county(Tables(spark, root).weekly_patterns)


# ---- data quality ----

def validate_weekly_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rows that would be quarantined, with reasons."""
    return quality.validate_weekly_patterns(Tables(spark, root).weekly_patterns)


def validate_social_distancing(spark: SparkSession, root: str) -> DataFrame:
    """Distancing rows that would be quarantined, with reasons."""
    return quality.validate_social_distancing(Tables(spark, root).social_distancing)


def pattern_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Place-weeks delivered more than once."""
    return quality.pattern_duplicates(Tables(spark, root).weekly_patterns)


# ---- vendor deliveries ----

def route_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every listed vendor file that is kept, with its table, partition date and target."""
    return deliveries.route_deliveries(Tables(spark, root).vendor_objects)


def pending_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Routed vendor files not landed yet, across all feeds."""
    t = Tables(spark, root)
    return deliveries.pending_deliveries(deliveries.route_deliveries(t.vendor_objects),
                                         t.landed_objects)


def _pending(spark: SparkSession, root: str, feeds: list[str], table: str) -> DataFrame:
    t = Tables(spark, root)
    return deliveries.pending_for(t.vendor_objects, t.landed_objects, feeds, table)


def sync_weekly_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Weekly pattern files (backfill and current) still to land."""
    return _pending(spark, root, ["weekly_backfill", "weekly_current"], "weekly_patterns")


def sync_social_distancing(spark: SparkSession, root: str) -> DataFrame:
    """Daily distancing files still to land."""
    return _pending(spark, root, ["social_distancing"], "social_distancing")


def sync_home_panel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Home panel files (backfill and current) still to land."""
    return _pending(spark, root, ["panel_backfill", "panel_current"], "home_panel_summary")


def sync_monthly_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pattern files still to land."""
    return _pending(spark, root, ["monthly_patterns"], "monthly_patterns")


def sync_core_poi(spark: SparkSession, root: str) -> DataFrame:
    """Place snapshot files still to land."""
    return _pending(spark, root, ["core_places"], "core_poi")


def sync_brand_info(spark: SparkSession, root: str) -> DataFrame:
    """Brand files delivered beside place snapshots still to land."""
    return _pending(spark, root, ["core_places"], "brand_info")


def sync_geo_supplement(spark: SparkSession, root: str) -> DataFrame:
    """Place footprint files still to land."""
    return _pending(spark, root, ["geo_supplement"], "geo_supplement")


def repair_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Partitions named by the landing area listing, per partitioned table."""
    return catalog.landed_partitions(Tables(spark, root).landed_objects)


# ---- recipes, publishing and archives ----

RECIPE_TABLES = ("weekly_patterns", "social_distancing", "home_panel_summary", "core_poi",
                 "geo_supplement")


def custom_sql_recipe(spark: SparkSession, root: str) -> DataFrame:
    """The example recipe (weekly county visits) run as SQL over the registered tables."""
    t = Tables(spark, root)
    return recipes.run_recipe(spark, recipes.COUNTY_WEEKLY_VISITS,
                              {name: t.table(name) for name in RECIPE_TABLES})


def publish_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Publish city state trips of 2019Q1-2020Q4 by quarter as gzip CSV and read them back."""
    out = f"{work_dir(spark, 'publish_quarter')}/weekly_state_trips"
    result = combine.quarterly_state_trips(Tables(spark, root).social_distancing)
    publish.publish_quarters(spark, result, out, combine.COMBINED_QUARTERS, fmt="csv",
                             sort_by=combine.TRIP_KEYS)
    return publish.read_published(spark, out, fmt="csv", schema=STATE_TRIPS_TEXT_SCHEMA)


STATE_TRIPS_TEXT_SCHEMA = ("year_week string, origin string, destination string, "
                           "weekday_trips bigint, weekend_trips bigint, all_trips bigint, "
                           "quarter string")
COUNTY_TRIPS_SCHEMA = T.StructType([
    T.StructField("quarter", T.StringType()), T.StructField("year_week", T.StringType()),
    T.StructField("fips_county_origin", T.StringType()),
    T.StructField("fips_county_destination", T.StringType()),
    T.StructField("weekday_trips", T.LongType()), T.StructField("weekend_trips", T.LongType()),
    T.StructField("all_trips", T.LongType())])


ARCHIVES_SCHEMA = "product string, quarter string, path string, rows bigint"
ARCHIVES_AT_ONCE = 4


def _export_product(spark: SparkSession, root: str, folder: str, product: str, quarters: list[str]) -> list[Row]:
    """Write a product's archives of these quarters; one row for each."""
    rows, order = periods.quarterly(Tables(spark, root), product, quarters)
    return archives.export_archives(rows, f"{folder}/{product}", product, order) \
        .select(F.lit(product).alias("product"), "*").collect()


def export_quarter_archives(spark: SparkSession, root: str) -> DataFrame:
    """One sorted single-member CSV archive for each product with periods or days and each quarter
    2019Q1-2020Q3 that has rows.

    Writes the archives and returns one row for each (product, quarter, path, rows). All quarters of
    a product come from one scan.
    """
    folder = work_dir(spark, "export_quarter_archives")
    with ThreadPoolExecutor(ARCHIVES_AT_ONCE) as pool:
        written = pool.map(lambda product: _export_product(spark, root, folder, product, BACKFILL_QUARTERS),
                           [*periods.PERIOD_PRODUCTS, *periods.DATED_PRODUCTS])
        return spark.createDataFrame([tuple(r) for rows in written for r in rows], ARCHIVES_SCHEMA)


BACKFILL_PRODUCTS = [p for p in periods.PERIOD_PRODUCTS if p not in ("weekly_borough_trips", "zone_weekly_visits")]
# The column that a product adds up, by preference.
TOTALS = ("visits", "total_visits", "visits_total", "all_trips")


def backfill_all_products(spark: SparkSession, root: str) -> DataFrame:
    """Recompute and publish every quarterly product for 2019Q1-2020Q3; returns the rows and total of
    each published quarter, read back from the published tables."""
    folder = work_dir(spark, "backfill")
    for product, rows, order in periods.backfill(Tables(spark, root), BACKFILL_QUARTERS, BACKFILL_PRODUCTS):
        publish.publish_quarters(spark, rows, f"{folder}/{product}", BACKFILL_QUARTERS, sort_by=order)
    return published_contents(spark, folder, BACKFILL_PRODUCTS)


def published_contents(spark: SparkSession, folder: str, products: list[str]) -> DataFrame:
    """Rows and total of every published quarter of the products under a folder."""
    parts = []
    for product in products:
        try:
            rows = publish.read_published(spark, f"{folder}/{product}")
        except AnalysisException:
            continue  # nothing was published in any quarter
        total = next(c for c in TOTALS if c in rows.columns)
        parts.append(rows.groupBy(F.lit(product).alias("product"), F.col("quarter").cast("string").alias("quarter"))
                     .agg(F.count("*").alias("rows"), F.sum(total).cast("bigint").alias("total")))
    if not parts:
        return spark.createDataFrame([], "product string, quarter string, rows bigint, total bigint")
    return reduce(DataFrame.unionByName, parts)


def read_published_archives(spark: SparkSession, root: str) -> DataFrame:
    """Weekly county trips exported as quarterly archives, read back into one table."""
    written = _export_product(spark, root, work_dir(spark, "read_published_archives"), "weekly_county_trips",
                              BACKFILL_QUARTERS)
    if not written:
        return spark.createDataFrame([], COUNTY_TRIPS_SCHEMA)
    folder = written[0]["path"].rsplit("/", 1)[0]
    data = T.StructType([f for f in COUNTY_TRIPS_SCHEMA.fields if f.name != "quarter"])
    return archives.read_archives(spark, f"{folder}/*.csv.zip", data)


# ---- streams ----

def _stream_of(spark: SparkSession, t: Tables, name: str) -> DataFrame:
    """A file stream over a table: its folder, or the folder of a single-file table."""
    path = t.path(name)
    schema = spark.read.parquet(path).schema
    if path.endswith(".parquet") and "/" in path and not os.path.isdir(path):
        folder, file = path.rsplit("/", 1)
        return ingest.read_stream(spark, folder, schema, glob=file)
    return ingest.read_stream(spark, path, schema)


def stream_ingest_social_distancing(spark: SparkSession, root: str) -> DataFrame:
    """Land distancing rows through an exactly-once stream and return the landed table."""
    t = Tables(spark, root)
    work = work_dir(spark, "stream_ingest_social_distancing")
    ingest.land_stream(_stream_of(spark, t, "social_distancing"), f"{work}/table",
                       f"{work}/checkpoint", transform=ingest.typed_distancing)
    schema = ingest.typed_distancing(t.social_distancing).schema
    return ingest.read_landed(spark, f"{work}/table", ingest.DISTANCING_COLUMNS, schema)


def stream_ingest_weekly_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Land weekly pattern rows through an exactly-once stream and return the landed table."""
    t = Tables(spark, root)
    work = work_dir(spark, "stream_ingest_weekly_patterns")
    ingest.land_stream(_stream_of(spark, t, "weekly_patterns"), f"{work}/table",
                       f"{work}/checkpoint", transform=ingest.typed_weekly_patterns)
    schema = ingest.typed_weekly_patterns(t.weekly_patterns).schema
    return ingest.read_landed(spark, f"{work}/table", ingest.WEEKLY_COLUMNS, schema)


def stream_device_counts_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Region county device counts kept current by a stream, after draining it."""
    t = Tables(spark, root)
    work = work_dir(spark, "stream_device_counts_by_county")
    refresh.stream_county_device_counts(_stream_of(spark, t, "social_distancing"),
                                        f"{work}/partials", f"{work}/checkpoint")
    return refresh.current_county_device_counts(spark, f"{work}/partials")


def stream_refresh_weekly_state_trips(spark: SparkSession, root: str) -> DataFrame:
    """Quarters of city state trips refreshed by a stream as rows arrive, after draining it."""
    t = Tables(spark, root)
    work = work_dir(spark, "stream_refresh_weekly_state_trips")
    out = f"{work}/weekly_state_trips"
    refresh.stream_refresh_state_trips(_stream_of(spark, t, "social_distancing"),
                                       lambda: t.social_distancing, out, f"{work}/checkpoint")
    # Read with the product's schema: a stream that touched no quarter wrote no files.
    schema = STATE_TRIPS_TEXT_SCHEMA
    try:
        published = spark.read.schema(schema).parquet(out)
    except AnalysisException:
        published = spark.createDataFrame([], schema)
    return published.select("quarter", "year_week", "origin", "destination", "weekday_trips",
                            "weekend_trips", "all_trips")


# ---- graph ----

def county_trip_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of counties on the trip graph."""
    return graph.county_trip_pagerank(Tables(spark, root).social_distancing)


def cbg_flow_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of block groups linked by substantial travel."""
    return graph.cbg_flow_components(Tables(spark, root).social_distancing)


# ---- models ----

def place_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Places clustered by the shape of their weekly visit profile."""
    return models.place_profile_clusters(Tables(spark, root).weekly_patterns)


def naics_sector_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted 2-digit NAICS sector per place, with held-out places marked."""
    t = Tables(spark, root)
    return models.naics_sector_classifier(t.weekly_patterns, t.core_poi)


def place_visit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Visit forecasts for the weeks after each place's last delivered week."""
    return models.place_visit_forecast(Tables(spark, root).weekly_patterns)


# ---- added views ----

def weekly_borough_trips(spark: SparkSession, root: str) -> DataFrame:
    """Weekly trips between the city's boroughs."""
    return trips.weekly_borough_trips(Tables(spark, root).social_distancing, *WHOLE_HISTORY)


def borough_visitor_home_share(spark: SparkSession, root: str) -> DataFrame:
    """Weekly visitors to each borough by home: same borough, other boroughs, outside the city."""
    return visits.borough_visitor_home_share(Tables(spark, root).weekly_patterns, *WHOLE_HISTORY)


def delivery_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows and quarantined rows per delivery date and reason, for patterns and distancing."""
    t = Tables(spark, root)
    return quality.delivery_quality({
        "weekly_patterns": (t.weekly_patterns, quality.weekly_pattern_checks()),
        "social_distancing": (t.social_distancing, quality.distancing_checks()),
    })


# ---- reports ----

def named_daily_borough_visits(spark: SparkSession, root: str) -> DataFrame:
    """Daily borough visits per NAICS sector with the sector's name."""
    t = Tables(spark, root)
    return reports.named_daily_borough_visits(t.weekly_patterns, t.core_poi, t.naics_sector)


def named_county_trips(spark: SparkSession, root: str) -> DataFrame:
    """Weekly county trips with county and state names."""
    t = Tables(spark, root)
    return reports.named_county_trips(t.social_distancing, t.fips_to_county)


def brand_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of its county's weekly visits."""
    t = Tables(spark, root)
    return reports.brand_market_share(t.weekly_patterns, t.brand_info)


def monthly_visits_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Monthly visits per county and sector from the monthly feed."""
    t = Tables(spark, root)
    return reports.monthly_visits_by_county(t.monthly_patterns, t.core_poi, t.naics_sector)


def monthly_vs_weekly_visits(spark: SparkSession, root: str) -> DataFrame:
    """Where the monthly and the weekly feed report different visits."""
    t = Tables(spark, root)
    return reports.monthly_vs_weekly_visits(t.monthly_patterns, t.weekly_patterns)


def place_closures(spark: SparkSession, root: str) -> DataFrame:
    """When each place opened, shut and reopened."""
    return reports.place_closures(Tables(spark, root).weekly_patterns)


def zone_visitor_origins(spark: SparkSession, root: str) -> DataFrame:
    """Home counties of the weekly visitors to each city zone."""
    t = Tables(spark, root)
    return reports.zone_visitor_origins(t.weekly_patterns, t.core_poi, t.zones)


def borough_recovery_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly visits, trips, stay-at-home share and residents per borough against 2019."""
    t = Tables(spark, root)
    return reports.borough_recovery_report(t.weekly_patterns, t.social_distancing, t.home_panel_summary)


def current_place_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The current row of each place and week: earlier deliveries as a table, the newest merged in."""
    patterns = Tables(spark, root).weekly_patterns
    path = work_dir(spark, "current_place_weeks")
    newest = patterns.select(F.max("dt")).first()[0]
    current.write_current(current.current_rows(patterns.where(F.col("dt") < newest)), path)
    delivery = patterns.where(F.col("dt") == newest)
    current.merge_delivery(spark, delivery, path)
    return spark.read.schema(current.current_rows(delivery).schema).parquet(path).select(
        "safegraph_place_id", "week_start", "dt", "raw_visit_counts", "visits_by_day", "poi_cbg", "first_dt")


def place_weeks_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly row with the industry, address and coordinates of its place at that time."""
    t = Tables(spark, root)
    return places.place_weeks_as_of(t.weekly_patterns, t.core_poi)


TYPED_COLUMNS = ["safegraph_place_id", "week_start", "dt", "poi_cbg", "raw_visit_counts", *typed.PACKED, "unreadable"]


def typed_weekly_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The weekly rows written as a typed table, with unreadable cells set aside, and read back."""
    folder = work_dir(spark, "typed-patterns")
    typed.write_typed(Tables(spark, root).weekly_patterns, f"{folder}/weekly_patterns", f"{folder}/unreadable_cells")
    return spark.read.parquet(f"{folder}/weekly_patterns").select(TYPED_COLUMNS)


def rolling_catchment(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitor homes per county over the latest 13 and 52 weeks, from stored sketches."""
    path = work_dir(spark, "catchments")
    catchment.add_catchments(Tables(spark, root).weekly_patterns, path)
    return catchment.rolling_catchment(spark.read.parquet(path))


def industry_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Weekly visits and open places per named industry of the city against the same week of 2019."""
    t = Tables(spark, root)
    return reports.industry_recovery(t.weekly_patterns, t.core_poi, t.naics_subsector)


def panel_adjusted_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Weekly visitors per county, corrected for the size of the panel where they live."""
    t = Tables(spark, root)
    return reports.panel_adjusted_visitors(t.weekly_patterns, t.home_panel_summary)
