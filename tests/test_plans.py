"""Physical plan checks: no Python in query paths, no nested-loop joins, filters and column
pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import os
from datetime import date

import pytest

from footfall import jobs
from footfall.plans import trips, visits
from footfall.sources.tables import Tables

PRODUCTS = [
    "daily_nyc_poivisits", "daily_borough_poivisits_by_sector", "daily_zip_poivisits_by_subsector",
    "weekly_nyc_poivisits", "ops_weekly_nyc_poivisits", "weekly_nyc_poivisits_by_visitor_home_cbg",
    "poi_info", "place_zones", "zone_weekly_visits", "weekly_county_trips", "weekly_state_trips",
    "device_counts_by_county", "device_counts_by_state", "weekly_nyc_summary",
    "weekly_nyc_borough_summary", "combined_state_trips", "named_state_trips",
    "state_trips_with_devices", "preview_state_trips", "backfill_weekly_county_trips",
    "backfill_daily_borough_visits", "place_week_over_week", "visit_anomalies", "place_visit_trend",
    "county_visits_per_resident", "county_visits_vs_2019", "brand_weekly_visits",
    "home_county_visitor_matrix", "top_city_destinations", "validate_weekly_patterns",
    "pattern_duplicates", "place_history", "place_snapshot_changes", "route_deliveries",
    "pending_deliveries",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PRODUCTS)
def test_products_stay_on_the_jvm_without_nested_loops(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                   "BroadcastNestedLoopJoin", "Window [row_number() windowspecdefinition(safegraph"):
        assert banned not in text, banned


def test_city_and_period_filters_reach_the_scan(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    q3 = (date(2019, 7, 1), date(2019, 9, 30))
    text = plan_text(visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, *q3))
    assert "StringStartsWith(poi_cbg,36061)" in text
    assert "GreaterThan(dt,2019-07-01)" in text and "LessThan(dt,2019-09-30)" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "poi_cbg" in line]
    assert scan and "visits_by_each_hour" not in scan[0] and "visitor_home_cbgs" not in scan[0]
    text = plan_text(trips.weekly_county_trips(t.social_distancing, *q3))
    assert "StringStartsWith(origin_census_block_group,36)" in text
    assert "map_filter" in text


def test_period_filter_prunes_dt_partitions(spark, data_root):
    import tempfile

    out = tempfile.mkdtemp(prefix="footfall-test-")
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    t.weekly_patterns.write.partitionBy("dt").parquet(f"{out}/weekly_patterns")
    landed = spark.read.parquet(f"{out}/weekly_patterns")
    q3 = (date(2019, 7, 1), date(2019, 9, 30))
    df = visits.daily_visits_by_industry(landed, t.core_poi, *q3)
    text = plan_text(df)
    scan = [line for line in text.splitlines() if line.startswith("PartitionFilters") and "dt" in line]
    assert scan and "2019-07-01" in scan[0] and "2019-09-30" in scan[0]
    unpartitioned = visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, *q3)
    assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, unpartitioned.collect()), key=str)


@pytest.mark.parametrize("name", ["daily_borough_poivisits_by_sector", "weekly_nyc_poivisits",
                                  "weekly_county_trips", "weekly_state_trips",
                                  "device_counts_by_state", "home_county_visitor_matrix",
                                  "zone_weekly_visits"])
def test_sums_combine_before_each_shuffle(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    # A partial aggregation feeds every grouped sum's exchange (map-side combine).
    assert "partial_sum" in text
