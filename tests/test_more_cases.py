"""More hand cases: footprints, NULL ordering, fixed-schema CSV reading, one-quarter publishing.

Every row, file and code below is made up for the tests.
"""

from __future__ import annotations

import gzip
import os
import tempfile
from datetime import date

import pytest

from footfall.plans import places, visits
from footfall.sinks import publish
from footfall.sources.tables import SOCIAL_DISTANCING, read_delivery_csv

from .helpers import d, patterns, places as place_rows, week

ALL = (date(1970, 1, 1), date(9999, 12, 31))


def test_places_without_newest_footprint_leave_poi_info(spark):
    poi = place_rows(spark, [
        {"safegraph_place_id": "kept", "region": "NY", "latitude": 40.7, "longitude": -73.9,
         "dt": d("2020-10-01")},
        {"safegraph_place_id": "gone", "region": "NY", "latitude": 40.7, "longitude": -73.9,
         "dt": d("2020-10-01")},
    ])
    geo = spark.createDataFrame(
        [("kept", 900, "true", "false", d("2020-10-15")), ("gone", 500, None, "true", d("2020-08-15"))],
        "safegraph_place_id string, area_square_feet int, includes_parking_lot string, "
        "is_synthetic string, dt date")
    zones = spark.createDataFrame([], "zonename string, zonecolor string, wkt string")
    inner = places.poi_info(poi, geo, zones).collect()
    assert [(r["safegraph_place_id"], r["area_square_feet"], r["zonename"]) for r in inner] == \
        [("kept", 900, None)]
    left = places.poi_info(poi, geo, zones, footprints="left").collect()
    assert sorted(r["safegraph_place_id"] for r in left) == ["gone", "kept"]


def test_null_postal_codes_sort_last(spark):
    rows = [{"safegraph_place_id": p, "poi_cbg": "360610001001", "postal_code": z,
             "date_range_start": week("2020-01-06"), "visits_by_day": "[1]", "dt": d("2020-01-08")}
            for p, z in (("a", None), ("b", "10002"), ("c", "10001"))]
    poi = place_rows(spark, [])
    out = visits.daily_visits_by_industry(patterns(spark, rows), poi, *ALL, by_zip=True).collect()
    assert [r["zipcode"] for r in out] == ["10001", "10002", None]


def test_fixed_schema_reader_keeps_codes_and_rejects_shifted_files(spark):
    folder = tempfile.mkdtemp(prefix="footfall-test-")
    header = ",".join(SOCIAL_DISTANCING.fieldNames())
    good = ["090010001001", week("2020-01-06"), "", "12"] + [""] * 9 + \
        ['"{""090010001002"":3}"'] + [""] * 6
    with gzip.open(f"{folder}/good.csv.gz", "wt") as fh:
        fh.write(header + "\n" + ",".join(good) + "\n")
    df = read_delivery_csv(spark, f"{folder}/good.csv.gz", SOCIAL_DISTANCING)
    row = df.first()
    assert row["origin_census_block_group"] == "090010001001"
    assert row["destination_cbgs"] == '{"090010001002":3}' and row["device_count"] == "12"
    with open(f"{folder}/shifted.csv", "w") as fh:
        fh.write("placekey," + header + "\n" + "pk," + ",".join(good) + "\n")
    with pytest.raises(Exception):
        read_delivery_csv(spark, f"{folder}/shifted.csv", SOCIAL_DISTANCING).collect()


def test_publishing_one_quarter_keeps_the_others(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="footfall-test-"), "product")
    q1 = spark.createDataFrame([("2019-02", 1)], "year_week string, trips bigint")
    q2 = spark.createDataFrame([("2019-15", 2)], "year_week string, trips bigint")
    publish.publish_quarter(spark, q1, out, "2019Q1")
    publish.publish_quarter(spark, q2, out, "2019Q2")
    publish.publish_quarter(spark, q2.limit(0), out, "2019Q1")
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("quarter", "trips").collect())
    assert got == [("2019Q2", 2)]


def test_monthly_files_land_unpartitioned(spark):
    from datetime import datetime

    from footfall.sources import deliveries
    from footfall.sources.tables import MONTHLY_PATTERNS

    src, dst = tempfile.mkdtemp(prefix="footfall-test-"), tempfile.mkdtemp(prefix="footfall-test-")
    key = "2019/09/18/04/patterns-part000.csv.gz"
    os.makedirs(os.path.join(src, os.path.dirname(key)))
    cells = {f: "" for f in MONTHLY_PATTERNS.fieldNames()}
    cells.update(safegraph_place_id="sg:made-up", raw_visit_counts="40", poi_cbg="360610001001")
    with gzip.open(os.path.join(src, key), "wt") as fh:
        fh.write(",".join(MONTHLY_PATTERNS.fieldNames()) + "\n"
                 + ",".join(cells[f] for f in MONTHLY_PATTERNS.fieldNames()) + "\n")
    listing = spark.createDataFrame([(key, "monthly_patterns", 1, datetime(2019, 9, 18))],
                                    "key string, feed string, size bigint, last_modified timestamp")
    empty = spark.createDataFrame([], "key string, size bigint, last_modified timestamp")
    pending = deliveries.pending_for(listing, empty, ["monthly_patterns"])
    assert deliveries.land_pending(spark, pending, src, dst) == 1
    table = spark.read.parquet(f"{dst}/monthly_patterns")
    assert "dt" not in table.columns
    row = table.first()
    assert (row["safegraph_place_id"], row["raw_visit_counts"], row["source_key"]) == \
        ("sg:made-up", 40, key)
