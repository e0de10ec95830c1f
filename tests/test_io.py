"""Deliveries, publishing, archives, streams and the catalog, on files written by the tests.

Every delivered file, key and row here is made up for the tests.
"""

from __future__ import annotations

import csv
import gzip
import io
import os
import re
import tempfile
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.operators.quarters import tag_quarters
from footfall.plans import quality, trips
from footfall.sinks import archives, publish
from footfall.sources import catalog, deliveries
from footfall.sources.tables import WEEKLY_PATTERNS
from footfall.streaming import ingest, refresh

from .helpers import d, distancing, patterns, week


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="footfall-test-")


def _listing(spark, rows):
    return spark.createDataFrame(
        [(k, f, 1, datetime(2020, 11, 10, 3, 0, 0)) for f, k in rows],
        "key string, feed string, size bigint, last_modified timestamp")


def test_routing_rules(spark):
    listing = _listing(spark, [
        ("core_places", "2020/11/06/11/a.csv.gz"),
        ("core_places", "2020/11/07/12/a.csv.gz"),
        ("core_places", "2020/11/07/12/_SUCCESS"),
        ("core_places", "2020/11/07/12/brand_info-000.csv"),
        ("weekly_current", "2020/07/27/07/patterns.v2-part000.csv.gz"),
        ("weekly_current", "2020/07/27/07/patterns-part000.csv.gz"),
        ("weekly_backfill", "main-file/2019-03-04-weekly-patterns-000.csv.gz"),
        ("weekly_backfill", "main-file/2019-03-04-weekly-patterns-000.csv"),
        ("monthly_patterns", "2019/09/18/04/_SUCCESS"),
        ("monthly_patterns", "2019/09/18/04/patterns-part000.csv.gz"),
        ("panel_current", "2020/10/31/03/home_panel_summary-000.csv"),
        ("geo_supplement", "geometry-part00017.csv.gz"),
        ("social_distancing", "2020/03/01/2020-03-01-social-distancing-000.csv.gz"),
    ])
    got = {(r["feed"], r["key"]): (r["table_name"], r["dt"], r["target"])
           for r in deliveries.route_deliveries(listing).collect()}
    assert got == {
        ("core_places", "2020/11/07/12/a.csv.gz"): ("core_poi", d("2020-11-01"), "202011-a.csv.gz"),
        ("core_places", "2020/11/07/12/brand_info-000.csv"):
            ("brand_info", d("2020-11-01"), "202011-brand_info-000.csv"),
        ("weekly_current", "2020/07/27/07/patterns-part000.csv.gz"):
            ("weekly_patterns", d("2020-07-27"), "2020-07-27-07-patterns-part000.csv.gz"),
        ("weekly_backfill", "main-file/2019-03-04-weekly-patterns-000.csv.gz"):
            ("weekly_patterns", d("2019-03-04"), "main-file-2019-03-04-weekly-patterns-000.csv.gz"),
        ("monthly_patterns", "2019/09/18/04/patterns-part000.csv.gz"):
            ("monthly_patterns", None, "2019-09-18-04-patterns-part000.csv.gz"),
        ("panel_current", "2020/10/31/03/home_panel_summary-000.csv"):
            ("home_panel_summary", d("2020-10-31"), "2020-10-31-03-home_panel_summary-000.csv"),
        ("geo_supplement", "geometry-part00017.csv.gz"):
            ("geo_supplement", d("2020-11-10"), "geometry-part00017.csv.gz"),
        ("social_distancing", "2020/03/01/2020-03-01-social-distancing-000.csv.gz"):
            ("social_distancing", d("2020-03-01"), "2020-03-01-social-distancing-000.csv.gz"),
    }


def test_pending_skips_landed_and_keeps_smallest_source(spark):
    listing = _listing(spark, [
        ("core_places", "2020/10/05/01/core_poi-part000.csv.gz"),
        ("core_places", "2020/10/02/09/core_poi-part000.csv.gz"),
        ("social_distancing", "2020/03/01/2020-03-01-social-distancing-000.csv.gz"),
        ("monthly_patterns", "2019/09/18/04/patterns-part000.csv.gz"),
    ])
    landed = spark.createDataFrame(
        [("social_distancing/dt=2020-03-01/2020-03-01-social-distancing-000.csv.gz", 5,
          datetime(2020, 3, 2))], "key string, size bigint, last_modified timestamp")
    got = [(r["key"], r["target"]) for r in deliveries.pending_deliveries(
        deliveries.route_deliveries(listing), landed).orderBy("key").collect()]
    assert got == [("2019/09/18/04/patterns-part000.csv.gz", "2019-09-18-04-patterns-part000.csv.gz"),
                   ("2020/10/02/09/core_poi-part000.csv.gz", "202010-core_poi-part000.csv.gz")]


def _write_gz(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _weekly_line(place: str, with_placekey: bool) -> str:
    values = {f.name: "" for f in WEEKLY_PATTERNS.fields}
    values.update(safegraph_place_id=place, location_name="Made-up Cafe",
                  date_range_start=week("2020-07-27"), raw_visit_counts="12",
                  visits_by_day='"[1,2,3,4,5,6,7]"', visitor_home_cbgs='"{""360610001001"":4}"',
                  poi_cbg="360610001001")
    cells = [values[f.name] for f in WEEKLY_PATTERNS.fields]
    return ",".join((["pk-" + place] if with_placekey else []) + cells)


def test_landing_reads_both_layouts_and_a_rerun_lands_nothing(spark):
    src, dst = _scratch(), _scratch()
    header = ",".join(WEEKLY_PATTERNS.fieldNames())
    _write_gz(f"{src}/2020/07/27/07/patterns-part000.csv.gz",
              ["placekey," + header, _weekly_line("p1", True), _weekly_line("p2", True)])
    _write_gz(f"{src}/main-file/2019-03-04-weekly-patterns-000.csv.gz",
              [header, _weekly_line("p3", False)])
    listing = _listing(spark, [("weekly_current", "2020/07/27/07/patterns-part000.csv.gz"),
                               ("weekly_backfill", "main-file/2019-03-04-weekly-patterns-000.csv.gz")])
    empty = spark.createDataFrame([], "key string, size bigint, last_modified timestamp")
    pending = deliveries.pending_for(listing, empty, ["weekly_current", "weekly_backfill"])
    assert deliveries.land_pending(spark, pending, src, dst) == 2
    table = spark.read.parquet(f"{dst}/weekly_patterns")
    rows = {r["safegraph_place_id"]: r for r in table.collect()}
    assert set(rows) == {"p1", "p2", "p3"}
    assert rows["p1"]["visitor_home_cbgs"] == '{"360610001001":4}'
    assert rows["p1"]["raw_visit_counts"] == 12 and rows["p3"]["dt"] == d("2019-03-04")
    assert rows["p1"]["source_key"] == "2020/07/27/07/patterns-part000.csv.gz"
    # A rerun with a stale landing listing finds the files' rows already in the table.
    assert deliveries.land_pending(spark, pending, src, dst) == 0
    landed = spark.createDataFrame(
        [(f"weekly_patterns/dt={r['dt']}/{r['target']}", 1, datetime(2021, 1, 1))
         for r in pending.collect()], "key string, size bigint, last_modified timestamp")
    again = deliveries.pending_for(listing, landed, ["weekly_current", "weekly_backfill"])
    assert again.count() == 0
    assert deliveries.land_pending(spark, again, src, dst) == 0
    assert spark.read.parquet(f"{dst}/weekly_patterns").count() == 3


def test_catalog_registers_tables_and_partitions(spark):
    root = _scratch()
    rows = distancing(spark, [{"origin_census_block_group": "360610001001",
                               "date_range_start": week("2020-01-06"), "dt": d("2020-01-06")},
                              {"origin_census_block_group": "360610001001",
                               "date_range_start": week("2020-01-07"), "dt": d("2020-01-07")}])
    rows.write.partitionBy("dt").parquet(f"{root}/social_distancing")
    catalog.register_table(spark, "social_distancing", f"{root}/social_distancing", "default")
    try:
        parts = {r["dt"] for r in catalog.table_partitions(spark, "social_distancing").collect()}
        assert parts == {d("2020-01-06"), d("2020-01-07")}
        assert spark.table("default.social_distancing").count() == 2
        catalog.register_table(spark, "social_distancing", f"{root}/social_distancing", "default")
        assert spark.table("default.social_distancing").count() == 2
    finally:
        spark.sql("DROP TABLE IF EXISTS social_distancing")
    landed = spark.createDataFrame([("core_poi/dt=2020-10-01/a.csv.gz",), ("core_poi/dt=2020-10-01/b.csv.gz",),
                                    ("monthly_patterns/x.csv.gz",)], "key string")
    assert [tuple(r) for r in catalog.landed_partitions(landed).collect()] == [("core_poi", d("2020-10-01"))]


def _quarter_rows(spark, rows):
    return spark.createDataFrame(rows, "quarter string, year_week string, trips bigint")


def test_publishing_replaces_only_computed_quarters(spark):
    out = f"{_scratch()}/product"
    first = _quarter_rows(spark, [("2019Q1", "2019-02", 1), ("2019Q2", "2019-15", 2),
                                  ("2019Q3", "2019-30", 3)])
    publish.publish_quarters(spark, first, out, ["2019Q1", "2019Q2", "2019Q3"])
    second = _quarter_rows(spark, [("2019Q2", "2019-15", 20)])
    publish.publish_quarters(spark, second, out, ["2019Q2", "2019Q3"])
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("quarter", "year_week", "trips").collect())
    assert got == [("2019Q1", "2019-02", 1), ("2019Q2", "2019-15", 20)]


def test_failed_publish_keeps_previous_output(spark):
    out = f"{_scratch()}/product"
    publish.publish_quarters(spark, _quarter_rows(spark, [("2019Q1", "2019-02", 1)]), out, ["2019Q1"])
    bad = _quarter_rows(spark, [("2019Q1", "2019-02", 5)]) \
        .withColumn("trips", F.when(F.col("trips") > 0, F.raise_error(F.lit("made-up failure")))
                    .otherwise(F.col("trips")).cast("bigint"))
    with pytest.raises(Exception):
        publish.publish_quarters(spark, bad, out, ["2019Q1"])
    assert [tuple(r) for r in spark.read.parquet(out).select("quarter", "trips").collect()] == [("2019Q1", 1)]


def test_csv_publishing_round_trips(spark):
    out = f"{_scratch()}/product"
    df = _quarter_rows(spark, [("2019Q1", "2019-02", 1), ("2019Q1", None, None)])
    publish.publish_quarters(spark, df, out, ["2019Q1"], fmt="csv", sort_by=["year_week"])
    back = publish.read_published(spark, out, fmt="csv",
                                  schema="year_week string, trips bigint, quarter string")
    assert sorted(map(tuple, back.select("quarter", "year_week", "trips").collect()),
                  key=str) == sorted([("2019Q1", "2019-02", 1), ("2019Q1", None, None)], key=str)


def test_archives_round_trip_exactly(spark):
    folder = f"{_scratch()}/archives"
    schema = T.StructType([T.StructField("year_week", T.StringType()),
                           T.StructField("origin", T.StringType()),
                           T.StructField("trips", T.LongType()),
                           T.StructField("share", T.DoubleType())])
    rows = [("2019Q1", "2019-02", "NYC", 5, 0.1), ("2019Q1", "2019-01", "09", None, 1 / 3),
            ("2019Q2", "2019-15", "", 7, None), ("2019Q2", "2019-14", 'a "quoted", text', 1, 2.5)]
    df = spark.createDataFrame(rows, "quarter string, year_week string, origin string, "
                                     "trips bigint, share double")
    written = {r["quarter"]: r["rows"] for r in
               archives.export_archives(df, folder, "trips", ["year_week"]).collect()}
    assert written == {"2019Q1": 2, "2019Q2": 2}
    import zipfile

    with zipfile.ZipFile(f"{folder}/trips_2019Q1.csv.zip") as zf:
        assert zf.namelist() == ["trips_2019Q1.csv"]
        lines = zf.read("trips_2019Q1.csv").decode().splitlines()
        assert lines[0].replace('"', "") == "year_week,origin,trips,share"
        assert lines[1].startswith('"2019-01"') or lines[1].startswith("2019-01")
    back = archives.read_archives(spark, f"{folder}/*.csv.zip", schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted([r[1:] for r in rows], key=str)


def test_row_checks_name_their_reasons(spark):
    wp = patterns(spark, [
        {"safegraph_place_id": "ok", "date_range_start": week("2020-01-06"), "poi_cbg": "360610001001",
         "visits_by_day": '[1,"2",3]', "visits_by_each_hour": "[0,1]", "visitor_home_cbgs": '{"a":1}'},
        {"safegraph_place_id": "bad", "date_range_start": week("2020-01-06"), "poi_cbg": "3606",
         "visits_by_day": "[1,null,", "visits_by_each_hour": "[1.5]", "visitor_home_cbgs": '{"a":"x"}'},
        {"safegraph_place_id": "nulls", "date_range_start": week("2020-01-06"), "poi_cbg": "360610001001",
         "visits_by_day": "[1,null]"},
    ])
    got = {r["safegraph_place_id"]: r["reasons"] for r in quality.validate_weekly_patterns(wp).collect()}
    assert got == {"bad": ["bad_daily", "bad_hourly", "bad_home_map", "bad_poi_cbg"],
                   "nulls": ["null_daily_element"]}
    side = f"{_scratch()}/quarantine"
    clean = quality.quarantine(wp, quality.weekly_pattern_checks(), side)
    assert [r[0] for r in clean.select("safegraph_place_id").collect()] == ["ok"]
    assert spark.read.parquet(side).count() == 2
    sd = distancing(spark, [{"origin_census_block_group": None, "date_range_start": week("2020-01-06"),
                             "device_count": "12", "completely_home_device_count": "x",
                             "destination_cbgs": "{}", "dt": d("2020-01-06")}])
    assert quality.validate_social_distancing(sd).first()["reasons"] == ["bad_origin", "bad_home_count"]


def _distancing_file(spark, folder: str, name: str, rows: list[dict]) -> None:
    df = distancing(spark, rows)
    tmp = f"{folder}/.tmp-{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.replace(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def _sd_row(origin, dest, day, dt, n=5):
    return {"origin_census_block_group": origin, "date_range_start": week(day),
            "destination_cbgs": f'{{"{dest}":{n}}}', "device_count": str(n),
            "completely_home_device_count": "1", "dt": d(dt)}


def test_streams_resume_and_end_equal_to_batch(spark):
    src, work = _scratch(), _scratch()
    schema = distancing(spark, []).schema
    _distancing_file(spark, src, "a", [_sd_row("360610001001", "360470001001", "2020-01-07", "2020-01-08"),
                                       _sd_row("360610001001", "090010001001", "2020-01-07", "2020-01-08")])

    def stream():
        return ingest.read_stream(spark, src, schema, glob="*.parquet")

    out, cp = f"{work}/landed", f"{work}/cp"
    ingest.land_stream(stream(), out, cp, transform=ingest.typed_distancing)
    assert spark.read.parquet(out).count() == 2
    ingest.land_stream(stream(), out, cp, transform=ingest.typed_distancing)
    assert spark.read.parquet(out).count() == 2
    # A late row for the first quarter arrives in April.
    _distancing_file(spark, src, "b", [_sd_row("360610001001", "360470001001", "2020-01-11", "2020-02-20", 3),
                                       _sd_row("360050001001", "360610001001", "2020-04-07", "2020-04-08")])
    ingest.land_stream(stream(), out, cp, transform=ingest.typed_distancing)
    landed = spark.read.parquet(out)
    assert landed.count() == 4
    assert landed.where(F.col("device_count_n").isNull()).count() == 0

    trips_out, trips_cp = f"{work}/trips", f"{work}/trips_cp"

    def history():
        return spark.read.parquet(f"{src}/*.parquet")

    refresh.stream_refresh_state_trips(stream(), history, trips_out, trips_cp)
    got = sorted(map(tuple, spark.read.parquet(trips_out).select(
        "quarter", "year_week", "origin", "destination", "weekday_trips", "weekend_trips",
        "all_trips").collect()))
    batch = trips.state_trips(tag_quarters(history(), ["2020Q1", "2020Q2"]), extra_keys=("quarter",),
                              sort=False)
    assert got == sorted(map(tuple, batch.collect()))
    assert ("2020Q1", "2020-02", "NYC", "NYC", 5, 3, 8) in got

    counts_out, counts_cp = f"{work}/counts", f"{work}/counts_cp"
    refresh.stream_county_device_counts(stream(), counts_out, counts_cp)
    refresh.stream_county_device_counts(stream(), counts_out, counts_cp)
    current = refresh.current_county_device_counts(spark, counts_out)
    assert {(r["date_range_start"][:10], r["origin_fips"]): r["device_count"] for r in current.collect()} \
        == {("2020-01-07", "36061"): 10, ("2020-01-11", "36061"): 3, ("2020-04-07", "36005"): 5}


def test_sync_table_lands_registers_and_reruns_as_no_op(spark):
    src, dst = _scratch(), _scratch()
    header = "origin_census_block_group,date_range_start,device_count"
    _write_gz(f"{src}/2020/03/01/2020-03-01-social-distancing-000.csv.gz",
              [header, f"360610001001,{week('2020-03-01')},12"])
    listing = _listing(spark, [("social_distancing",
                                "2020/03/01/2020-03-01-social-distancing-000.csv.gz")])
    empty = spark.createDataFrame([], "key string, size bigint, last_modified timestamp")
    try:
        assert deliveries.sync_table(spark, listing, empty, ["social_distancing"],
                                     "social_distancing", src, dst) == 1
        table = spark.table("default.social_distancing")
        row = table.first()
        assert (row["device_count"], row["dt"], row["source_key"]) == \
            ("12", d("2020-03-01"), "2020/03/01/2020-03-01-social-distancing-000.csv.gz")
        landed = spark.createDataFrame(
            [("social_distancing/dt=2020-03-01/2020-03-01-social-distancing-000.csv.gz", 1,
              datetime(2020, 3, 2))], "key string, size bigint, last_modified timestamp")
        assert deliveries.sync_table(spark, listing, landed, ["social_distancing"],
                                     "social_distancing", src, dst) == 0
        assert spark.table("default.social_distancing").count() == 1
    finally:
        spark.sql("DROP TABLE IF EXISTS social_distancing")


def test_archives_through_a_filesystem_uri(spark):
    folder = "file://" + _scratch() + "/archives"
    df = spark.createDataFrame([("2019Q1", "2019-02", 5), ("2019Q2", "2019-15", 7)],
                               "quarter string, year_week string, trips bigint")
    written = sorted(r["path"] for r in
                     archives.export_archives(df, folder, "trips", ["year_week"]).collect())
    assert written == [f"{folder}/trips_2019Q1.csv.zip", f"{folder}/trips_2019Q2.csv.zip"]
    schema = T.StructType([T.StructField("year_week", T.StringType()),
                           T.StructField("trips", T.LongType())])
    back = archives.read_archives(spark, f"{folder}/*.csv.zip", schema)
    assert sorted(map(tuple, back.collect())) == [("2019-02", 5), ("2019-15", 7)]


def test_every_product_is_archived_by_quarter(spark, data_root):
    from footfall import jobs
    from footfall.plans.periods import PERIOD_PRODUCTS

    root = os.path.join(data_root, "sf0.01")
    found = jobs.export_quarter_archives(spark, root).collect()
    # These tables hold no trips that start in the city, so one product has no rows.
    expected = {"weekly_nyc_summary", "weekly_nyc_borough_summary", *PERIOD_PRODUCTS} - {"weekly_borough_trips"}
    assert jobs.weekly_borough_trips(spark, root).isEmpty()
    assert expected <= {r["product"] for r in found}
    assert len({(r["product"], r["quarter"]) for r in found}) == len(found)
    one = next(r for r in found if r["product"] == "weekly_nyc_poivisits")
    with zipfile.ZipFile(re.sub("^file:(//)?", "", one["path"])) as archive:
        rows = list(csv.DictReader(io.TextIOWrapper(archive.open(archive.namelist()[0]), "utf-8")))
    assert len(rows) == one["rows"] > 0
    keys = [(r["year_week"], r["poi_cbg"]) for r in rows]
    assert keys == sorted(keys)
