"""A feed folder drained by the file-listing stream: new files land once, copies under another
folder for the same destination are skipped, restarts add nothing. Files are made up."""

from __future__ import annotations

import gzip
import os
import tempfile

from footfall.streaming.feeds import landed_destinations, stream_feed

HEADER = "origin_census_block_group,date_range_start,device_count"


def _deliver(root: str, key: str, rows: list[str]) -> None:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as fh:
        fh.write(HEADER + "\n" + "\n".join(rows) + "\n")


def test_feed_stream_lands_new_files_once(spark):
    src, dst, work = (tempfile.mkdtemp(prefix="footfall-test-") for _ in range(3))
    _deliver(src, "2020/03/01/2020-03-01-social-distancing-000.csv.gz",
             ["360610001001,2020-03-01T00:00:00-05:00,12"])
    try:
        stream_feed(spark, "social_distancing", src, dst, "social_distancing", f"{work}/cp")
        assert spark.table("default.social_distancing").count() == 1
        # A later delivery, plus a copy of the first file under another folder (same target).
        _deliver(src, "2020/03/02/2020-03-02-social-distancing-000.csv.gz",
                 ["360610001001,2020-03-02T00:00:00-05:00,7", "360470001001,2020-03-02T00:00:00-05:00,3"])
        _deliver(src, "2020/03/09/2020-03-01-social-distancing-000.csv.gz",
                 ["360610001001,2020-03-01T00:00:00-05:00,999"])
        stream_feed(spark, "social_distancing", src, dst, "social_distancing", f"{work}/cp")
        stream_feed(spark, "social_distancing", src, dst, "social_distancing", f"{work}/cp")
        rows = sorted((r["dt"].isoformat(), r["device_count"])
                      for r in spark.read.parquet(f"{dst}/social_distancing").collect())
        assert rows == [("2020-03-01", "12"), ("2020-03-02", "3"), ("2020-03-02", "7")]
        keys = sorted(r[0] for r in landed_destinations(spark, dst, "social_distancing",
                                                        "social_distancing").collect())
        assert keys == ["social_distancing/dt=2020-03-01/2020-03-01-social-distancing-000.csv.gz",
                        "social_distancing/dt=2020-03-02/2020-03-02-social-distancing-000.csv.gz"]
    finally:
        spark.sql("DROP TABLE IF EXISTS social_distancing")


def test_weekly_feed_stream_reads_both_layouts(spark):
    from footfall.sources.tables import WEEKLY_PATTERNS

    src, dst, work = (tempfile.mkdtemp(prefix="footfall-test-") for _ in range(3))
    header = ",".join(WEEKLY_PATTERNS.fieldNames())

    def line(place, placekey):
        cells = {f: "" for f in WEEKLY_PATTERNS.fieldNames()}
        cells.update(safegraph_place_id=place, date_range_start="2020-07-27T00:00:00-04:00",
                     raw_visit_counts="9", poi_cbg="360610001001")
        row = ",".join(cells[f] for f in WEEKLY_PATTERNS.fieldNames())
        return f"pk-{place}," + row if placekey else row

    path = os.path.join(src, "2020/07/27/07/patterns-part000.csv.gz")
    os.makedirs(os.path.dirname(path))
    with gzip.open(path, "wt") as fh:
        fh.write("placekey," + header + "\n" + line("sg:new", True) + "\n")
    path = os.path.join(src, "2020/08/03/07/patterns-part000.csv.gz")
    os.makedirs(os.path.dirname(path))
    with gzip.open(path, "wt") as fh:
        fh.write(header + "\n" + line("sg:old-layout", False) + "\n")
    try:
        stream_feed(spark, "weekly_current", src, dst, "weekly_patterns", f"{work}/cp")
        rows = {r["safegraph_place_id"]: (r["raw_visit_counts"], str(r["dt"]))
                for r in spark.read.parquet(f"{dst}/weekly_patterns").collect()}
        assert rows == {"sg:new": (9, "2020-07-27"), "sg:old-layout": (9, "2020-08-03")}
    finally:
        spark.sql("DROP TABLE IF EXISTS weekly_patterns")
