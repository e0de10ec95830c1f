"""The versioned place dimension: batch history, incremental upserts and a hand case.

Place ids, names and codes are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from footfall.plans.places import merge_snapshot, place_history

from .helpers import d, places

COLUMNS = ["safegraph_place_id", "valid_from", "valid_to", "is_current", "location_name",
           "naics_code", "sub_category", "latitude", "longitude", "region"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def _place(pid, dt, naics="722511", sub="Cafes"):
    return {"safegraph_place_id": pid, "location_name": f"Place {pid}", "naics_code": naics,
            "sub_category": sub, "latitude": 40.7, "longitude": -73.9, "region": "NY", "dt": d(dt)}


def test_hand_case(spark):
    poi = places(spark, [
        _place("a", "2020-08-01"), _place("a", "2020-09-01"), _place("a", "2020-10-01", naics="445110"),
        _place("b", "2020-08-01"), _place("b", "2020-10-01"),
        _place("c", "2020-09-01"), _place("c", "2020-09-01", sub="Bakeries"),
    ])
    got = {(r[0], r[1]): (r[2], r[3], r[5], r[6]) for r in _rows(place_history(poi))}
    assert got == {
        ("a", d("2020-08-01")): (d("2020-10-01"), False, "722511", "Cafes"),
        ("a", d("2020-10-01")): (None, True, "445110", "Cafes"),
        ("b", d("2020-08-01")): (d("2020-09-01"), False, "722511", "Cafes"),
        ("b", d("2020-10-01")): (None, True, "722511", "Cafes"),
        ("c", d("2020-09-01")): (d("2020-10-01"), False, "722511", "Bakeries"),
    }


def test_upserts_in_order_equal_batch_and_reapplying_changes_nothing(spark, data_root):
    poi = spark.read.parquet(os.path.join(data_root, "odd", "core_poi.parquet"))
    dates = sorted(r[0] for r in poi.select("dt").distinct().collect())
    dim = place_history(poi.where(F.col("dt") == dates[0]))
    for dt in dates[1:]:
        # The small test dimension is rebuilt from its rows so each step starts a fresh plan.
        dim = spark.createDataFrame(merge_snapshot(dim, poi, dt).collect(), dim.schema)
    assert _rows(dim) == _rows(place_history(poi))
    again = merge_snapshot(dim, poi, dates[-1])
    assert _rows(again) == _rows(dim)
    older = merge_snapshot(dim, poi, dates[0])
    assert _rows(older) == _rows(dim)
