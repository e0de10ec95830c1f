"""The typed table, place attributes as of a week and stored catchment sketches."""

import math
import os
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.plans import catchment, typed, visits
from footfall.plans.current import current_rows, merge_delivery, write_current
from footfall.sources.tables import Tables

from .conftest import duck, normalized
from .helpers import d, patterns, week

ALL = date(1970, 1, 1), date(9999, 12, 31)


def test_cells_become_typed_or_are_set_aside(spark, tmp_path):
    cells = [("visits_by_day", ' [1,"2",null]\n', [1, 2, None]), ("visits_by_day", "[]", []), ("visits_by_day", "[3,4,", None),
             ("visits_by_day", "[1.5]", None), ("visits_by_day", " ", None), ("visitor_home_cbgs", '{"a":"3","CA:1":4}\t', {"a": 3, "CA:1": 4}),
             ("visitor_home_cbgs", "{}", {}), ("visitor_home_cbgs", '{"a":null}', None), ("visitor_home_cbgs", "[1]", None),
             ("median_dwell", " 12.5\n", 12.5), ("median_dwell", "12d", None), ("visits_by_each_hour", '{"a":1}', None)]
    rows = patterns(spark, [{"safegraph_place_id": str(i), "date_range_start": week("2020-01-06"), "dt": d("2020-01-13"), c: t}
                            for i, (c, t, _) in enumerate(cells)])
    typed.write_typed(rows, str(tmp_path / "t"), str(tmp_path / "u"))
    got = {int(r["safegraph_place_id"]): r for r in spark.read.parquet(str(tmp_path / "t")).collect()}
    aside = {int(r["safegraph_place_id"]): (r["column"], r["text"]) for r in spark.read.parquet(str(tmp_path / "u")).collect()}
    for i, (column, text, value) in enumerate(cells):
        lost = value is None and text.strip() != ""
        assert got[i][column] == value and got[i]["unreadable"] == [column] * lost, text
        assert aside.get(i) == ((column, text) if lost else None)


def test_key_written_twice_keeps_one_count(spark):
    rows = patterns(spark, [{"visitor_home_cbgs": '{"a":1,"b":2,"a":3}'}])
    found, = typed.typed_patterns(rows).select(F.map_entries("visitor_home_cbgs")).first()
    assert sorted(map(tuple, found)) in ([("a", 1), ("b", 2)], [("a", 3), ("b", 2)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_read_typed_tables_without_parsing(spark, data_root, folder, tmp_path):
    t = Tables(spark, os.path.join(data_root, folder))
    typed.write_typed(t.weekly_patterns, str(tmp_path / "t"), str(tmp_path / "u"))
    table = spark.read.parquet(str(tmp_path / "t"))
    for product in (lambda p: visits.daily_visits_by_industry(p, t.core_poi, *ALL), visits.daily_place_visits, visits.hourly_place_visits,
                    visits.visitor_home_flows):
        ready = product(table)
        assert "from_json" not in ready._jdf.queryExecution().optimizedPlan().toString()
        if folder == "sf0.01":
            assert normalized(ready.collect()) == normalized(product(t.weekly_patterns).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_place_attributes_as_of_each_week(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    snapshots = defaultdict(dict)
    for place, dt, *row in duck(root).sql("SELECT safegraph_place_id, dt, sub_category, naics_code, street_address, latitude, longitude "
                                          "FROM core_poi").fetchall():
        key = tuple((v is None, v if v is not None else 0) for v in row)
        snapshots[place][dt] = min(snapshots[place].get(dt, (key, row)), (key, row), key=lambda r: r[0])
    want = []
    for place, start, dt, n in duck(root).sql("SELECT safegraph_place_id, try_cast(substr(date_range_start, 1, 10) AS DATE), dt, "
                                              "raw_visit_counts FROM weekly_patterns").fetchall():
        known = snapshots.get(place, {})
        at = max((s for s in known if start and s <= start), default=min(known, default=None))
        sub, naics, street, lat, lon = known[at][1] if at else [None] * 5
        want.append((place, start, dt, n, at, naics, sub, street, lat, lon))
    df = jobs.place_weeks_as_of(spark, root)
    assert normalized(map(tuple, df.collect())) == normalized(want)
    assert "NestedLoop" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_catchment_within_its_error(spark, data_root, folder, tmp_path):
    rows = Tables(spark, os.path.join(data_root, folder)).weekly_patterns
    homes = defaultdict(set)
    for r in visits.visitor_home_flows(rows.where("poi_cbg IS NOT NULL")).collect():
        homes[r["poi_cbg"][:5], r["week_start"]].add(r["visitor_home_cbg"])
    # Late deliveries, and one that comes again, are added without the earlier rows.
    for part in (rows.where("dt < '2020-03-01'"), rows.where("dt >= '2020-03-01'"), rows.where("dt >= '2020-09-01'")):
        catchment.add_catchments(part, str(tmp_path / "c"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in catchment.rolling_catchment(spark.read.parquet(str(tmp_path / "c"))).collect()}
    assert set(got) == set(homes)
    for (county, start), found in got.items():
        for days, n in zip((84, 357), found):
            exact = len(set().union(*(v for (c, s), v in homes.items() if c == county and timedelta() <= start - s <= timedelta(days))))
            assert abs(n - exact) <= math.ceil(exact * 0.05), (county, start, days)


def test_merging_keeps_rows_without_a_start_date(spark, tmp_path):
    old = patterns(spark, [{"safegraph_place_id": "a", "raw_visit_counts": 1, "dt": d("2020-01-06")}])
    new = patterns(spark, [{"safegraph_place_id": "b", "raw_visit_counts": 2, "dt": d("2020-01-13")}])
    write_current(current_rows(old), str(tmp_path / "c"))
    merge_delivery(spark, new, str(tmp_path / "c"))
    assert {r["safegraph_place_id"] for r in spark.read.parquet(str(tmp_path / "c")).collect()} == {"a", "b"}
