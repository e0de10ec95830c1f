"""Zone containment, approximate aggregates, graph algorithms and models against brute force.

Zones, points, graphs and names below are made up for the tests.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from footfall import jobs
from footfall.operators.spatial import join_within
from footfall.plans import analytics, graph, models, trips

CELL = 1.0 / 32


def _box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def _wkt(*rings):
    def to_lonlat(ring):
        return ", ".join(f"{-74.25 + u * CELL} {40.5 + v * CELL}" for u, v in ring)
    return "POLYGON (" + ", ".join(f"({to_lonlat(r)})" for r in rings) + ")"


def test_points_in_zones_with_holes_edges_and_overlaps(spark):
    zones = spark.createDataFrame([
        ("A", "red", _wkt(_box(0, 0, 6, 8))),
        ("B", "orange", _wkt(_box(3, 1, 9, 11))),
        ("T", "yellow", _wkt([(9, 0), (16, 0), (9, 7), (9, 0)])),
        ("H", "yellow", _wkt(_box(9, 6, 16, 13), _box(12, 8, 13, 11))),
        ("N", "green", None),
        ("M", "green", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))"),
    ], "zonename string, zonecolor string, wkt string")
    pts = [("p1", 1, 1), ("p2", 4, 4), ("p3", 0, 4), ("p4", 12.5, 9), ("p5", 20, 20),
           ("p6", 10, 1)]
    points = spark.createDataFrame(
        [(p, -74.25 + u * CELL, 40.5 + v * CELL) for p, u, v in pts] + [("p7", None, None)],
        "id string, longitude double, latitude double")
    got = defaultdict(set)
    for r in join_within(points, zones, how="left", cell=1.0 / 64).collect():
        got[r["id"]].add(r["zonename"])
    assert got == {"p1": {"A"}, "p2": {"A", "B"}, "p3": {None}, "p4": {None}, "p5": {None},
                   "p6": {"T"}, "p7": {None}}


def _inside(px, py, rings):
    """Plain even-odd test with an explicit on-edge check."""
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return False
            if (y1 > py) != (y2 > py) and (cross > 0) == (y2 > y1):
                crossings += 1
    return crossings % 2 == 1


def test_place_zones_match_brute_force_on_test_tables(spark, data_root):
    import re

    root = os.path.join(data_root, "odd")
    got = {(r[0], r[1]) for r in jobs.place_zones(spark, root).collect()}
    zones = [r.asDict() for r in spark.read.parquet(f"{root}/zones.parquet").collect()]
    poi = spark.read.parquet(f"{root}/core_poi.parquet")
    newest = poi.agg(F.max("dt")).first()[0]
    pts = {(r[0], r[1], r[2]) for r in poi.where((F.col("dt") == newest) & (F.col("region") == "NY")
                                                 & F.col("latitude").isNotNull()
                                                 & F.col("longitude").isNotNull())
           .select("safegraph_place_id", "longitude", "latitude").collect()}
    want = set()
    for z in zones:
        wkt = z["wkt"]
        if not wkt or not re.match(r"^\s*POLYGON\s*\(", wkt):
            continue
        rings = [[tuple(map(float, p.split())) for p in ring.split(",")]
                 for ring in re.findall(r"\(([^()]*)\)", wkt)]
        for pid, x, y in pts:
            if _inside(x, y, rings):
                want.add((pid, z["zonename"]))
    assert got == want


def test_approximate_distinct_counts_stay_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    wp = spark.read.parquet(f"{root}/weekly_patterns.parquet")
    approx = analytics.approx_home_cbgs_by_county_week(wp)
    flows = jobs.visitor_home_flows(spark, root).where(F.col("poi_cbg").isNotNull())
    exact = flows.groupBy(F.substring("poi_cbg", 1, 5).alias("place_county"), "week_start") \
        .agg(F.count_distinct("visitor_home_cbg").alias("exact"))
    joined = exact.join(approx, ["place_county", "week_start"], "full_outer").collect()
    assert joined and all(r["home_cbgs"] is not None and r["exact"] is not None
                          and abs(r["home_cbgs"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)
    sd = spark.read.parquet(f"{root}/social_distancing.parquet")
    approx_o = trips.approx_origins_per_destination_county(sd)
    edges = trips.trip_edges(sd).where(F.col("origin_census_block_group").isNotNull()
                                       & (F.col("trips") > 0))
    exact_o = edges.groupBy(F.concat(F.extract(F.lit("YEAROFWEEK"), "day").cast("string"), F.lit("-"),
                                     F.lpad(F.weekofyear("day").cast("string"), 2, "0")).alias("year_week"),
                            F.substring("destination_cbg", 1, 5).alias("destination_county")) \
        .agg(F.count_distinct("origin_census_block_group").alias("exact"))
    rows = exact_o.join(approx_o, ["year_week", "destination_county"], "full_outer").collect()
    assert rows and all(abs(r["origins"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_dwell_quantiles_are_group_values_within_one_percent_rank(spark, data_root):
    root = os.path.join(data_root, "odd")
    out = jobs.approx_dwell_quantiles_by_county(spark, root).collect()
    wp = spark.read.parquet(f"{root}/weekly_patterns.parquet")
    vals = wp.where(F.col("poi_cbg").isNotNull()).select(
        F.substring("poi_cbg", 1, 5).alias("county"),
        F.concat(F.year(F.substring("date_range_start", 1, 10).cast("date")).cast("string"), F.lit("Q"),
                 F.quarter(F.substring("date_range_start", 1, 10).cast("date")).cast("string")).alias("quarter"),
        F.col("median_dwell").try_cast("double").alias("v")).where(F.col("v").isNotNull()).collect()
    groups = defaultdict(list)
    for r in vals:
        groups[(r["county"], r["quarter"])].append(r["v"])
    assert len(out) == len(groups)
    for r in out:
        g = sorted(groups[(r["county"], r["quarter"])])
        n = len(g)
        assert r["n"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = r[name]
            assert v in g
            lo, hi = g.index(v) + 1, n - g[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("d", "a", 5.0)]
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "county string")
    weights = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r[0]: r[1] for r in graph.pagerank(nodes, weights, tol=1e-13).collect()}
    names = list("abcde")
    n = len(names)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for s, t, w in edges:
        out[s] += w
    for s, t, w in edges:
        m[names.index(t), names.index(s)] += w / out[s]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = sum(r[i] for i, x in enumerate(names) if out[x] == 0)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i, x in enumerate(names):
        assert abs(got[x] - r[i]) < 1e-9


def test_components_match_union_find(spark):
    links = [("a1", "a2"), ("a2", "a3"), ("a4", "a3"), ("b1", "b2"), ("c5", "c2"), ("c2", "c9"),
             ("c9", "c1"), ("d1", "d1")]
    got = {r[0]: r[1] for r in graph.connected_components(
        spark.createDataFrame(links, "a string, b string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {x: find(x) for a, b in links if a != b for x in (a, b)}
    assert got == want


def test_profile_clusters_separate_distinct_shapes(spark):
    from .helpers import patterns, week

    morning = "[" + ",".join("9" if h % 24 == 8 else "0" for h in range(168)) + "]"
    night = "[" + ",".join("9" if h % 24 == 22 else "0" for h in range(168)) + "]"
    rows = [{"safegraph_place_id": f"m{i}", "date_range_start": week("2020-01-06"),
             "visits_by_each_hour": morning} for i in range(6)]
    rows += [{"safegraph_place_id": f"n{i}", "date_range_start": week("2020-01-06"),
              "visits_by_each_hour": night} for i in range(6)]
    out = {r[0]: r[1] for r in models.place_profile_clusters(patterns(spark, rows), k=2)
           .select("safegraph_place_id", "cluster").collect()}
    assert len({out[f"m{i}"] for i in range(6)}) == 1
    assert len({out[f"n{i}"] for i in range(6)}) == 1
    assert out["m0"] != out["n0"]


def test_classifier_beats_majority_on_held_out_places(spark):
    from .helpers import d, patterns, places, week

    kinds = [("Pizza Kitchen", "722511"), ("Corner Pharmacy", "446110"), ("Fitness Gym", "713940")]
    pat, poi = [], []
    for i in range(90):
        name, code = kinds[i % 3]
        pid = f"pl{i}"
        hours = "[" + ",".join(str((h + 7 * (i % 3)) % 5) for h in range(168)) + "]"
        pat.append({"safegraph_place_id": pid, "location_name": f"{name} {i}",
                    "date_range_start": week("2020-01-06"), "visits_by_each_hour": hours})
        poi.append({"safegraph_place_id": pid, "naics_code": code, "region": "NY", "dt": d("2020-10-01")})
    out = models.naics_sector_classifier(patterns(spark, pat), places(spark, poi),
                                         test_fraction=0.3).collect()
    test = [r for r in out if r["split"] == "test"]
    assert test
    accuracy = sum(r["sector"] == r["predicted_sector"] for r in test) / len(test)
    assert accuracy > 0.9


def test_forecast_extends_least_squares_line(spark):
    from .helpers import patterns, week

    rows = [{"safegraph_place_id": "p", "date_range_start": week(f"2020-01-{6 + 7 * i:02d}"),
             "raw_visit_counts": 10 + 3 * i} for i in range(4)]
    out = models.place_visit_forecast(patterns(spark, rows), horizon=2).orderBy("step").collect()
    assert [r["forecast_visits"] for r in out] == [22.0, 25.0]
    assert str(out[0]["week_start"]) == "2020-02-03"


def test_graph_jobs_match_brute_force_on_test_tables(spark, data_root):
    root = os.path.join(data_root, "odd")
    sd = spark.read.parquet(f"{root}/social_distancing.parquet")
    edges = trips.trip_edges(sd.where(F.col("origin_census_block_group").isNotNull())).collect()
    # PageRank over counties, dense.
    nodes = sorted({e["origin_census_block_group"][:5] for e in edges}
                   | {e["destination_cbg"][:5] for e in edges})
    index = {c: i for i, c in enumerate(nodes)}
    weights = defaultdict(float)
    for e in edges:
        a, b = e["origin_census_block_group"][:5], e["destination_cbg"][:5]
        if a != b and e["trips"] is not None:
            weights[(a, b)] += e["trips"]
    weights = {k: w for k, w in weights.items() if w > 0}
    out = defaultdict(float)
    for (a, _), w in weights.items():
        out[a] += w
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[index[b], index[a]] += w / out[a]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = sum(r[index[c]] for c in nodes if out[c] == 0)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    got = {row["county"]: row["rank"] for row in jobs.county_trip_pagerank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[c] - r[index[c]]) < 1e-7 for c in nodes)
    # Communities: union-find over pairs with at least 20 trips both ways.
    totals = defaultdict(int)
    for e in edges:
        a, b = e["origin_census_block_group"], e["destination_cbg"]
        if a != b and e["trips"] is not None:
            totals[(min(a, b), max(a, b))] += e["trips"]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), t in totals.items():
        if t >= 20:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {x: find(x) for (a, b), t in totals.items() if t >= 20 for x in (a, b)}
    got = {row["cbg"]: row["component"] for row in jobs.cbg_flow_components(spark, root).collect()}
    assert got == want


def test_forecasts_match_numpy_least_squares_on_test_tables(spark, data_root):
    from datetime import date, timedelta

    root = os.path.join(data_root, "odd")
    weekly = analytics.weekly_place_visits(spark.read.parquet(f"{root}/weekly_patterns.parquet")) \
        .where(F.col("visits").isNotNull()).collect()
    history = defaultdict(list)
    for r in weekly:
        history[r["safegraph_place_id"]].append((r["week_start"], r["visits"]))
    epoch = date(1970, 1, 5)
    want = {}
    for place, rows in history.items():
        recent = sorted(rows)
        last_week, last_visits = recent[-1]
        xs = np.array([(w - epoch).days / 7.0 for w, _ in recent])
        ys = np.array([float(v) for _, v in recent])
        for step in range(1, 5):
            week = last_week + timedelta(days=7 * step)
            if len(recent) >= 2:
                slope, intercept = np.polyfit(xs, ys, 1)
                value = max(intercept + slope * (week - epoch).days / 7.0, 0.0)
            else:
                value = float(last_visits)
            want[(place, week)] = value
    got = {(r["safegraph_place_id"], r["week_start"]): r["forecast_visits"]
           for r in jobs.place_visit_forecast(spark, root).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-6 * max(1.0, abs(want[k])) for k in want)


def test_models_return_empty_or_unpredicted_rows_without_training_data(spark):
    from .helpers import d, patterns, places, week

    rows = [{"safegraph_place_id": "p", "location_name": "Made-up Shop",
             "date_range_start": week("2020-01-06"), "visits_by_each_hour": "[1,2,3]"}]
    unlabeled = places(spark, [{"safegraph_place_id": "p", "naics_code": None, "region": "NY",
                                "dt": d("2020-10-01")}])
    out = models.naics_sector_classifier(patterns(spark, rows), unlabeled).collect()
    assert [(r["safegraph_place_id"], r["predicted_sector"], r["split"]) for r in out] == \
        [("p", None, "unlabeled")]
    no_hours = [dict(rows[0], visits_by_each_hour=None)]
    assert models.place_profile_clusters(patterns(spark, no_hours)).count() == 0
