"""Hand-computed cases for the definitions the products share.

All place ids, names, codes and counts below are made up for the tests.
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from footfall.functions.dates import calendar_year_week, day_of, is_weekend, iso_year_week
from footfall.operators.series import explode_days, series_extremes
from footfall.plans import combine, panel, trips, visits

from .helpers import d, distancing, patterns, places, week

ALL = (date(1970, 1, 1), date(9999, 12, 31))


def test_week_labels_and_weekend(spark):
    df = spark.createDataFrame([("2021-01-03T00:00:00-05:00",), ("2019-12-30T00:00:00-05:00",),
                                ("2020-01-06T22:00:00-05:00",)], "s string")
    rows = df.select(iso_year_week(day_of("s")), calendar_year_week(day_of("s")),
                     day_of("s"), is_weekend(day_of("s"))).collect()
    assert tuple(rows[0]) == ("2020-53", "2021-53", d("2021-01-03"), True)
    assert tuple(rows[1]) == ("2020-01", "2019-01", d("2019-12-30"), False)
    # The local date as written, never shifted through a time zone.
    assert rows[2][2] == d("2020-01-06")


def test_daily_arrays_parse_leniently(spark):
    df = patterns(spark, [
        {"safegraph_place_id": "a", "date_range_start": week("2020-01-06"), "visits_by_day": "[40000]"},
        {"safegraph_place_id": "b", "date_range_start": week("2020-01-06"), "visits_by_day": '["1",2]'},
        {"safegraph_place_id": "c", "date_range_start": week("2020-01-06"), "visits_by_day": "[]"},
        {"safegraph_place_id": "d", "date_range_start": week("2020-01-06"), "visits_by_day": None},
        {"safegraph_place_id": "e", "date_range_start": week("2020-01-06"), "visits_by_day": "[1,"},
        {"safegraph_place_id": "f", "date_range_start": week("2020-01-06"), "visits_by_day": "[9,null,10]"},
    ])
    out = {(r["safegraph_place_id"], r["date"]): r["visits"]
           for r in explode_days(df, keep=["safegraph_place_id"]).collect()}
    assert out == {("a", d("2020-01-06")): 40000, ("b", d("2020-01-06")): 1,
                   ("b", d("2020-01-07")): 2, ("f", d("2020-01-06")): 9,
                   ("f", d("2020-01-07")): None, ("f", d("2020-01-08")): 10}
    hi, lo = series_extremes("visits_by_day")
    ext = {r[0]: (r[1], r[2]) for r in df.select("safegraph_place_id", hi, lo).collect()}
    assert ext["f"] == (10, 9) and ext["c"] == (None, None) and ext["e"] == (None, None)


def _one_week(place="p1", cbg="360610001001", start="2020-01-06", dt="2020-01-08",
              days="[1,2,3,4,5,6,7]", **extra):
    row = {"safegraph_place_id": place, "location_name": f"Place {place}", "poi_cbg": cbg,
           "date_range_start": week(start), "visits_by_day": days, "dt": d(dt),
           "postal_code": "10001", "raw_visitor_counts": 5, "median_dwell": "12.5",
           "visits_by_each_hour": "[0,3,1]"}
    row.update(extra)
    return row


def _place(place="p1", naics="722511", sub="Full-Service Restaurants", dt="2020-10-01"):
    return {"safegraph_place_id": place, "naics_code": naics, "top_category": "Restaurants",
            "sub_category": sub, "region": "NY", "street_address": "1 Main St",
            "latitude": 40.7, "longitude": -73.9, "dt": d(dt)}


def test_weekly_split_weekday_weekend(spark):
    wp = patterns(spark, [_one_week()])
    poi = places(spark, [_place()])
    out = visits.weekly_nyc_poivisits(wp, poi, *ALL).collect()
    assert [(r["year_week"], r["visits_weekday"], r["visits_weekend"], r["visits_total"])
            for r in out] == [("2020-02", 15, 13, 28)]
    ops = visits.ops_weekly_nyc_poivisits(wp, *ALL).collect()[0]
    assert (ops["max_visits_per_day"], ops["min_visits_per_day"]) == (7, 1)
    assert (ops["max_visits_per_hour"], ops["min_visits_per_hour"]) == (3, 0)


def test_period_bounds_are_strict_by_default(spark):
    rows = [_one_week(place=f"p{i}", dt=dt) for i, dt in
            enumerate(["2019-07-01", "2019-07-02", "2019-09-29", "2019-09-30"])]
    wp = patterns(spark, rows)
    q3 = (date(2019, 7, 1), date(2019, 9, 30))
    kept = visits.city_patterns(wp, *q3).select("dt").collect()
    assert sorted(r[0] for r in kept) == [d("2019-07-02"), d("2019-09-29")]
    both = visits.city_patterns(wp, *q3, closed="both").count()
    assert both == 4


def test_repeated_rows_add_on_their_true_dates(spark):
    wp = patterns(spark, [_one_week(), _one_week()])
    poi = places(spark, [_place()])
    out = visits.daily_visits_by_industry(wp, poi, *ALL).collect()
    assert len(out) == 7 and sum(r["total_visits"] for r in out) == 56
    assert {r["date"] for r in out} == {date(2020, 1, 6 + i) for i in range(7)}


def test_conflicting_place_rows_multiply_only_through_their_columns(spark):
    wp = patterns(spark, [_one_week()])
    same = places(spark, [_place(), _place()])
    differ = places(spark, [_place(), _place(sub="Cafes")])
    assert sum(r["total_visits"] for r in visits.daily_visits_by_industry(wp, same, *ALL).collect()) == 28
    assert sum(r["total_visits"] for r in visits.daily_visits_by_industry(wp, differ, *ALL).collect()) == 56
    assert sum(r["visits"] for r in visits.daily_nyc_poivisits(wp, differ, *ALL).collect()) == 28


def test_places_missing_from_newest_snapshot_form_null_sector(spark):
    wp = patterns(spark, [_one_week()])
    poi = places(spark, [_place(dt="2020-09-01"), _place(place="other", dt="2020-10-01")])
    out = visits.daily_visits_by_industry(wp, poi, *ALL).collect()
    assert {r["sector"] for r in out} == {None}
    assert sum(r["total_visits"] for r in out) == 28
    assert {(r["borough"], r["borocode"]) for r in out} == {("MN", 1)}


def test_weekly_merges_places_with_identical_attributes(spark):
    wp = patterns(spark, [_one_week(place="p1"), _one_week(place="p2")])
    poi = places(spark, [_place(place="p1"), _place(place="p2")])
    both = [_one_week(place="p1"), _one_week(place="p2")]
    for r in both:
        r["location_name"] = "Same name"
    wp = patterns(spark, both)
    assert visits.weekly_nyc_poivisits(wp, poi, *ALL).count() == 1
    assert visits.ops_weekly_nyc_poivisits(wp, *ALL).count() == 2


def _trip_row(origin, dests: dict, day="2020-01-07", dt=None, devices="10", home="2"):
    import json
    return {"origin_census_block_group": origin, "date_range_start": week(day),
            "destination_cbgs": json.dumps(dests), "device_count": devices,
            "completely_home_device_count": home, "dt": d(dt or day)}


def test_county_and_state_flows(spark):
    sd = distancing(spark, [
        _trip_row("360610001001", {"360470001001": 5, "361190001001": 3, "060370001001": 2}),
        _trip_row("340170001001", {"090010001001": 4}),
    ])
    county = {(r["fips_county_origin"], r["fips_county_destination"]): r["all_trips"]
              for r in trips.weekly_county_trips(sd, *ALL).collect()}
    assert county == {("36061", "36047"): 5, ("36061", "36119"): 3, ("34017", "09001"): 4}
    state = {(r["origin"], r["destination"]): (r["weekday_trips"], r["weekend_trips"])
             for r in trips.weekly_state_trips(sd, *ALL).collect()}
    # Tuesday only: the weekend side is NULL here and 0 once combined.
    assert state == {("NYC", "NYC"): (5, None), ("NYC", "36"): (3, None), ("NYC", "06"): (2, None)}
    combined = combine.combined_state_trips(
        distancing(spark, [_trip_row("360610001001", {"360470001001": 5}, dt="2020-01-08")])
    ).collect()
    assert [(r["weekday_trips"], r["weekend_trips"]) for r in combined] == [(5, 0)]


def test_device_counts_keep_days_and_offsets(spark):
    sd = distancing(spark, [
        _trip_row("360590001001", {}, day="2020-01-06", devices="10"),
        _trip_row("360590001001", {}, day="2020-01-07", devices="10"),
    ])
    rows = panel.device_counts_by_county(sd).collect()
    assert [tuple(r) for r in rows] == [("2020-02", "36059", 10, 2)] * 2
    two_offsets = [_trip_row("090010001001", {}, devices=n) for n in ("10", "20")]
    two_offsets[1]["date_range_start"] = "2020-01-07T00:00:00-04:00"
    assert panel.device_counts_by_state(distancing(spark, two_offsets)).count() == 2
    equal = [_trip_row("090010001001", {}, devices="10") for _ in range(2)]
    equal[1]["date_range_start"] = "2020-01-07T00:00:00-04:00"
    assert panel.device_counts_by_state(distancing(spark, equal)).count() == 1


def test_panel_weeks_use_calendar_year(spark):
    rows = [("2019-12-30T00:00:00-05:00", "360610001001", 7, d("2019-12-30")),
            ("2018-12-24T00:00:00-05:00", "360610001001", 3, d("2018-12-24"))]
    df = spark.createDataFrame(rows, "date_range_start string, census_block_group string, "
                                     "number_devices_residing int, dt date")
    out = panel.weekly_nyc_summary(df).collect()
    assert [tuple(r) for r in out] == [("2019-12-30", "2019-01", 7)]


@pytest.mark.parametrize("width,name", [(2, "sector"), (3, "subsector")])
def test_empty_codes_form_their_own_group(spark, width, name):
    wp = patterns(spark, [_one_week()])
    poi = places(spark, [_place(naics="")])
    out = visits.daily_visits_by_industry(wp, poi, *ALL, naics_width=width).select(name).distinct()
    assert [r[0] for r in out.collect()] == [""]


def test_anomaly_history_uses_only_weeks_seven_days_apart(spark):
    from footfall.plans import analytics

    # Eight regular weeks, one off-grid delivery, then a spike; all made up.
    starts = [date(2020, 1, 6) + timedelta(days=7 * i) for i in range(9)]
    rows = [{"safegraph_place_id": "p", "date_range_start": week(str(s)), "dt": s,
             "raw_visit_counts": v} for s, v in zip(starts, [10, 12, 10, 12, 10, 12, 10, 12, 90])]
    flagged = analytics.visit_anomalies(patterns(spark, rows)).collect()
    assert [(str(r["week_start"]), r["visits"], r["mean"], r["std"]) for r in flagged] == \
        [(str(starts[8]), 90, 11.0, 1.0)]
    off_grid = rows[:7] + [dict(rows[7], date_range_start=week("2020-02-25"))] + rows[8:]
    assert analytics.visit_anomalies(patterns(spark, off_grid)).count() == 0


def test_daily_industry_family_equals_each_product(spark, data_root):
    import os

    from footfall.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "odd"))
    q = (date(2019, 6, 30), date(2020, 10, 1))
    family = visits.daily_industry_family(t.weekly_patterns, t.core_poi, *q)
    for name, (width, by_zip) in visits.DAILY_INDUSTRY_PRODUCTS.items():
        alone = visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, *q,
                                                naics_width=width, by_zip=by_zip)
        assert family[name].columns == alone.columns
        assert sorted(map(tuple, family[name].collect()), key=str) == \
            sorted(map(tuple, alone.collect()), key=str)
