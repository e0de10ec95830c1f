"""Hand-computed cases for the reports and the table of current place-weeks. All rows are made up."""

from datetime import date

from footfall.plans import current, reports

from .helpers import d, distancing, patterns, places, week


def visits(place: str, monday: str, n: int | None, **more) -> dict:
    return {"safegraph_place_id": place, "date_range_start": week(monday), "raw_visit_counts": n,
            "dt": d("2020-03-01"), **more}


def test_runs_end_with_weeks_without_visits(spark):
    rows = [visits("a", "2020-01-06", 3), visits("a", "2020-01-06", 3), visits("a", "2020-01-13", 1),
            visits("a", "2020-01-20", 0), visits("a", "2020-01-27", None), visits("a", "2020-02-03", 5),
            visits("b", "2020-01-08", 2), visits("c", "2020-02-03", 0)]
    got = {(r["safegraph_place_id"], r["first_week"]): (r["last_week"], r["weeks"], r["status"], r["weeks_closed"])
           for r in reports.place_closures(patterns(spark, rows)).collect()}
    assert got == {("a", d("2020-01-06")): (d("2020-01-13"), 2, "reopened", 2),
                   ("a", d("2020-02-03")): (d("2020-02-03"), 1, "open", 0),
                   ("b", d("2020-01-06")): (d("2020-01-06"), 1, "closed", 4)}


def test_deliveries_merge_in_any_order_and_twice(spark, tmp_path):
    first = [visits("a", "2020-01-06", 9, visits_by_day="[9]"), visits("a", "2020-01-13", 4), visits("b", "2020-01-06", 1)]
    second = [visits("a", "2020-01-06", None, dt=d("2020-04-01")), visits("c", "2020-01-20", 7, dt=d("2020-04-01"))]
    want = {("a", d("2020-01-06")): (None, d("2020-04-01"), d("2020-03-01")),
            ("a", d("2020-01-13")): (4, d("2020-03-01"), d("2020-03-01")),
            ("b", d("2020-01-06")): (1, d("2020-03-01"), d("2020-03-01")),
            ("c", d("2020-01-20")): (7, d("2020-04-01"), d("2020-04-01"))}
    for k, deliveries in enumerate([(first, second), (second, first), (first, second, second, first)]):
        path = str(tmp_path / str(k))
        current.write_current(current.current_rows(patterns(spark, deliveries[0])), path)
        for rows in deliveries[1:]:
            current.merge_delivery(spark, patterns(spark, rows), path)
        got = {(r["safegraph_place_id"], r["week_start"]): (r["raw_visit_counts"], r["dt"], r["first_dt"])
               for r in spark.read.parquet(path).collect()}
        assert got == want


def test_market_share_counts_places_without_brand(spark):
    rows = [visits("a", "2020-01-06", 3, poi_cbg="360610001001", safegraph_brand_ids="x"),
            visits("a", "2020-01-06", 3, poi_cbg="360610001001", safegraph_brand_ids="x", dt=d("2020-05-01")),
            visits("b", "2020-01-06", 9, poi_cbg="360610001002"), visits("c", "2020-01-06", None, safegraph_brand_ids="x")]
    brands = spark.createDataFrame([("x", "OLD", date(2020, 8, 1)), ("x", "New ", date(2020, 9, 1)),
                                    ("x", None, date(2020, 9, 1))], "brand_id string, brand_name string, dt date")
    row, = reports.brand_market_share(patterns(spark, rows), brands).collect()
    assert (row["brand_name"], row["visits"], row["county_visits"], row["share"]) == ("New ", 3, 12, 0.25)


def test_recovery_compares_with_the_same_week_of_2019(spark):
    trips = [{"origin_census_block_group": o, "date_range_start": week(day), "destination_cbgs": m, "dt": d("2020-03-01"),
              "device_count": "4", "completely_home_device_count": "1"}
             for o, day, m in [("360610001001", "2019-01-08", '{"360050001001":2,"360610001001":50}'),
                               ("340010001001", "2020-01-07", '{"360050001001":5}'),
                               (None, "2020-01-07", '{"360050001001":99}')]]
    weekly = [visits("a", "2019-01-07", 10, poi_cbg="360050001001"), visits("a", "2020-01-06", 5, poi_cbg="360050001001")]
    panel = spark.createDataFrame([], "date_range_start string, census_block_group string, number_devices_residing int, dt date")
    got = {(r["year_week"], r["borough"]): tuple(r)[3:] for r in reports.borough_recovery_report(
        patterns(spark, weekly), distancing(spark, trips), panel).collect()}
    assert got == {("2019-02", "BX"): (10, 2, None, None, 1.0, 1.0), ("2020-02", "BX"): (5, 5, None, None, 0.5, 2.5),
                   ("2019-02", "MN"): (None, None, 0.25, None, None, None)}


def test_monthly_sector_is_the_smallest_code(spark):
    rows = patterns(spark, [visits("a", "2020-01-01", 3, poi_cbg="010010001001"),
                            visits("b", "2020-01-01", None, poi_cbg="010010001001")]).drop("dt")
    poi = places(spark, [{"safegraph_place_id": "a", "naics_code": c, "dt": d("2020-10-01")} for c in ("722511", "", "446110")])
    sectors = spark.createDataFrame([("44", "Shops ")], "naics_code string, sector string")
    got = sorted(map(tuple, reports.monthly_visits_by_county(rows, poi, sectors).collect()), key=str)
    assert got == [(d("2020-01-01"), "01001", "44", "Shops ", 1, 3), (d("2020-01-01"), "01001", None, None, 1, 0)]
