"""Hand-computed cases for landing by header, strict cells, publishing and week comparisons."""

from datetime import date

import pytest

from footfall import cli
from footfall.functions.packed import count_array, count_map
from footfall.plans.analytics import place_week_over_week
from footfall.plans.graph import connected_components
from footfall.plans.quality import bad_count_array, has_null_element
from footfall.sinks.publish import publish
from footfall.sources.deliveries import land_pending, read_by_header


def test_files_land_by_their_own_header(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "one file+1.csv").write_text('brand_id,brand_name\nb1,"Al\n""pha\\, "\n')
    (feed / "two.csv").write_text("brand_name,brand_id\nBeta,b2\n")
    day = date(2020, 1, 6)
    pending = spark.createDataFrame([("one file+1.csv", "brand_info", day), ("two.csv", "brand_info", day)],
                                    "key string, table_name string, dt date")
    assert land_pending(spark, pending, str(feed), str(tmp_path / "landed")) == 2
    rows = spark.read.parquet(str(tmp_path / "landed/brand_info")).select("brand_id", "brand_name", "source_key").collect()
    assert sorted(map(tuple, rows)) == [("b1", 'Al\n"pha\\, ', "one file+1.csv"), ("b2", "Beta", "two.csv")]
    assert land_pending(spark, pending, str(feed), str(tmp_path / "landed")) == 0


def test_cells_of_the_wrong_type_are_kept(spark, tmp_path):
    (tmp_path / "a.csv").write_text("census_block_group,number_devices_residing,state\n1,12.0,ny\n2,many,\n3,,ny\n")
    (tmp_path / "b.csv").write_text("placekey,number_devices_residing,census_block_group\nx,7,4\nx,1.5,5\n")
    got = read_by_header(spark, [str(tmp_path / f) for f in ("a.csv", "b.csv")], "home_panel_summary").collect()
    rows = {r["census_block_group"]: (r["number_devices_residing"], r["state"], r["unread"]) for r in got}
    assert rows == {"1": (12, "ny", None), "2": (None, None, '{"number_devices_residing":"many"}'), "3": (None, "ny", None),
                    "4": (7, None, None), "5": (None, None, '{"number_devices_residing":"1.5"}')}
    (tmp_path / "c.csv").write_text("1,2\n3,4\n")
    with pytest.raises(Exception, match="names no column"):
        read_by_header(spark, [str(tmp_path / "c.csv")], "home_panel_summary").collect()


def test_sync_command_lands_every_feed_once(spark, tmp_path, capsys):
    keys = {"core_places": "2020/08/brand_info.csv", "panel_backfill": "main/2020-01-06-home-panel.csv"}
    texts = ["brand_id,brand_name\nb1,Alpha\n", "census_block_group,number_devices_residing\n360610001001,7\n"]
    for key, text in zip(keys.values(), texts):
        (tmp_path / "feeds" / key).parent.mkdir(parents=True)
        (tmp_path / "feeds" / key).write_text(text)
    listing = spark.createDataFrame(list(keys.items()), "feed string, key string") \
        .selectExpr("*", "1L size", "timestamp_ntz'2020-08-02' last_modified")
    listing.write.parquet(str(tmp_path / "vendor_objects.parquet"))
    listing.drop("feed").limit(0).write.parquet(str(tmp_path / "landed_objects.parquet"))
    command = ["sync", "--root", str(tmp_path), "--source", str(tmp_path / "feeds"), "--out", str(tmp_path / "tables")]
    for files in (1, 0):
        cli.execute(spark, cli.parse_args(command))
        printed = capsys.readouterr().out
        assert f"brand_info: {files} files" in printed and f"home_panel_summary: {files} files" in printed
    row, = spark.read.parquet(str(tmp_path / "tables/home_panel_summary")).collect()
    assert (row["census_block_group"], row["number_devices_residing"], row["dt"]) == ("360610001001", 7, date(2020, 1, 6))
    spark.sql("DROP TABLE home_panel_summary")
    spark.sql("DROP TABLE brand_info")


def test_cells_with_trailing_text_are_unreadable(spark):
    cells = {"[1,2]": ([1, 2], None), "[1,2]x": (None, None), "[1]]": (None, None), "[1,2],[3]": (None, None),
             ' {"a":4} ': (None, {"a": 4}), '{"a":1}x': (None, None), '{"a":1}}': (None, None),
             '{"a":1},{"b":2}': (None, None), "": (None, None), "[3]\n": ([3], None),
             '{"a":5}\t\r\n': (None, {"a": 5}), "[]": ([], None), "{}": (None, {})}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r[0]: (r[1], r[2]) for r in df.select("c", count_array("c"), count_map("c")).collect()}
    assert got == cells


def test_row_checks_are_strict(spark):
    df = spark.createDataFrame([("[1]]",), ("[1,2],[3]",), ("[1.5,null]",), ("[1,2]",)], "c string")
    got = [tuple(r) for r in df.select(bad_count_array("c"), has_null_element("c")).collect()]
    assert got == [(True, False), (True, False), (True, True), (False, False)]


def test_previous_week_starts_seven_days_before(spark):
    days = {"2020-01-06": 10, "2020-01-09": 5, "2020-01-13": 20}
    rows = [("p", f"{d}T00:00:00-05:00", str(n)) for d, n in days.items()]
    df = spark.createDataFrame(rows, "safegraph_place_id string, date_range_start string, raw_visit_counts string") \
        .selectExpr("safegraph_place_id", "date_range_start", "int(raw_visit_counts) raw_visit_counts")
    got = {r["week_start"]: (r["prev_visits"], r["change"]) for r in place_week_over_week(df).collect()}
    assert got == {date(2020, 1, 6): (None, None), date(2020, 1, 9): (None, None), date(2020, 1, 13): (10, 1.0)}


def test_published_files_are_sorted_and_survive_a_failed_run(spark, tmp_path):
    rows = [(q, (k * 37) % 101) for k in range(101) for q in ("2020Q1", "2020Q2")]
    df = spark.createDataFrame(rows, "quarter string, k int").repartition(1)
    publish(df, str(tmp_path / "q"), partition_by="quarter", sort_by=["k"])
    for q in ("2020Q1", "2020Q2"):
        written = [r["k"] for r in spark.read.parquet(str(tmp_path / f"q/quarter={q}")).collect()]
        assert written == sorted(written) and len(written) == 101
    publish(df, str(tmp_path / "whole"), sort_by=["k"])
    with pytest.raises(Exception, match="broken"):
        publish(df.selectExpr("quarter", "int(raise_error('broken')) k"), str(tmp_path / "whole"))
    assert spark.read.parquet(str(tmp_path / "whole")).count() == 202


def test_components_of_a_hub_and_a_chain(spark):
    links = [(0, k) for k in range(1, 300)] + [(k, k + 1) for k in range(1000, 1040)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(300)} | {k: 1000 for k in range(1000, 1041)}
