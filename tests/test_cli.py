"""The command line publishes one quarter, backfills quarters and runs whole jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from footfall.cli import execute, parse_args
from footfall.functions.dates import quarter_bounds
from footfall.plans import trips
from footfall.sources.tables import Tables


def test_quarter_backfill_and_run(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="footfall-test-")
    execute(spark, parse_args(["quarter", "weekly_state_trips", "--root", root,
                               "--out", f"{out}/wst", "--quarter", "2020Q1"]))
    got = spark.read.parquet(f"{out}/wst")
    want = trips.weekly_state_trips(Tables(spark, root).social_distancing, *quarter_bounds("2020Q1"))
    assert got.select("quarter").distinct().collect()[0][0] == "2020Q1"
    assert sorted(map(tuple, got.drop("quarter").collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
    execute(spark, parse_args(["backfill", "weekly_county_trips", "--root", root,
                               "--out", f"{out}/wct", "--format", "csv"]))
    quarters = {r[0] for r in spark.read.option("header", True).csv(f"{out}/wct")
                .select(F.col("quarter")).distinct().collect()}
    assert quarters == {"2019Q1", "2019Q2", "2019Q3", "2019Q4", "2020Q1", "2020Q2", "2020Q3"}
    execute(spark, parse_args(["run", "weekly_nyc_summary", "--root", root, "--out", f"{out}/s",
                               "--format", "csv"]))
    files = [f for f in os.listdir(f"{out}/s") if f.endswith(".csv.gz")]
    assert len(files) == 1
    dates = [r[0] for r in spark.read.option("header", True).csv(f"{out}/s").collect()]
    assert dates and dates == sorted(dates)


def test_sql_command_publishes_a_user_query(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="footfall-test-")
    with open(f"{out}/recipe.sql", "w") as fh:
        fh.write("SELECT substr(poi_cbg, 1, 2) AS state, count(*) AS n FROM weekly_patterns "
                 "WHERE poi_cbg IS NOT NULL GROUP BY 1")
    execute(spark, parse_args(["sql", f"{out}/recipe.sql", "--root", root, "--out", f"{out}/r",
                               "--partition-by", "state"]))
    # Partition values are codes: read them as text, not as inferred numbers.
    published = spark.read.schema("n bigint, state string").parquet(f"{out}/r")
    got = {r["state"]: r["n"] for r in published.collect()}
    want = {r[0]: r[1] for r in spark.read.parquet(f"{root}/weekly_patterns.parquet")
            .where(F.col("poi_cbg").isNotNull())
            .groupBy(F.substring("poi_cbg", 1, 2)).count().collect()}
    assert got == want


def test_backfill_as_archives(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="footfall-test-")
    execute(spark, parse_args(["backfill", "weekly_county_trips", "--root", root,
                               "--out", f"{out}/zips", "--format", "zip", "--first", "2019Q3",
                               "--last", "2019Q4"]))
    assert sorted(os.listdir(f"{out}/zips")) == ["weekly_county_trips_2019Q3.csv.zip",
                                                 "weekly_county_trips_2019Q4.csv.zip"]


def test_quarter_of_the_daily_industry_family(spark, data_root):
    from footfall.plans import visits

    root = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="footfall-test-")
    execute(spark, parse_args(["quarter", "daily_industry_family", "--root", root,
                               "--out", f"{out}/family", "--quarter", "2019Q4"]))
    assert sorted(os.listdir(f"{out}/family")) == sorted(visits.DAILY_INDUSTRY_PRODUCTS)
    alone = visits.daily_visits_by_industry(Tables(spark, root).weekly_patterns,
                                            Tables(spark, root).core_poi,
                                            *quarter_bounds("2019Q4"), naics_width=3, by_zip=True)
    got = spark.read.schema(", ".join(f"{f.name} {f.dataType.simpleString()}"
                                      for f in alone.schema.fields) + ", quarter string") \
        .parquet(f"{out}/family/daily_zip_poivisits_by_subsector").drop("quarter")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, alone.collect()), key=str)


def test_schedule_publishes_every_period_product(spark, data_root):
    from footfall.cli import PERIOD_PRODUCTS

    root = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="footfall-test-")
    execute(spark, parse_args(["schedule", "--root", root, "--out", f"{out}/pub",
                               "--quarter", "2019Q4"]))
    assert sorted(os.listdir(f"{out}/pub")) == sorted(PERIOD_PRODUCTS)
    quarters = {r[0] for r in spark.read.schema("quarter string")
                .parquet(f"{out}/pub/weekly_state_trips").collect()}
    assert quarters <= {"2019Q4"}
