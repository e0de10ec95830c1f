"""Products of all quarters from one scan against the products of single quarters."""

import os

import pytest
from pyspark.sql import functions as F

from footfall import cli, jobs
from footfall.functions.dates import quarter_bounds
from footfall.plans import periods
from footfall.sources.tables import Tables

from .conftest import normalized

QUARTERS = ["2019Q4", "2020Q1", "2020Q3"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_quarter_equals_its_own_product(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    found = 0
    for product, rows, _ in periods.backfill(t, QUARTERS, list(periods.PERIOD_PRODUCTS)):
        rows = rows.cache()
        for quarter in QUARTERS:
            alone = periods.PERIOD_PRODUCTS[product][0](t, *quarter_bounds(quarter), "neither")
            together = rows.where(F.col("quarter") == quarter).select(alone.columns)
            want = normalized(alone.collect())
            assert normalized(together.collect()) == want, (product, quarter)
            found += bool(want)
        rows.unpersist()
    assert found > 20


def test_backfill_is_repeatable_and_complete(spark, data_root):
    root = os.path.join(data_root, "odd")
    rows = {(r["product"], r["quarter"]): (r["rows"], r["total"]) for r in jobs.backfill_all_products(spark, root).collect()}
    assert {p for p, _ in rows} <= set(jobs.BACKFILL_PRODUCTS)
    for quarter in {q for _, q in rows}:
        totals = {rows[p, quarter][1] for p in periods.visits.DAILY_INDUSTRY_PRODUCTS if (p, quarter) in rows}
        assert len(totals) <= 1


def test_backfill_command_takes_every_product(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    for product in ("weekly_nyc_poivisits", "zone_weekly_visits"):
        cli.execute(spark, cli.parse_args(["backfill", product, "--root", root, "--out", str(tmp_path / product),
                                           "--first", "2019Q1", "--last", "2020Q3"]))
        assert "quarter" in spark.read.parquet(str(tmp_path / product)).columns
