"""Each job against an independent DuckDB statement of the same product, on clean and odd tables.

A statement named ``NAME`` in a ``*_sql`` module restates the job ``footfall.jobs.name``.
"""

from __future__ import annotations

import os

import pytest

from footfall import jobs
from footfall.plans import analytics_sql, places_sql, recipes, reports_sql, visits_sql
from footfall.sinks import sinks_sql
from footfall.sources import deliveries_sql
from footfall.streaming import streaming_sql

from .conftest import assert_same_rows, duck

SQL_MODULES = (visits_sql, places_sql, analytics_sql, reports_sql, deliveries_sql,
               sinks_sql, streaming_sql)

CASES = {
    name.lower(): (getattr(jobs, name.lower()), getattr(module, name))
    for module in SQL_MODULES
    for name in dir(module)
    if name.isupper() and hasattr(jobs, name.lower())
}


# The example recipe is plain SQL that both engines run as written.
CASES["custom_sql_recipe"] = (jobs.custom_sql_recipe, recipes.COUNTY_WEEKLY_VISITS)


def test_every_restated_job_is_found():
    assert len(CASES) >= 30


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    job, sql = CASES[name]
    df = job(spark, root)
    rows = duck(root).sql(sql).fetchall()
    assert_same_rows(df, rows)
