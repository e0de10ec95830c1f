"""Lookup files keep codes as text, and labels attach by exact code.

Codes and labels are made up for the tests.
"""

from __future__ import annotations

import tempfile

from footfall.operators.places import attach_labels
from footfall.sources.tables import read_lookup


def test_lookup_codes_stay_text_and_unknown_codes_get_null(spark):
    folder = tempfile.mkdtemp(prefix="footfall-test-")
    with open(f"{folder}/fips_to_state.csv", "w") as fh:
        fh.write("fips,state\n09,Made-up State \n36,Other State\n")
    states = read_lookup(spark, f"{folder}/fips_to_state.csv")
    assert [tuple(r) for r in states.orderBy("fips").collect()] == [("09", "Made-up State "),
                                                                   ("36", "Other State")]
    trips = spark.createDataFrame([("NYC", 5), ("09", 3), ("9", 1)], "origin string, n bigint")
    out = {r["origin"]: (r["fips"], r["state"]) for r in
           attach_labels(trips, states, "origin", "fips", ["state"]).collect()}
    assert out == {"NYC": (None, None), "09": ("09", "Made-up State "), "9": (None, None)}


def test_table_layouts(spark):
    from footfall.sources.tables import Tables

    assert Tables(spark, "s3://bucket/landed/").path("core_poi") == "s3://bucket/landed/core_poi.parquet"
    assert Tables(spark, "s3://bucket/landed", suffix="").path("core_poi") == "s3://bucket/landed/core_poi"
    folder = tempfile.mkdtemp(prefix="footfall-test-")
    assert Tables(spark, folder).path("zones") == f"{folder}/zones"
