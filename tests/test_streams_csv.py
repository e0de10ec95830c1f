"""Streams over vendor CSV deliveries: typed landing once per file, and county trips refreshed
per quarter. Files and rows are made up for the tests."""

from __future__ import annotations

import gzip
import os
import tempfile

from footfall.operators.quarters import tag_quarters
from footfall.plans import trips
from footfall.sources.tables import SOCIAL_DISTANCING
from footfall.streaming import ingest, refresh

HEADER = ",".join(SOCIAL_DISTANCING.fieldNames())


def _line(origin: str, day: str, dest: str, n: int) -> str:
    cells = {f: "" for f in SOCIAL_DISTANCING.fieldNames()}
    cells.update(origin_census_block_group=origin, date_range_start=f"{day}T00:00:00-05:00",
                 device_count=str(n), completely_home_device_count="1",
                 destination_cbgs=f'"{{""{dest}"":{n}}}"')
    return ",".join(cells[f] for f in SOCIAL_DISTANCING.fieldNames())


def _deliver(folder: str, dt: str, lines: list[str]) -> None:
    path = os.path.join(folder, f"dt={dt}")
    os.makedirs(path, exist_ok=True)
    with gzip.open(os.path.join(path, f"{dt}-social-distancing-000.csv.gz"), "wt") as fh:
        fh.write(HEADER + "\n" + "\n".join(lines) + "\n")


def test_csv_stream_lands_each_file_once_and_refreshes_quarters(spark):
    src, work = tempfile.mkdtemp(prefix="footfall-test-"), tempfile.mkdtemp(prefix="footfall-test-")
    schema = ingest.with_dt(SOCIAL_DISTANCING)
    _deliver(src, "2019-08-02", [_line("360610001001", "2019-08-01", "340170001001", 4)])

    def stream():
        return ingest.read_stream(spark, src, schema, fmt="csv")

    def history():
        return spark.read.option("header", True).option("escape", '"').schema(schema).csv(src)

    def county(rows, quarters):
        return trips.county_trips(tag_quarters(rows, quarters), extra_keys=("quarter",), sort=False)

    landed, cp = f"{work}/landed", f"{work}/cp"
    out, out_cp = f"{work}/county", f"{work}/county_cp"
    ingest.land_stream(stream(), landed, cp, transform=ingest.typed_distancing)
    refresh.stream_refresh_quarters(stream(), history, county, out, out_cp)
    _deliver(src, "2019-11-05", [_line("360610001001", "2019-11-04", "090010001001", 2)])
    _deliver(src, "2019-08-20", [_line("340170001001", "2019-08-19", "360610001001", 3)])
    ingest.land_stream(stream(), landed, cp, transform=ingest.typed_distancing)
    ingest.land_stream(stream(), landed, cp, transform=ingest.typed_distancing)
    refresh.stream_refresh_quarters(stream(), history, county, out, out_cp)
    rows = spark.read.parquet(landed)
    assert rows.count() == 3
    assert sorted(r[0] for r in rows.select("device_count_n").collect()) == [2, 3, 4]
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(
        "quarter", "fips_county_origin", "fips_county_destination", "all_trips").collect())
    assert got == [("2019Q3", "34017", "36061", 3), ("2019Q3", "36061", "34017", 4),
                   ("2019Q4", "36061", "09001", 2)]
