"""Command line for scheduled runs.

    python -m footfall run JOB --root ROOT --out PATH [--format parquet|csv]
    python -m footfall quarter PRODUCT --root ROOT --out PATH (--quarter 2020Q3 | --to-date)
    python -m footfall backfill PRODUCT --root ROOT --out PATH [--first 2019Q1 --last 2020Q3]
    python -m footfall sql FILE.sql --root ROOT --out PATH [--partition-by COLUMN]
    python -m footfall schedule --root ROOT --out FOLDER (--quarter 2020Q3 | --to-date)
    python -m footfall sync --root ROOT --source FEEDS --out FOLDER

``run`` writes a job's whole-history result as one table. ``quarter`` computes a period product
for one quarter (strict bounds unless ``--closed both``) or for the current quarter to date, and
replaces only that quarter of the published table. ``backfill`` recomputes many quarters of a
product in one job and replaces exactly those quarters. ``schedule`` runs ``quarter`` for every
period product, each under ``FOLDER/<product>``. ``sync`` lands every vendor file that ROOT's
``vendor_objects`` lists and its ``landed_objects`` does not, from under FEEDS into the tables under
FOLDER, and registers their partitions; a second run lands nothing.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import functions as F

from footfall import jobs
from footfall.functions.dates import quarter_bounds, quarter_of, quarters_between
from footfall.plans import recipes, visits
from footfall.plans.periods import PERIOD_PRODUCTS, quarterly
from footfall.session import build_session
from footfall.sinks import archives, publish
from footfall.sources import deliveries
from footfall.sources.tables import Tables

# Products published as one file, with their sort order.
SINGLE_FILE_PRODUCTS: dict[str, list[str]] = {
    "poi_info": [],
    "device_counts_by_county": [],
    "device_counts_by_state": [],
    "weekly_nyc_summary": ["date"],
    "weekly_nyc_borough_summary": ["date", "fips_county"],
}


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run", "quarter", "backfill", "sql", "schedule", "sync"):
        p = sub.add_parser(name)
        if name == "sync":
            p.add_argument("--source", required=True, help="folder that the listed keys are relative to")
        elif name != "schedule":
            p.add_argument("name", help="a job or product name; for sql, a file of SQL text")
        p.add_argument("--root", required=True, help="folder of the input tables")
        p.add_argument("--out", required=True, help="published table path")
        if name != "sync":
            formats = ["parquet", "csv"] + ["zip"] * (name in ("quarter", "backfill"))
            p.add_argument("--format", default="parquet", choices=formats,
                           help="zip: one single-member CSV archive per quarter")
        p.add_argument("--master", default=None)
        if name in ("quarter", "schedule"):
            p.add_argument("--quarter", help="like 2020Q3")
            p.add_argument("--to-date", action="store_true", help="the current quarter to today")
            p.add_argument("--today", help="YYYY-MM-DD, default: the system date")
            p.add_argument("--closed", default="neither", choices=["neither", "both"])
        if name == "backfill":
            p.add_argument("--first", default="2019Q1")
            p.add_argument("--last", default="2020Q3")
        if name == "sql":
            p.add_argument("--partition-by", default=None, help="replace only these partitions")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    try:
        execute(spark, args)
    finally:
        spark.stop()


def _product_out(root: str, name: str) -> str:
    """Where ``schedule`` publishes a product (the family publishes under its own names)."""
    return root if name == "daily_industry_family" else f"{root.rstrip('/')}/{name}"


def execute(spark, args: argparse.Namespace) -> None:
    """Run one parsed command in an existing session."""
    t = Tables(spark, args.root)
    if args.command == "run":
        df = getattr(jobs, args.name)(spark, args.root)
        if args.name in SINGLE_FILE_PRODUCTS:
            publish.publish_single(df, args.out, fmt=args.format,
                                   sort_by=SINGLE_FILE_PRODUCTS[args.name])
        else:
            publish.publish(df, args.out, fmt=args.format)
    elif args.command == "sync":
        landed = deliveries.sync_all(spark, t.vendor_objects, t.landed_objects, args.source, args.out)
        for table, files in landed.items():
            print(f"{table}: {files} files landed")
    elif args.command == "sql":
        with open(args.name, encoding="utf-8") as fh:
            text = fh.read()
        df = recipes.run_recipe(spark, text, {n: t.table(n) for n in jobs.RECIPE_TABLES})
        publish.publish(df, args.out, partition_by=args.partition_by, fmt=args.format)
    elif args.command == "schedule":
        # Every period product for one quarter (or the quarter to date), each under
        # <out>/<product>; the four daily industry products share one scan.
        names = ["daily_industry_family"] + [p for p in PERIOD_PRODUCTS
                                             if p not in visits.DAILY_INDUSTRY_PRODUCTS]
        for name in names:
            execute(spark, argparse.Namespace(**{**vars(args), "command": "quarter", "name": name,
                                                 "out": _product_out(args.out, name)}))
    elif args.command == "quarter":
        if args.to_date:
            today = date.fromisoformat(args.today) if args.today else date.today()
            label, start, end = quarter_of(today), quarter_bounds(quarter_of(today))[0], today
        else:
            label = args.quarter
            start, end = quarter_bounds(label)
        if args.name == "daily_industry_family":
            # The four daily county/zip by sector/subsector products from one scan, each
            # published under <out>/<product>.
            family = visits.daily_industry_family(t.weekly_patterns, t.core_poi, start, end,
                                                  closed=args.closed)
            for name, df in family.items():
                publish.publish_quarter(spark, df, f"{args.out.rstrip('/')}/{name}", label,
                                        fmt=args.format, sort_by=PERIOD_PRODUCTS[name][1])
            return
        compute, order = PERIOD_PRODUCTS[args.name]
        result = compute(t, start, end, args.closed)
        if args.format == "zip":
            archives.export_archives(result.withColumn("quarter", F.lit(label)), args.out,
                                     args.name, order).collect()
        else:
            publish.publish_quarter(spark, result, args.out, label, fmt=args.format,
                                    sort_by=order)
    else:
        quarters = quarters_between(args.first, args.last)
        result, order = quarterly(t, args.name, quarters)
        if args.format == "zip":
            archives.export_archives(result, args.out, args.name, order).collect()
        else:
            publish.publish_quarters(spark, result, args.out, quarters, fmt=args.format,
                                     sort_by=order)
