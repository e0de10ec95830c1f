"""Table schemas and readers.

Landed tables are Parquet, one folder or file per table, with the delivery date ``dt`` as a
``date`` column (a partition column once written with ``partitionBy("dt")``). Vendor deliveries
are quoted CSV with a header; they are read with the fixed schemas below, never inferred, so
codes keep their leading zeros.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _strings(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, S) for n in names]


# Column layouts of the vendor CSV files, in file order (``dt`` comes from the landing path).
WEEKLY_PATTERNS = _schema(
    *_strings("safegraph_place_id", "location_name", "street_address", "city", "region",
              "postal_code", "iso_country_code", "safegraph_brand_ids", "brands",
              "date_range_start", "date_range_end"),
    ("raw_visit_counts", I), ("raw_visitor_counts", I),
    *_strings("visits_by_day", "visits_by_each_hour", "poi_cbg", "visitor_home_cbgs",
              "visitor_daytime_cbgs", "visitor_country_of_origin", "distance_from_home",
              "median_dwell", "bucketed_dwell_times", "related_same_day_brand",
              "related_same_week_brand", "device_type"),
)

MONTHLY_PATTERNS = _schema(
    *_strings("safegraph_place_id", "location_name", "street_address", "city", "region",
              "postal_code", "safegraph_brand_ids", "brands", "date_range_start",
              "date_range_end"),
    ("raw_visit_counts", I), ("raw_visitor_counts", I),
    *_strings("visits_by_day", "poi_cbg", "visitor_home_cbgs", "visitor_daytime_cbgs",
              "visitor_work_cbgs", "visitor_country_of_origin", "distance_from_home",
              "median_dwell", "bucketed_dwell_times", "related_same_day_brand",
              "related_same_month_brand", "popularity_by_hour", "popularity_by_day",
              "device_type"),
)

SOCIAL_DISTANCING = _schema(*_strings(
    "origin_census_block_group", "date_range_start", "date_range_end", "device_count",
    "distance_traveled_from_home", "bucketed_distance_traveled",
    "median_dwell_at_bucketed_distance_traveled", "completely_home_device_count",
    "median_home_dwell_time", "bucketed_home_dwell_time", "at_home_by_each_hour",
    "part_time_work_behavior_devices", "full_time_work_behavior_devices", "destination_cbgs",
    "delivery_behavior_devices", "median_non_home_dwell_time", "candidate_device_count",
    "bucketed_away_from_home_time", "median_percentage_time_home",
    "bucketed_percentage_time_home"))

HOME_PANEL_SUMMARY = _schema(
    *_strings("date_range_start", "date_range_end", "state", "census_block_group"),
    ("number_devices_residing", I),
)

CORE_POI = _schema(
    *_strings("placekey", "safegraph_place_id", "parent_safegraph_place_id", "location_name",
              "safegraph_brand_ids", "brands", "top_category", "sub_category", "naics_code"),
    ("latitude", D), ("longitude", D),
    *_strings("street_address", "city", "region", "postal_code", "iso_country_code",
              "phone_number", "open_hours", "category_tags"),
)

GEO_SUPPLEMENT = _schema(
    *_strings("safegraph_place_id", "location_name", "polygon_class", "is_synthetic",
              "includes_parking_lot", "iso_country_code"),
    ("area_square_feet", I),
)

BRAND_INFO = _schema(*_strings("brand_id", "brand_name", "parent_brand_id", "naics_code", "top_category",
                               "sub_category", "stock_symbol", "stock_exchange"))

ZONES = _schema(*_strings("zonename", "zonecolor", "wkt"))

SCHEMAS: dict[str, T.StructType] = {
    "weekly_patterns": WEEKLY_PATTERNS,
    "monthly_patterns": MONTHLY_PATTERNS,
    "social_distancing": SOCIAL_DISTANCING,
    "home_panel_summary": HOME_PANEL_SUMMARY,
    "core_poi": CORE_POI,
    "geo_supplement": GEO_SUPPLEMENT,
    "brand_info": BRAND_INFO,
}

# Tables partitioned by delivery date; monthly patterns are not.
PARTITIONED = ("weekly_patterns", "social_distancing", "home_panel_summary", "core_poi",
               "geo_supplement", "brand_info")


def read_delivery_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read quoted vendor CSV (plain or gzip) with a fixed schema.

    ``escape='"'`` reads doubled quotes inside JSON cells; ``enforceSchema=False`` makes a file
    whose header disagrees with the schema fail instead of silently shifting columns.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", False)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(paths))


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """A code-to-label lookup CSV with every column kept as text (no type inference)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


class Tables:
    """Named tables under one root folder, read lazily as Parquet.

    A table is ``<root>/<name>.parquet`` (a file or a folder of part files) or ``<root>/<name>``.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # ``suffix`` fixes the layout (".parquet" or "" for ``<root>/<name>/``); by default a
        # local root is looked up and a remote one uses ``<name>.parquet``.
        self.suffix = suffix

    def path(self, name: str) -> str:
        if self.suffix is not None:
            return f"{self.root}/{name}{self.suffix}"
        candidate = f"{self.root}/{name}.parquet"
        if "://" in self.root or os.path.exists(candidate):
            return candidate
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
