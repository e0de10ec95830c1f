"""Builders of small made-up input tables for the tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.sources.tables import CORE_POI, SOCIAL_DISTANCING, WEEKLY_PATTERNS


def _rows(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("dt", T.DateType())])
    data = [tuple(r.get(f.name) for f in full.fields) for r in rows]
    return spark.createDataFrame(data, full)


def patterns(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Weekly pattern rows; unspecified columns are NULL."""
    return _rows(spark, WEEKLY_PATTERNS, rows)


def places(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _rows(spark, CORE_POI, rows)


def distancing(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _rows(spark, SOCIAL_DISTANCING, rows)


def week(start: str, offset: str = "-05:00") -> str:
    return f"{start}T00:00:00{offset}"


def d(text: str) -> date:
    return date.fromisoformat(text)


def collect_sorted(df: DataFrame, *cols: str) -> list[tuple]:
    return [tuple(r) for r in df.orderBy(*[F.asc_nulls_last(c) for c in cols]).collect()]
