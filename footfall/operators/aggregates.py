"""Grouped sums shared by the products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import is_weekend


def filter_period(df: DataFrame, start: date, end: date, closed: str = "neither",
                  dt: str = "dt") -> DataFrame:
    """Rows whose delivery date lies in a period; a bare ``dt`` predicate prunes partitions.

    ``closed="neither"`` keeps ``start < dt < end``; ``"both"`` keeps ``start <= dt <= end``.
    """
    col = F.col(dt)
    if closed == "neither":
        return df.where((col > F.lit(start)) & (col < F.lit(end)))
    if closed == "both":
        return df.where((col >= F.lit(start)) & (col <= F.lit(end)))
    if closed == "left":
        return df.where((col >= F.lit(start)) & (col < F.lit(end)))
    if closed == "right":
        return df.where((col > F.lit(start)) & (col <= F.lit(end)))
    raise ValueError(f"closed must be neither, both, left or right, not {closed!r}")


def split_sums(day: Column | str, value: Column | str,
               names: tuple[str, str, str]) -> list[Column]:
    """Weekday, weekend and total sums of a value; a side without values is NULL."""
    day = F.col(day) if isinstance(day, str) else day
    value = F.col(value) if isinstance(value, str) else value
    weekend = is_weekend(day)
    return [F.sum(F.when(~weekend, value)).alias(names[0]),
            F.sum(F.when(weekend, value)).alias(names[1]),
            F.sum(value).alias(names[2])]


def resum(df: DataFrame, keys: list[str], measures: list[str], fill_zero: bool = True,
          drop_null_keys: bool = True) -> DataFrame:
    """Re-sum partial results (quarters into one table, days into weeks).

    With ``fill_zero`` a measure that is NULL everywhere in a group becomes 0; with
    ``drop_null_keys`` groups with a NULL key are dropped, as a dataframe ``groupby`` does.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    aggs = [(F.coalesce(F.sum(m), F.lit(0)) if fill_zero else F.sum(m)).cast("bigint").alias(m)
            for m in measures]
    return df.groupBy(*keys).agg(*aggs)


def ordered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Global ascending sort with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def distinct_count(df: DataFrame, keys: list[str | Column], value: str | Column, name: str,
                   rsd: float | None = None) -> DataFrame:
    """Number of distinct ``value`` per group of ``keys``.

    Exact by default: (keys, value) pairs are de-duplicated first (a partial aggregation spread
    over tasks by the value's hash, so a hot group is not collected in one task) and then
    counted. With ``rsd`` a HyperLogLog++ sketch per group estimates the count instead, which
    shuffles one sketch per group and task but can miss by a few keys on small groups.
    """
    value = F.col(value) if isinstance(value, str) else value
    if rsd is not None:
        return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))
    pairs = df.select(*keys, value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    group_cols = [c for c in pairs.columns if c != "_v"]
    return pairs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name))
