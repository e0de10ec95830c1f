"""Place snapshots: choose a snapshot, build a place dimension and attach it to facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.areas import NYC, StudyArea

PLACE_ID = "safegraph_place_id"


def latest_snapshot(df: DataFrame, snapshot: date | None = None, dt: str = "dt") -> DataFrame:
    """Rows of the table's newest ``dt`` (or of an explicit snapshot date).

    The newest date is a scalar subquery, so the choice stays inside one plan; the subquery reads
    only the ``dt`` column. Passing ``snapshot`` makes reruns repeatable.
    """
    if snapshot is not None:
        return df.where(F.col(dt) == F.lit(snapshot))
    newest = df.select(F.max(dt)).scalar()
    return df.where(F.col(dt) == newest)


def place_dimension(poi: DataFrame, columns: list[str], area: StudyArea = NYC,
                    snapshot: date | None = None) -> DataFrame:
    """Distinct (place id, columns) rows of the newest snapshot in the area's state.

    Distinct over the whole projection, not per id: a place with two differing rows keeps both
    and multiplies the facts it is joined to.
    """
    return (latest_snapshot(poi, snapshot)
            .where(F.col("region") == area.place_region)
            .select(PLACE_ID, *columns)
            .distinct())


def attach_labels(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str,
                  columns: list[str] | None = None) -> DataFrame:
    """Left join from a code to its labels; codes missing from the lookup get NULL labels.

    Lookups are small caller inputs; the planner broadcasts them when their measured size is
    under the broadcast threshold. Labels are kept exactly as supplied (trailing spaces too).
    """
    columns = [c for c in lookup.columns if c != right_on] if columns is None else columns
    lk = lookup.select(F.col(right_on).alias("_code"), *columns)
    joined = df.join(lk, df[left_on] == lk["_code"], "left")
    keep_code = [] if right_on in df.columns else [lk["_code"].alias(right_on)]
    return joined.select(*[df[c] for c in df.columns], *keep_code, *[lk[c] for c in columns])


def attach_places(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join on the place id; unmatched facts get NULL attributes.

    The planner picks the strategy: the dimension is broadcast only when its measured size is
    under the broadcast threshold, otherwise both sides shuffle on the id.
    """
    return facts.join(dimension, PLACE_ID, "left")
