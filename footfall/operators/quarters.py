"""Assign delivery rows to publishing quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import quarter_bounds, quarter_label


def tag_quarters(df: DataFrame, quarters: list[str], closed: str = "neither",
                 dt: str = "dt", name: str = "quarter") -> DataFrame:
    """Rows whose ``dt`` falls in one of the quarters, with that quarter's label.

    ``closed="neither"`` keeps ``first day < dt < last day``, so deliveries dated on a quarter's
    first or last day belong to no quarter; ``"both"`` keeps the whole quarter. The outer range
    is a bare ``dt`` predicate, so every quarter is computed from one pruned scan.
    """
    if not quarters:
        raise ValueError("no quarters given")
    first = min(quarter_bounds(q)[0] for q in quarters)
    last = max(quarter_bounds(q)[1] for q in quarters)
    col = F.col(dt)
    rows = df.where((col >= F.lit(first)) & (col <= F.lit(last)))
    label = quarter_label(col)
    rows = rows.where(label.isin(list(quarters)))
    if closed == "neither":
        q_first = F.trunc(col, "quarter")
        q_last = F.last_day(F.add_months(q_first, 2))
        rows = rows.where((col > q_first) & (col < q_last))
    elif closed != "both":
        raise ValueError(f"closed must be neither or both, not {closed!r}")
    return rows.withColumn(name, label)
