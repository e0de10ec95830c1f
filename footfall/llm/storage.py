"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import work_dir

MOST_SENT_IDS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The written table cuts the lineage, outlives lost executors, and gives the planner its true
    size. Its files stay until the checkpoint folder is cleaned.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_ids(ids: DataFrame, name: str) -> DataFrame:
    """Store a column of ids to join large rows with. Up to ``MOST_SENT_IDS`` of them go to every
    task, so that the large rows stay where they are."""
    found = stored(ids, name)
    return F.broadcast(found) if found.count() <= MOST_SENT_IDS else found
