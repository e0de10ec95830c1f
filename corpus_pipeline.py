"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those that stay, with all
their columns; the last returns the packing. ``run`` writes every stage's result to the shared
checkpoint folder, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontaminate, exact_dedup, language_id, near_dedup, packing
from footfall.llm.jobs import table, vocabulary
from footfall.llm.storage import stored, stored_ids

SHORT_ITEM = 8


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``found``."""
    return docs.join(stored_ids(found.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")


def drop_rows(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose doc_id ``choose(docs)`` returns.

    Each row is judged by itself: if a doc_id is missing or repeated, ``choose`` gets a copy of the
    documents whose doc_id numbers the rows.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    if unclear.isEmpty():
        return without(docs, choose(docs)).select(docs.columns)
    rows = stored(docs.withColumnRenamed("doc_id", "_given_id")
                  .withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")
    return without(rows, choose(rows)).drop("doc_id").withColumnRenamed("_given_id", "doc_id").select(docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: tuple[str, ...] = (),
                       least: float = 0.5) -> DataFrame:
    """Keep documents in one of ``languages`` (all that have labels by default) with a score of at
    least ``least``; those without any letter go. If no text has a label, there are no languages to
    tell apart and only that rule applies."""
    model = language_id.fit(docs, vocabulary("piece_bpe_32k.model"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    wanted = F.col("lang_pred").isin(*languages) if languages else F.col("lang_pred") != language_id.UNDETERMINED
    return language_id.identify(docs, model, docs.columns).where(wanted & (F.col("score") >= least)).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_rows(docs, lambda rows: exact_dedup.exact_duplicates(rows, hash_all=True).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar texts (five-word shingles, 0.8)."""
    return drop_rows(docs, lambda rows: near_dedup.near_duplicates(rows, words=5, percent=80)
                     .where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark. Items of fewer than ``SHORT_ITEM`` words
    occur in many texts by themselves and drop none."""
    items = table(spark, sf_dir, "benchmark").where(F.size(F.split(F.trim("text"), r"\s+")) >= SHORT_ITEM)
    return drop_rows(docs, lambda rows: decontaminate.find_contained(rows, items))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in training sequences."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of one folder; returns the packing."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
