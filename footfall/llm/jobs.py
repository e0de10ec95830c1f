"""Corpus jobs over the tables of one folder: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (alignment, chat, decontaminate, exact_dedup, language_id, language_model, licenses, manifest,
                          near_dedup, packing, repeats, shards, toxicity)
from footfall.session import work_dir

LANGUAGE_FOLDS = 5
MODEL_FOLDS = 7
TOXICITY_FOLDS = 3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside fold 0."""
    docs = table(spark, root, "documents")
    held_out = language_id.held_out(F.col("doc_id"), LANGUAGE_FOLDS)
    model = language_id.fit(docs.where(~held_out), vocabulary("piece_bpe_32k.model"))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents equal another one apart from white space, and which of them stays."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"), hash_all=True)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of similar texts."""
    return near_dedup.near_duplicates(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.find_contained(table(spark, root, "documents"), table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4,096 tokens."""
    return packing.pack(table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License wording found in every document."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Maximal conversations rendered as training texts."""
    return chat.format_conversations(table(spark, root, "conversations"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's tokens in training order as shard files of fixed-size records, in a new
    folder under the checkpoint folder; returns one row for each file."""
    ordered = shards.training_order(table(spark, root, "documents"), vocabulary("word_bpe_49k.json"), packed=True)
    return shards.write_shards(ordered, work_dir(spark, "training-shards"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The language model's score of every document, learned from those outside fold 2."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % MODEL_FOLDS == 2, F.lit(False))
    scored = language_model.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the long strings that occur elsewhere."""
    return repeats.remove_repeats(table(spark, root, "documents"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof in the manifest, checked against a copy whose documents with an even
    checksum of their id have lost their line breaks."""
    docs = table(spark, root, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return manifest.prove(docs, "doc_id", "source", ["doc_id", "source", "lang", "n_chars", "text"], {
        "text": F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))})


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual its links are."""
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    found, links = alignment.align_texts(table(spark, root, "documents"), *files)
    return alignment.score_links(found, links, *files)


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from the labels outside fold 1."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % TOXICITY_FOLDS == 1, F.lit(False))
    model = toxicity.fit(docs.where(~held_out), table(spark, root, "labels"))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
