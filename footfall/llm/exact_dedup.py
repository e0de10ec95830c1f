"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored

WHITE_SPACE = " \t\n\v\f\r"


def squeezed(text: Column) -> Column:
    """The text without its white space; NULL counts as empty."""
    return reduce(lambda out, ch: F.replace(out, F.lit(ch), F.lit("")), WHITE_SPACE,
                  F.coalesce(text, F.lit("")))


def exact_duplicates(docs: DataFrame, prefix_chars: int = 256, hash_all: bool = False) -> DataFrame:
    """Groups of documents whose texts are equal apart from white space.

    Lengths that occur once are settled first, then (length, prefix hash) pairs that occur once;
    only the texts of the remaining documents are hashed in full (``hash_all`` hashes the others
    too, where they are read, so that every digest is known and no text moves). Of equal texts the
    one with the most code points stays, then the smallest ``doc_id``.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256 (NULL where no
    full hash was needed). A NULL text equals an empty one. A NULL doc_id stays only if its group
    has no other; rows that repeat both doc_id and text are one document and share its decision.
    """
    text = squeezed(F.col("text"))
    measured = docs.select("doc_id", "text").select(
        "doc_id", "text", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"))
    digest = F.sha2(text, 256)
    if hash_all:
        # Every text is hashed where it is read, and only the digests move.
        measured = measured.select("doc_id", "n_chars", "n_bytes", "prefix", digest.alias("text_sha256"))
        measured = sizes = stored(measured, "text-digests")
        digest = F.col("text_sha256")
    else:
        sizes = stored(measured.select("n_bytes", "prefix"), "text-sizes")
    lengths = sizes.groupBy("n_bytes").count().where("count > 1").select("n_bytes")
    suspects = sizes.join(lengths, "n_bytes", "left_semi").groupBy("n_bytes", "prefix").count() \
        .where("count > 1").select("n_bytes", "prefix", F.lit(True).alias("suspect"))
    hashed = stored(
        measured.join(suspects, ["n_bytes", "prefix"], "left").select(
            "doc_id", "n_chars",
            (digest if hash_all else F.when(F.col("suspect"), digest)).alias("text_sha256"),
            F.when(F.col("suspect"), digest).otherwise(F.concat_ws(":", "n_bytes", "prefix"))
            .alias("same")),
        "text-hashes")
    best = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("anonymous"),
                    F.col("doc_id").alias("id"))
    groups = hashed.groupBy("same").agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
    return hashed.join(groups, "same").select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.id")) & (-F.col("n_chars") == F.col("best.n")))
        .alias("kept"), "text_sha256")
