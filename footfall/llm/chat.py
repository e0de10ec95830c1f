"""Chat formatting of logged conversations, after collapsing cumulative snapshots.

Services often log a conversation anew after every turn. A rolling hash identifies each prefix of
each conversation; a conversation whose full hash is a proper prefix of another one is dropped
before the rest is rendered. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their position in the conversation and the hash of the conversation up to them.

    Rows that repeat all four columns are one turn; ties of ``turn`` follow role, then text. NULL
    roles and texts are empty.
    """
    own = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = own.withColumn("position", F.row_number().over(order)) \
        .withColumn("last", F.lead(F.lit(1)).over(order).isNull())
    return placed.select(
        "*", F.bit_xor(F.xxhash64("position", "role", "text")).over(so_far).alias("hash_a"),
        F.bit_xor(F.xxhash64("text", "role", "position")).over(so_far).alias("hash_b"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Every maximal conversation rendered as one training text.

    Returns conv_id, n_turns, n_copies (conversations with exactly these turns) and text, with each
    turn as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Of equal conversations
    the smallest conv_id stays; rows without conv_id form one conversation.
    """
    prefix = ["position", "hash_a", "hash_b"]
    chained = stored(ordered_turns(turns).select("conv_id", "last", *prefix), "turn-prefixes")
    whole = chained.where("last").groupBy(*prefix).agg(
        F.count("*").alias("n_copies"), F.min("conv_id").alias("conv_id"))
    shorter = chained.where(~F.col("last")).select(*prefix).distinct()
    kept = stored(whole.join(shorter, prefix, "left_anti")
                  .select(F.col("conv_id").alias("kept_id"), "n_copies"), "maximal-conversations")
    turn = F.concat(F.lit("<|im_start|>"), F.col("role"), F.lit("\n"), F.col("text"), F.lit("<|im_end|>\n"))
    own = ordered_turns(turns).select("conv_id", "position", turn.alias("rendered"))
    return own.join(kept, own["conv_id"].eqNullSafe(kept["kept_id"])) \
        .groupBy("conv_id", "n_copies").agg(
            F.count("*").alias("n_turns"),
            F.array_sort(F.collect_list(F.struct("position", "rendered"))).alias("turns")) \
        .select("conv_id", "n_turns", "n_copies", F.array_join("turns.rendered", "").alias("text"))
