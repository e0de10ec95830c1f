"""Benchmark decontamination: find short test items inside long documents.

Test items are partitioned by size. Each partition keeps as many of an item's smallest shingle
hashes (its MinHash sketch) as an item of that size can miss and still be contained, plus one, so
a document that contains the item shares at least one of them. The few pairs found that way are
verified by counting the item's shingles in the document. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored

WORDS = 5


def shingle_hashes(hashes: Column, words: int = WORDS) -> Column:
    """Hashes of every ``words`` consecutive elements of an array of word hashes."""
    return F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (words - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(hashes, i + j) for j in range(1, words)]))


def exploded(texts: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """(key, shingle) rows for shingles of these numbers of words. The outer form keeps the planner from
    testing the array's size in a filter below, which would compute every shingle anew for each element."""
    shingles = [shingle_hashes(F.col("hashes"), n) for n in lengths]
    return with_words(texts, key).select(key, (F.concat(*shingles) if len(shingles) > 1 else shingles[0]).alias("shingles")) \
        .select(key, F.explode_outer("shingles").alias("shingle")).where(F.col("shingle").isNotNull())


def with_words(texts: DataFrame, key: str) -> DataFrame:
    """The key and the word hashes of each text; words are runs of letters and digits
    in lower case, so spacing, case and punctuation do not matter."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    return texts.select(key, F.filter(words, lambda w: w != "").alias("words")) \
        .select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))


def find_contained(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds at least ``threshold`` of the item's
    distinct five-word shingles, with the containment and both counts.

    An item of fewer than five words is one shingle of its own length. Texts without words and NULL
    ids match nothing. Repeated rows of one doc_id or item_id count as one text.
    """
    known = benchmark.where(F.col("item_id").isNotNull())
    n_words = F.least(F.size("hashes"), F.lit(WORDS))
    found_lengths = {r[0] for r in with_words(known, "item_id").select(n_words).distinct().collect()} - {0}
    lengths = sorted(found_lengths | {WORDS})
    own = F.coalesce(*[F.when(n_words == n, shingle_hashes(F.col("hashes"), n)) for n in lengths])
    items = stored(with_words(known, "item_id").select("item_id", F.explode(own).alias("shingle")).distinct(), "item-shingles")
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    # Size partitions double: 1, 2-3, 4-7, ... shingles; the bound is that of the largest size.
    upper = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    sketch = (F.floor(upper * F.lit(1 - threshold) + F.lit(1e-9)) + 1).cast("int")
    sketches = items.groupBy("item_id").agg(F.array_sort(F.collect_list("shingle")).alias("all")) \
        .withColumn("n_shingles", F.size("all")) \
        .select("item_id", F.explode(F.slice("all", F.lit(1), sketch)).alias("shingle"))

    found = stored(
        exploded(docs.where(F.col("doc_id").isNotNull()), "doc_id", lengths)
        .join(stored(sketches, "item-sketches"), "shingle").select("doc_id", "item_id").distinct(),
        "contained-candidates")
    suspects = docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    shared = exploded(suspects, "doc_id", lengths).join(items, "shingle").distinct().groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared"))
    return shared.join(found, ["doc_id", "item_id"], "left_semi").join(sizes, "item_id") \
        .select("doc_id", "item_id", (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
                "n_shared", "n_shingles") \
        .where(F.col("n_shared") >= F.col("n_shingles") * F.lit(threshold) - F.lit(1e-9))
