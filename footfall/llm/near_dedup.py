"""Near-duplicate detection with parity sketches of shingle sets.

Hashes of a set's shingles are XOR-ed into blocks, so sets that agree on a block's shingles agree
on its 64 parity bits. Similar sets differ in few shingles; with more blocks than differences at
least one block agrees (the pigeonhole principle), and joining on blocks finds every similar pair.
The number of blocks follows from the largest size in a band of set sizes. The Hamming distance
between two whole sketches never exceeds the number of differing shingles, which discards most
other pairs before the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored, stored_ids
from footfall.llm.words import mix, shingle_sets, text_blocks
from footfall.plans.graph import connected_components

BAND_GROWTH = 1.4
SKETCH_WORDS = 8
SUMMARY = "n_shingles int, set_a long, set_b long, needed int, lowest array<long>"
SKETCH = "node long, n int, keys array<long>, " + ", ".join(f"s{i} long" for i in range(SKETCH_WORDS))


def _long(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, dtype=np.uint64).view(np.int64)


def _lists(values: np.ndarray, counts: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32),
                                    pa.array(_long(values)))


def least_common(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many hashes a set has in common with any similar one, at least."""
    return (sizes * percent + 99) // 100


def lowest_hashes(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(How many of its lowest hashes a set lists, how many of them any similar set lists too).

    Two sets with c common hashes both have the k-th lowest of these among their lowest
    ``size - c + k``, because c - k common ones are higher. A similar set may be smaller and list
    fewer, so what is asked for follows from the smallest one.
    """
    common = least_common(sizes, percent)
    return np.minimum(sizes, sizes - common + 4 + sizes // 10), np.minimum(common, 4 + common // 10)


def summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each row: its set's size, a 128-bit identity, and its lowest shingle hashes with the number
    of them that a similar set shares."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                values, start = shingle_sets(data, offsets, words)
                totals = [np.concatenate([[np.uint64(0)], np.cumsum(v, dtype=np.uint64)])
                          for v in (values, mix(values ^ np.uint64(0x5DEECE66D)))]
                sizes = np.diff(start)
                listed, needed = lowest_hashes(sizes, percent)
                low = [values[a:a + n] for a, n in zip(start[:-1], listed)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array(sizes.astype(np.int32)),
                     *(pa.array(_long(t[start[1:]] - t[start[:-1]])) for t in totals),
                     pa.array(needed.astype(np.int32)), _lists(np.concatenate([values[:0], *low]), list(listed))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "needed", "lowest"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(summarise, f"doc_id {kind}, {SUMMARY}")


def most_differences(total: int, percent: int) -> int:
    """How many shingles are in only one of two similar sets with ``total`` shingles together, at most."""
    return total * (100 - percent) // (100 + percent)


@cache
def bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """(lower bounds of the size bands, number of blocks of each) for sets up to ``largest``."""
    lower, blocks = [1], []
    while lower[-1] <= largest * 100 // percent:
        upper = max(lower[-1] + 1, int(np.ceil(lower[-1] * BAND_GROWTH)))
        differences = most_differences(2 * (upper - 1), percent)
        n = differences + 1
        # Some blocks stay empty; with so many, nearly every set fills more than may differ.
        while 0 < differences and n < 2 * upper:
            empty = n * (1 - 1 / n) ** (upper - 1)
            if n - empty - 3 * empty ** 0.5 > differences:
                break
            n += 1 + n // 64
        blocks.append(n)
        lower.append(upper)
    return np.array(lower), np.array(blocks)


def _block_keys(values: np.ndarray, band: int, n: int) -> np.ndarray:
    """One key for each non-empty block: its parity bits, told apart by band and place."""
    block = ((values >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    order = np.argsort(block, kind="stable")
    block, first = np.unique(block[order], return_index=True)
    parity = np.bitwise_xor.reduceat(mix(values[order]), first)
    return mix(parity + block * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band))


def join_keys(values: np.ndarray, percent: int, lower: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Keys of one set, given by its sorted hashes; any two similar sets have one in common.

    A pair meets in the band of its larger set. Each differing shingle spoils one block, so a set that
    fills more blocks than shingles may differ keeps one that its partner has too. Sets that fill
    fewer add the hashes that :func:`lowest_hashes` would list to share one; if both sets of a pair
    are such, they meet there.
    """
    n = len(values)
    if n == 0:
        return values
    largest = n * 100 // percent
    band, reach = np.searchsorted(lower, [n, largest], side="right") - 1
    keys, sure = [], True
    for b in range(band, reach + 1):
        keys.append(_block_keys(values, b, int(blocks[b])))
        partner = min(largest, int(lower[b + 1]) - 1)
        sure &= len(keys[-1]) > most_differences(n + partner, percent)
    if not sure:
        keys.append(mix(values[:n - int(least_common(n, percent)) + 1] ^ np.uint64(0x2545F4914F6CDD1D)))
    return np.unique(np.concatenate(keys))


def sketches(corpus: DataFrame, words: int, percent: int) -> DataFrame:
    """The join keys of every text and its whole parity sketch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                values, start = shingle_sets(data, offsets, words)
                sizes = np.diff(start)
                lower, blocks = bands(percent, 1 << int(sizes.max()).bit_length())
                keys = []
                parity = np.zeros((len(sizes), SKETCH_WORDS), dtype=np.uint64)
                for i in range(len(sizes)):
                    own = values[start[i]:start[i + 1]]
                    keys.append(join_keys(own, percent, lower, blocks))
                    bit = (own & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64)
                    odd = (np.bincount(bit, minlength=64 * SKETCH_WORDS) & 1).astype(np.uint8)
                    parity[i] = np.packbits(odd).view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].slice(first, end - first), pa.array(sizes.astype(np.int32)),
                     _lists(np.concatenate(keys), [len(k) for k in keys]),
                     *(pa.array(_long(parity[:, j])) for j in range(SKETCH_WORDS))],
                    names=["node", "n", "keys", *(f"s{j}" for j in range(SKETCH_WORDS))])
    return corpus.select("node", "text").mapInArrow(sketch, SKETCH)


def similar(pairs: DataFrame, corpus: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' shingle sets reach the similarity, compared exactly."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                sets = []
                for name in ("text_a", "text_b"):
                    found: list[np.ndarray] = []
                    for _, _, data, offsets in text_blocks(batch[name]):
                        values, start = shingle_sets(data, offsets, words)
                        found += [values[x:y] for x, y in zip(start[:-1], start[1:])]
                    sets.append(found)
                keep = []
                for x, y in zip(*sets):
                    common = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]) \
                    .filter(pa.array(keep, pa.bool_()))
    return pairs.select("a", "b") \
        .join(corpus.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(corpus.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b") \
        .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Groups of documents linked by similar texts.

    Two documents link when their sets of distinct ``words``-word shingles have
    ``100 * intersection >= percent * union``. Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id reachable by links, itself included). A NULL or empty text
    has an empty set and no link; a NULL doc_id has no link and a NULL component. Rows that share a
    doc_id are one document. doc_id must be an integer. Every link is found.
    """
    sets = stored(summaries(docs, words, percent), "shingle-sets")
    linked = sets.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    # Equal sets are one node, named by its smallest document.
    nodes = stored(linked.groupBy("set_a", "set_b").agg(F.min("doc_id").cast("long").alias("node")), "set-nodes")

    # Only a set that shares enough of its lowest hashes with others can have a near duplicate.
    copies = linked.select("doc_id").distinct().join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_anti")
    low = linked.join(stored_ids(copies, "set-copies"), "doc_id", "left_anti") \
        .select(F.col("doc_id").cast("long").alias("node"), "needed", F.explode("lowest").alias("low"))
    shared = low.groupBy("low").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x < y")
    suspects = low.join(shared, "low", "left_semi").groupBy("node", "needed").count() \
        .where("count >= needed").select("node").distinct()
    corpus = stored(docs.select(F.col("doc_id").cast("long").alias("node"), "text")
                    .join(stored_ids(suspects, "set-suspects"), "node"), "near-corpus")

    sketched = stored(sketches(corpus, words, percent), "parity-sketches")
    keys = sketched.select("node", F.explode("keys").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")) \
        .where("leader < last").select("key", "leader")
    shared_keys = stored(keys.join(leaders, "key"), "shared-keys")
    # First each node is compared with the leader it shares most keys with, which settles groups
    # of many near copies with one comparison for each member.
    stars = shared_keys.where("node != leader").groupBy("node", "leader").agg(F.count("*").alias("n")) \
        .groupBy("node").agg(F.min(F.struct((-F.col("n")).alias("n"), "leader")).alias("best")) \
        .select(F.col("best.leader").alias("a"), F.col("node").alias("b"))
    links = stored(similar(stars, corpus, words, percent), "star-links")
    found = stored(connected_components(links), "star-components")

    # Then every other pair that shares a key and is not yet in one component.
    placed = sketched.join(found, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    open_keys = stored(shared_keys.select("key", "node").join(placed.select("node", "component"), "node"), "open-keys")
    mixed = open_keys.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")) \
        .where("x < y").select("key")
    rest = open_keys.join(mixed, "key", "left_semi").select("key", "node").distinct() \
        .join(placed.drop("keys"), "node")
    a, b = rest.alias("a"), rest.alias("b")
    distance = reduce(lambda x, y: x + y,
                      [F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(SKETCH_WORDS)])
    total = F.col("a.n") + F.col("b.n")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.component") != F.col("b.component"))
                   & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
                   & ((100 + percent) * distance <= (100 - percent) * total)) \
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    more = stored(similar(stored(pairs, "near-pairs"), corpus, words, percent), "more-links")
    components = stored(connected_components(links.union(more)), "near-components")
    return sets.join(nodes, ["set_a", "set_b"], "left").join(components, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"))
