"""A Merkle manifest of a table: one root that commits to every row, and a proof for each row.

Rows are the leaves of one tree per group, ordered by their key; the groups' roots are the leaves
of one tree above them. Every node hashes up to ``ARITY`` nodes below it. Trees are built and
proofs made in blocks of ``ARITY ** BLOCK_LEVELS`` neighbouring leaves. A block's leaves share most
of their proofs' nodes: those inside the block are derived from the leaves themselves, and the
others are one small set of node coordinates, which is fetched once and serves all of its proofs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored

ARITY = 3
BLOCK_LEVELS = 7
BLOCK = ARITY ** BLOCK_LEVELS
#: The tree over the groups' roots. Groups' own names start with "=" or are empty.
SUMMIT = "/"


def leaf_hash(values: list[Column]) -> Column:
    """SHA-256 of the values in order, each as its UTF-8 byte count, a colon and itself; NULL is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def joined_hash(hashes: list[str]) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while ARITY ** levels < leaves:
        levels += 1
    return levels


def route(place: int, level: int, leaves: int) -> Iterator[tuple[int, int, int, int]]:
    """(level, place, first, end) from a node up to its root: ``first`` to ``end`` are hashed together."""
    while level < height(leaves):
        first = place - place % ARITY
        yield level, place, first, min(first + ARITY, -(-leaves // ARITY ** level))
        place, level = place // ARITY, level + 1


def subtree(hashes: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level above a block's neighbouring nodes, which come first."""
    out = [hashes]
    for _ in range(levels):
        below = out[-1]
        out.append([joined_hash(below[i:i + ARITY]) for i in range(0, len(below), ARITY)])
    return out


def numbered(rows: DataFrame, by: str, order: list[str], name: str) -> DataFrame:
    """Add ``place`` (from 0 in the given order) and ``leaves`` (rows) within each group.

    Rows are sorted over all tasks, so that a large group spreads over many of them; only the
    number of rows that each task holds of each group is summed up.
    """
    at = stored(rows.repartitionByRange(by, *order).sortWithinPartitions(by, *order)
                .withColumn("at", F.monotonically_increasing_id())
                .withColumn("task", F.shiftright("at", 33)), name)
    runs = at.groupBy(by, "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy(by)
    earlier = group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(by, "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(group).alias("leaves"))
    return at.join(runs, [by, "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def grower(level: int) -> Callable[[pa.Table], pa.Table]:
    """From a block of neighbouring nodes of one level to the nodes above them."""
    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, total, place = (block[c][0].as_py() for c in ("tree", "leaves", "place"))
        top = height(total)
        grown = subtree(block["hash"].to_pylist(), min(BLOCK_LEVELS, top - level))
        found = [(tree, level + up, place // ARITY ** up + i, total, node)
                 for up, nodes in enumerate(grown) if up or not top for i, node in enumerate(nodes)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), (
            pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()))],
            names=["tree", "level", "place", "leaves", "hash"])
    return grow


def tree_nodes(leaves: DataFrame, name: str) -> DataFrame:
    """All nodes above the leaves (tree, place, leaves, hash), and the leaf of a tree that has one only."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    layer, layers = leaves.select("tree", "place", "leaves", "hash", F.lit(0).alias("level")), []
    for level in range(0, max(height(most), 1), BLOCK_LEVELS):
        grown = stored(layer.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
                       .applyInArrow(grower(level), "tree string, level int, place long, leaves long, hash string"),
                       f"{name}-{level}")
        layers.append(grown)
        layer = grown.where((F.col("level") == level + BLOCK_LEVELS) & (F.col("leaves") > ARITY ** (level + BLOCK_LEVELS)))
    return reduce(DataFrame.unionByName, layers)


def expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
    """Proofs of a block's rows from its own leaves and the fetched nodes."""
    block = block.sort_by("place")
    first, total = block["place"][0].as_py(), block["leaves"][0].as_py()
    rank, trees = fetched["rank"][0].as_py(), fetched["trees"][0].as_py()
    nodes = {(r["summit"], r["level"], r["place"]): r["hash"] for r in fetched.to_pylist()}
    own = subtree(block["hash"].to_pylist(), min(BLOCK_LEVELS, height(total)))
    # Above the block all rows have the same neighbours.
    above = []
    for summit, steps in ((False, route(first // BLOCK, BLOCK_LEVELS, total)), (True, route(rank, 0, trees))):
        for level, place, begin, end in steps:
            above.append(tuple("".join(nodes[summit, level, i] for i in part)
                               for part in (range(begin, place), range(place + 1, end))))
    shared = "".join(before + after for before, after in above)
    root = nodes[True, height(trees), 0]
    proofs, folded = [], []
    for i, node in enumerate(block["received"].to_pylist()):
        siblings = []
        for level in own[:-1]:
            begin = i - i % ARITY
            before, after = "".join(level[begin:i]), "".join(level[i + 1:begin + ARITY])
            siblings += before, after
            node = joined_hash([before, node, after])
            i //= ARITY
        for before, after in above:
            node = joined_hash([before, node, after])
        proofs.append(joined_hash([*siblings, shared]))
        folded.append(node)
    n = len(proofs)
    return pa.table([block["key"], block["hash"], pa.array([nodes[False, height(total), 0]] * n),
                     pa.array([root] * n), pa.array(proofs), pa.array(folded), pa.array([f == root for f in folded])],
                    names=["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def prove(rows: DataFrame, key: str, group: str, fields: list[str], received: dict[str, Column] | None = None) -> DataFrame:
    """The manifest's root, and for each row its proof and whether the row as received fits it.

    ``fields`` are hashed in order; ``received`` gives the values of those that may have changed
    since. Groups are ordered by name, a NULL name first; rows by ``key``, NULL first, then by
    their hash. Rows that repeat are leaves of their own. An empty table gives no rows.

    Returns one row per input row: ``key``, leaf, subroot (of its group's tree), root,
    proof_sha256 (of the siblings on the way from leaf to root), folded_root (recomputed from the
    row as received and the proof) and verified.
    """
    changed = received or {}
    leaves = stored(rows.select(
        F.col(key).alias("key"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        leaf_hash([F.col(f) for f in fields]).alias("hash"),
        leaf_hash([changed.get(f, F.col(f)) for f in fields]).alias("received")), "leaves")
    leaves = numbered(leaves, "tree", ["key", "hash"], "sorted-leaves")
    nodes = tree_nodes(leaves, "tree-nodes")

    tops = nodes.groupBy("tree").agg(F.max_by("hash", "level").alias("hash")).withColumn("all", F.lit(SUMMIT))
    tops = stored(numbered(tops, "all", ["tree"], "subroots"), "numbered-subroots")
    summit = tops.select(F.col("all").alias("tree"), "place", "leaves", "hash")
    upper = tree_nodes(summit, "summit-nodes").where("level > 0") \
        .unionByName(summit.withColumn("level", F.lit(0)))

    # The nodes that a block's proofs need from elsewhere.
    blocks = leaves.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.first("leaves").alias("leaves")) \
        .join(tops.select("tree", F.col("place").alias("rank"), F.col("leaves").alias("trees")), "tree")

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                for name, place, level, size in ((r["tree"], r["block"], BLOCK_LEVELS, r["leaves"]),
                                                 (SUMMIT, r["rank"], 0, r["trees"])):
                    wanted = [(up, i) for up, at, begin, end in route(place, level, size)
                              for i in range(begin, end) if i != at]
                    found += [(r["tree"], r["block"], r["rank"], r["trees"], name, up, i)
                              for up, i in [*wanted, (height(size), 0)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.int64(), pa.int64(),
                                                              pa.string(), pa.int32(), pa.int64()))],
                names=["of_tree", "block", "rank", "trees", "tree", "level", "place"])

    fetched = blocks.mapInArrow(missing, "of_tree string, block long, rank long, trees long, tree string, level int, "
                                         "place long") \
        .join(nodes.select("tree", "level", "place", "hash").unionByName(upper.select("tree", "level", "place", "hash")),
              ["tree", "level", "place"]) \
        .select("of_tree", "block", "rank", "trees", (F.col("tree") == SUMMIT).alias("summit"), "level", "place", "hash")

    out = f"key {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, " \
          "proof_sha256 string, folded_root string, verified boolean"
    return leaves.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")) \
        .cogroup(fetched.groupBy("of_tree", "block")) \
        .applyInArrow(expand, out).withColumnRenamed("key", key)
