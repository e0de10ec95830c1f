"""Graph analytics on the trip network: county PageRank and block-group communities.

Both algorithms iterate DataFrame steps (joins and grouped minimums or sums), so every round is
distributed and no node's neighbour list is ever gathered in one place. Lineage is cut with
``checkpoint()`` into the session's shared checkpoint folder (every round for the components,
every few rounds for PageRank), so a lost executor recomputes at most those rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.areas import county_of
from footfall.plans.trips import ORIGIN, trip_edges
from footfall.session import checkpoint_root

DAMPING = 0.85


def county_trip_weights(distancing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, weighted edges) of the county trip graph; same-county trips are dropped."""
    pairs = trip_edges(distancing.where(F.col(ORIGIN).isNotNull())).select(
        county_of(ORIGIN).alias("src"), county_of("destination_cbg").alias("dst"), "trips") \
        .groupBy("src", "dst").agg(F.sum("trips").alias("w"))
    # The trip maps are parsed once; both results come from the sums.
    checkpoint_root(distancing.sparkSession)
    pairs = pairs.checkpoint()
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("county")).distinct()
    return nodes, pairs.where((F.col("src") != F.col("dst")) & (F.col("w") > 0))


def _checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder, computing it once (it is held while written)."""
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint()
    finally:
        held.unpersist()


def pagerank(nodes: DataFrame, weights: DataFrame, damping: float = DAMPING,
             tol: float = 1e-9, rounds_per_checkpoint: int = 10) -> DataFrame:
    """PageRank with weighted out-edges; dangling nodes spread their rank over all nodes.

    With a uniform teleport and dangling rank spread uniformly, the ranks are proportional to the
    fixed point of ``x = (1 - d) / N + d * M x`` where dangling nodes pass nothing on; so the
    rounds need no global sum, and the result is normalised once at the end. Each round is one
    join of the normalised edges with the current values and one grouped sum. Every
    ``rounds_per_checkpoint`` rounds the values (one row per node) are checkpointed, which cuts
    the lineage, and the L1 change since the last checkpoint is tested against ``tol``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("county", F.lit(0.0).alias("rank")).limit(0)
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out"))
    norm = weights.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")) \
        .checkpoint()
    base = (1.0 - damping) / n
    values = nodes.select("county", F.lit(1.0 / n).alias("x")).checkpoint()
    last = values
    for i in count(1):
        current = values.select(F.col("county").alias("src"), "x")
        contrib = norm.join(current, "src") \
            .groupBy(F.col("dst").alias("county")).agg(F.sum(F.col("x") * F.col("p")).alias("c"))
        # The node list comes from its own checkpoint, so each round references the previous
        # values once and the unrolled plan grows linearly.
        values = nodes.join(contrib, "county", "left").select(
            "county", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("x"))
        if i % rounds_per_checkpoint == 0:
            values = _checkpointed(values)
            delta = values.join(last.withColumnRenamed("x", "prev"), "county") \
                .select(F.sum(F.abs(F.col("x") - F.col("prev")))).first()[0]
            last = values
            if delta is None or delta < tol:
                break
    total = values.select(F.sum("x")).scalar()
    return values.select("county", (F.col("x") / total).alias("rank"))


def county_trip_pagerank(distancing: DataFrame, damping: float = DAMPING,
                         tol: float = 1e-9) -> DataFrame:
    """PageRank of counties on the trip graph (where travel flows in)."""
    nodes, weights = county_trip_weights(distancing)
    return pagerank(nodes, weights, damping, tol)


def flow_links(distancing: DataFrame, threshold: int = 20) -> DataFrame:
    """Undirected block-group links whose trips in both directions sum to ``threshold`` or more."""
    edges = trip_edges(distancing.where(F.col(ORIGIN).isNotNull())) \
        .where(F.col(ORIGIN) != F.col("destination_cbg"))
    pairs = edges.select(F.least(ORIGIN, "destination_cbg").alias("a"),
                         F.greatest(ORIGIN, "destination_cbg").alias("b"), "trips")
    return pairs.groupBy("a", "b").agg(F.sum("trips").alias("total")) \
        .where(F.col("total") >= threshold).select("a", "b")


# A hub's links are joined in this many parts.
HUB_PARTS = 8


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("u"), F.col("v")).union(edges.select(F.col("v").alias("u"),
                                                                  F.col("u").alias("v")))
    part = F.pmod(F.xxhash64("v"), F.lit(HUB_PARTS)).cast("int")
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HUB_PARTS - 1))))
    return both.where(F.col("v") > F.col("u")).withColumn("part", part).join(mins, ["u", "part"]) \
        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(mins, "u")
    moved = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"),
                                                          F.col("m").alias("v"))
    to_min = mins.select("u", F.col("m").alias("v"))
    return moved.union(to_min).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of distinct edges and an order-free hash of them."""
    return tuple(edges.select(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node: the smallest node reachable from it over the links
    (a, b), which may repeat or point either way.

    Alternates the large-star and small-star steps until nothing changes, which takes O(log^2 n)
    rounds; each step is a grouped minimum and a join, and a hub's links are joined in parts.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct().checkpoint()
    seen = _fingerprint(edges)
    while seen[0]:
        edges = _small_star(_large_star(edges)).where(F.col("u") != F.col("v")).checkpoint()
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    # Every node now points at its component's smallest node.
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()


def cbg_flow_components(distancing: DataFrame, threshold: int = 20) -> DataFrame:
    """Block groups grouped into communities linked by substantial travel either way."""
    return connected_components(flow_links(distancing, threshold)) \
        .withColumnRenamed("node", "cbg")
