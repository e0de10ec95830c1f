"""Polygons from WKT text and the point-in-polygon test, as Spark column expressions.

A zone's ``POLYGON ((x y, ...), (x y, ...))`` text becomes one array of edges over all of its
rings. A point is inside when it lies on no edge and a ray towards +x crosses an odd number of
edges (the even-odd rule, so hole rings exclude). Crossings are decided with the sign of a cross
product rather than a division, so horizontal edges need no special case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_PATTERN = r"^\s*POLYGON\s*\((.*)\)\s*$"
RING_PATTERN = r"\(([^()]*)\)"


def is_polygon(wkt: Column) -> Column:
    """True for ``POLYGON`` text; NULL, ``MULTIPOLYGON`` and other kinds are not polygons."""
    return F.coalesce(wkt.rlike(POLYGON_PATTERN), F.lit(False))


def polygon_rings(wkt: Column) -> Column:
    """``array<array<struct<x,y>>>``: the vertices of each ring of a WKT polygon."""
    body = F.regexp_extract(wkt, POLYGON_PATTERN, 1)
    rings = F.regexp_extract_all(body, F.lit(RING_PATTERN), 1)

    def vertex(text: Column) -> Column:
        xy = F.split(F.trim(text), r"\s+")
        return F.struct(F.get(xy, 0).cast("double").alias("x"),
                        F.get(xy, 1).cast("double").alias("y"))

    return F.transform(rings, lambda ring: F.transform(F.split(F.trim(ring), r"\s*,\s*"), vertex))


def ring_edges(rings: Column) -> Column:
    """``array<struct<x1,y1,x2,y2>>`` of all ring edges, each ring closed back to its start."""
    def edges(ring: Column) -> Column:
        n = F.size(ring)
        return F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(
                F.get(ring, i)["x"].alias("x1"), F.get(ring, i)["y"].alias("y1"),
                F.get(ring, (i + 1) % n)["x"].alias("x2"),
                F.get(ring, (i + 1) % n)["y"].alias("y2")))

    return F.flatten(F.transform(F.filter(rings, lambda r: F.size(r) > 0), edges))


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def strictly_inside(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd containment of (px, py); points on an edge or vertex are outside."""
    def on_edge(e: Column) -> Column:
        return ((_cross(e, px, py) == 0)
                & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
                & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))

    def crosses(e: Column) -> Column:
        straddles = (e["y1"] > py) != (e["y2"] > py)
        return straddles & ((_cross(e, px, py) > 0) == (e["y2"] > e["y1"]))

    count = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e), 1).otherwise(0))
    return (~F.exists(edges, on_edge)) & (count % 2 == 1)


def edge_bounds(edges: Column) -> tuple[Column, Column, Column, Column]:
    """Bounding box (min x, min y, max x, max y) of an edge array."""
    xs = F.transform(edges, lambda e: e["x1"])
    ys = F.transform(edges, lambda e: e["y1"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)
