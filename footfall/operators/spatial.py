"""Point-in-polygon join between places and zones.

Spark has no spatial join, and a bare containment predicate would be a nested loop over every
point and zone. Instead each zone is repeated over the grid cells its bounding box touches, each
point gets the single cell it falls in, and the join is an equi-join on the cell followed by the
exact containment test. A point lies in exactly one cell, so a zone is matched at most once per
point and no deduplication is needed. The zone side is small and the planner broadcasts it when
its measured size allows; otherwise both sides shuffle on the cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.geometry import (edge_bounds, is_polygon, polygon_rings, ring_edges,
                                         strictly_inside)

# Grid cell size in degrees: 1/64 degree is roughly 1.7 km north-south.
DEFAULT_CELL = 1.0 / 64


def zone_cells(zones: DataFrame, wkt: str = "wkt", cell: float = DEFAULT_CELL) -> DataFrame:
    """Polygon zones with their edges, one row per grid cell of their bounding box."""
    polys = zones.where(is_polygon(F.col(wkt))) \
        .withColumn("_edges", ring_edges(polygon_rings(F.col(wkt))))
    minx, miny, maxx, maxy = edge_bounds(F.col("_edges"))
    cells = F.flatten(F.transform(
        F.sequence(F.floor(minx / cell), F.floor(maxx / cell)),
        lambda cx: F.transform(F.sequence(F.floor(miny / cell), F.floor(maxy / cell)),
                               lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))
    return polys.where(F.size("_edges") > 0) \
        .select("*", F.explode(cells).alias("_cell")) \
        .select("*", F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy")) \
        .drop("_cell", wkt)


def join_within(points: DataFrame, zones: DataFrame, lon: str = "longitude", lat: str = "latitude",
                how: str = "left", wkt: str = "wkt", cell: float = DEFAULT_CELL) -> DataFrame:
    """Join each point to every zone that strictly contains it.

    ``how="left"`` keeps points in no zone with NULL zone columns; ``"inner"`` drops them.
    Points with a NULL coordinate match nothing.
    """
    zc = zone_cells(zones, wkt, cell)
    pts = points.withColumn("_px", F.floor(F.col(lon) / cell)) \
        .withColumn("_py", F.floor(F.col(lat) / cell))
    cond = ((pts["_px"] == zc["_cx"]) & (pts["_py"] == zc["_cy"])
            & strictly_inside(zc["_edges"], pts[lon], pts[lat]))
    joined = pts.join(zc, cond, how)
    return joined.drop("_px", "_py", "_cx", "_cy", "_edges")
