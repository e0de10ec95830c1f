"""Foot-traffic and mobility analytics on Spark: visits, trips and device counts by area."""
