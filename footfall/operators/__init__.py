"""Reusable table steps: unpacking, place snapshots, sums, quarters and the zone join."""
