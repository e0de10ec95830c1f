"""Place products: the place list with footprints and zones, zone visits, and place history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.areas import NYC, StudyArea
from footfall.functions.dates import day_of, iso_year_week
from footfall.operators.aggregates import filter_period, split_sums
from footfall.operators.places import PLACE_ID, latest_snapshot
from footfall.operators.series import explode_days
from footfall.operators.spatial import DEFAULT_CELL, join_within
from footfall.plans.analytics import weekly_place_visits

TRACKED = ["location_name", "naics_code", "sub_category", "latitude", "longitude", "region"]


def poi_info(poi: DataFrame, geo: DataFrame, zones: DataFrame, area: StudyArea = NYC,
             footprints: str = "inner", cell: float = DEFAULT_CELL) -> DataFrame:
    """State places of the newest snapshot with their newest footprint and containing zones.

    Each snapshot is taken at its own newest date. ``footprints="inner"`` drops places without a
    newest footprint; ``"left"`` keeps them with NULL footprint columns. A place inside several
    zones gives one row per zone, inside none one row with NULL zone columns.
    """
    places = latest_snapshot(poi).where(F.col("region") == area.place_region) \
        .select(PLACE_ID, "naics_code", "top_category", "sub_category", "latitude", "longitude")
    prints = latest_snapshot(geo).select(PLACE_ID, "area_square_feet", "includes_parking_lot",
                                         "is_synthetic")
    with_prints = places.join(prints, PLACE_ID, footprints)
    located = join_within(with_prints, zones.select("zonename", "zonecolor", "wkt"), how="left",
                          cell=cell)
    return located.select(PLACE_ID, "naics_code", "top_category", "sub_category", "latitude",
                          "longitude", "area_square_feet", "includes_parking_lot",
                          "is_synthetic", "zonename", "zonecolor")


def place_zones(poi: DataFrame, zones: DataFrame, area: StudyArea = NYC,
                cell: float = DEFAULT_CELL) -> DataFrame:
    """Each distinct state place point of the newest snapshot and every zone containing it."""
    points = latest_snapshot(poi) \
        .where((F.col("region") == area.place_region) & F.col("latitude").isNotNull()
               & F.col("longitude").isNotNull()) \
        .select(PLACE_ID, "longitude", "latitude").distinct()
    inside = join_within(points, zones.select("zonename", "zonecolor", "wkt"), how="inner",
                         cell=cell)
    return inside.select(PLACE_ID, "zonename", "zonecolor")


def zone_weekly_visits(patterns: DataFrame, poi: DataFrame, zones: DataFrame, start: date,
                       end: date, area: StudyArea = NYC, closed: str = "neither",
                       cell: float = DEFAULT_CELL, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Weekday, weekend and total weekly visits to places inside each zone.

    Visits are summed per place and week before the zone join, so the join handles one row per
    place-week; a place counts once per zone however many of its points lie inside.
    """
    membership = place_zones(poi, zones, area, cell).distinct()
    weekly = filter_period(patterns, start, end, closed) \
        .join(membership.select(PLACE_ID), PLACE_ID, "left_semi")
    daily = explode_days(weekly, keep=[*extra_keys, PLACE_ID]).where(F.col("visits").isNotNull())
    names = ("visits_weekday", "visits_weekend", "visits_total")
    per_place = daily.groupBy(*extra_keys, PLACE_ID, iso_year_week("date").alias("year_week")) \
        .agg(*split_sums("date", "visits", names))
    joined = per_place.join(membership, PLACE_ID, "inner")
    return joined.groupBy(*extra_keys, "zonename", "zonecolor", "year_week").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def _snapshot_index(poi: DataFrame) -> DataFrame:
    """Distinct snapshot dates numbered in order, with the next snapshot's date.

    One row per snapshot: the table is as small as the number of deliveries.
    """
    w = Window.orderBy("dt")
    return poi.select("dt").distinct() \
        .withColumn("idx", F.row_number().over(w)) \
        .withColumn("next_dt", F.lead("dt").over(w))


def place_history(poi: DataFrame) -> DataFrame:
    """Versioned place dimension: one row per place and unbroken run of unchanged attributes.

    A run ends when the place is missing from the next snapshot or its tracked attributes
    change; ``valid_to`` is the next snapshot's date, NULL while the run reaches the newest.
    """
    snaps = _snapshot_index(poi)
    rows = _one_row_per_place(poi, [PLACE_ID, "dt"]).join(snaps, "dt")
    w = Window.partitionBy(PLACE_ID).orderBy("idx")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    starts = (F.lag("idx").over(w).isNull()) | (F.lag("idx").over(w) != F.col("idx") - 1) | ~same
    versions = rows.withColumn("_start", starts.cast("int")) \
        .withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = versions.groupBy(PLACE_ID, "_version").agg(
        F.min("dt").alias("valid_from"),
        F.max_by("next_dt", "idx").alias("valid_to"),
        *[F.first(c, ignorenulls=False).alias(c) for c in TRACKED])
    return grouped.select(PLACE_ID, "valid_from", "valid_to",
                          F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def _one_row_per_place(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact repeats once; of differing rows the smallest sub_category (NULLs last) wins."""
    order = [F.asc_nulls_last("sub_category")] + [F.asc_nulls_last(c) for c in TRACKED
                                                  if c != "sub_category"]
    return rows.select(*keys, *TRACKED).distinct() \
        .withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))) \
        .where(F.col("_rank") == 1).drop("_rank")


def merge_snapshot(dimension: DataFrame, snapshot: DataFrame, snapshot_dt: date) -> DataFrame:
    """Upsert one new place snapshot into a versioned place dimension.

    Current versions whose tracked attributes changed, or whose place is missing from the
    snapshot, are closed at ``snapshot_dt``; changed and new places get a new current version.
    Applying a snapshot no newer than the dimension's latest date changes nothing, so reapplying
    a snapshot is safe. Applying every snapshot in order gives ``place_history``. One full outer
    join on the place id between current versions and the snapshot does the comparison.
    """
    latest = dimension.select(F.greatest(F.max("valid_from"), F.max("valid_to"))).scalar()
    fresh = F.coalesce(F.lit(snapshot_dt) > latest, F.lit(True))
    new = _one_row_per_place(snapshot.where(F.col("dt") == F.lit(snapshot_dt)), [PLACE_ID]) \
        .where(fresh).withColumn("_present", F.lit(True))
    current = dimension.where(F.col("is_current") & fresh)
    kept = dimension.where(~(F.col("is_current") & fresh))
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"n.{c}"))
    both = current.alias("c").join(new.alias("n"), PLACE_ID, "full_outer") \
        .withColumn("_in_c", F.col("c.valid_from").isNotNull()) \
        .withColumn("_in_n", F.col("n._present").isNotNull())
    unchanged = both.where(F.col("_in_c") & F.col("_in_n") & same) \
        .select(PLACE_ID, "c.valid_from", "c.valid_to", "c.is_current", *[f"c.{c}" for c in TRACKED])
    closed = both.where(F.col("_in_c") & ~(F.col("_in_n") & same)) \
        .select(PLACE_ID, "c.valid_from", F.lit(snapshot_dt).alias("valid_to"),
                F.lit(False).alias("is_current"), *[f"c.{c}" for c in TRACKED])
    opened = both.where(F.col("_in_n") & ~(F.col("_in_c") & same)) \
        .select(PLACE_ID, F.lit(snapshot_dt).alias("valid_from"),
                F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
                *[f"n.{c}" for c in TRACKED])
    return kept.unionByName(unchanged).unionByName(closed).unionByName(opened)


def place_snapshot_changes(poi: DataFrame) -> DataFrame:
    """Places added, removed or recoded between each pair of consecutive snapshots.

    A place is recoded when its set of distinct NAICS codes differs (NULL and '' are codes).
    Each snapshot's places are joined to the next snapshot's on (place, snapshot number), so the
    comparison is one shuffle whatever the number of snapshots.
    """
    snaps = _snapshot_index(poi)
    code = F.when(F.col("naics_code").isNull(), F.lit("null")) \
        .otherwise(F.concat(F.lit("code:"), F.col("naics_code")))
    codes = poi.groupBy("dt", PLACE_ID).agg(F.sort_array(F.collect_set(code)).alias("codes")) \
        .join(snaps, "dt")
    older = codes.select(PLACE_ID, F.col("idx").alias("i"), F.col("dt").alias("old_dt"),
                         F.col("next_dt").alias("new_dt"), F.col("codes").alias("old_codes")) \
        .where(F.col("new_dt").isNotNull())
    newer = codes.select(PLACE_ID, (F.col("idx") - 1).alias("i"), F.col("dt").alias("n_dt"),
                         F.col("codes").alias("new_codes")).where(F.col("i") >= 1)
    pairs = snaps.select(F.col("idx").alias("i"), F.col("dt").alias("p_old"),
                         F.col("next_dt").alias("p_new")).where(F.col("p_new").isNotNull())
    both = older.join(newer, [PLACE_ID, "i"], "full_outer").join(pairs, "i")
    change = (F.when(F.col("old_codes").isNull(), F.lit("added"))
              .when(F.col("new_codes").isNull(), F.lit("removed"))
              .when(F.col("old_codes") != F.col("new_codes"), F.lit("recoded")))
    return both.select(F.col("p_old").alias("old_dt"), F.col("p_new").alias("new_dt"), PLACE_ID,
                       change.alias("change")).where(F.col("change").isNotNull())


def place_visit_density(patterns: DataFrame, geo: DataFrame) -> DataFrame:
    """Weekly visits per thousand square feet for places with one known positive area."""
    prints = latest_snapshot(geo).groupBy(PLACE_ID).agg(
        F.count_distinct("area_square_feet").alias("_areas"),
        F.max(F.col("area_square_feet").isNull().cast("int")).alias("_null"),
        F.min("area_square_feet").alias("area_square_feet"))
    areas = prints.where((F.col("_areas") == 1) & (F.col("_null") == 0)
                         & (F.col("area_square_feet") > 0)).select(PLACE_ID, "area_square_feet")
    weekly = weekly_place_visits(patterns)
    joined = weekly.join(areas, PLACE_ID, "inner")
    return joined.select(PLACE_ID, "week_start", "visits", "area_square_feet",
                         (F.lit(1000.0) * F.col("visits") / F.col("area_square_feet"))
                         .alias("visits_per_1000_sqft"))


PLACE_ATTRIBUTES = ["naics_code", "sub_category", "street_address", "latitude", "longitude"]
VERSION_ORDER = ["sub_category", "naics_code", "street_address", "latitude", "longitude"]


def place_versions(poi: DataFrame) -> DataFrame:
    """One row per place and snapshot with the dates it is valid for: from its snapshot until the
    place's next one, and the first also before. Of differing rows the smallest stays, NULL last."""
    before_all = F.lit("0001-01-01").cast("date")
    row = F.struct(*(c for name in VERSION_ORDER for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))))
    one = poi.groupBy(PLACE_ID, "dt").agg(F.min(row).alias("row"))
    place = Window.partitionBy(PLACE_ID).orderBy("dt")
    return one.select(
        PLACE_ID, F.col("dt").alias("snapshot_dt"), *(F.col(f"row.{c}").alias(c) for c in PLACE_ATTRIBUTES),
        F.when(F.lag("dt").over(place).isNull(), before_all).otherwise(F.col("dt")).alias("valid_from"),
        F.coalesce(F.lead("dt").over(place), F.lit(date.max)).alias("valid_to"))


def place_weeks_as_of(patterns: DataFrame, poi: DataFrame) -> DataFrame:
    """Every weekly row with the attributes that its place had when the week began.

    An equi-join on the place; a place has one version valid on any date, so rows neither
    multiply nor vanish.
    """
    weeks = patterns.select(PLACE_ID, day_of("date_range_start").alias("week_start"), "dt", "raw_visit_counts")
    versions = place_versions(poi)
    start = F.coalesce(F.col("week_start"), F.lit("0001-01-01").cast("date"))
    return weeks.join(versions.withColumnRenamed(PLACE_ID, "place"), (F.col(PLACE_ID) == F.col("place"))
                      & (start >= F.col("valid_from")) & (start < F.col("valid_to")), "left") \
        .select(*weeks.columns, "snapshot_dt", *PLACE_ATTRIBUTES)
