"""Independent DuckDB SQL for what the streams hold once drained: the batch results."""

from footfall.plans.trips_sql import DEVICE_COUNTS_BY_COUNTY, STATE_EDGES, SPLIT, _integer

STREAM_INGEST_SOCIAL_DISTANCING = f"""
SELECT origin_census_block_group, date_range_start, destination_cbgs, device_count,
       completely_home_device_count, dt, CAST(substr(date_range_start, 1, 10) AS DATE) AS day,
       {_integer('device_count')} AS device_count_n,
       {_integer('completely_home_device_count')} AS completely_home_device_count_n
FROM social_distancing
"""

STREAM_INGEST_WEEKLY_PATTERNS = """
SELECT safegraph_place_id, date_range_start, visits_by_day, poi_cbg, dt,
       CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start
FROM weekly_patterns
"""

STREAM_DEVICE_COUNTS_BY_COUNTY = DEVICE_COUNTS_BY_COUNTY.replace(
    "SELECT strftime(", "SELECT date_range_start, strftime(", 1)

# Every quarter that holds a row strictly inside it, computed from all of its rows.
STREAM_REFRESH_WEEKLY_STATE_TRIPS = f"""
WITH e AS ({STATE_EDGES}),
touched AS (
    SELECT DISTINCT year(dt) || 'Q' || quarter(dt) AS quarter FROM social_distancing
    WHERE dt > CAST(date_trunc('quarter', dt) AS DATE)
      AND dt < CAST(date_trunc('quarter', dt) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
)
SELECT year(dt) || 'Q' || quarter(dt) AS quarter, strftime(day, '%G-%V') AS year_week,
       origin, destination, {SPLIT}
FROM e
WHERE dt > CAST(date_trunc('quarter', dt) AS DATE)
  AND dt < CAST(date_trunc('quarter', dt) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
  AND year(dt) || 'Q' || quarter(dt) IN (SELECT quarter FROM touched)
GROUP BY 1, 2, 3, 4
"""
