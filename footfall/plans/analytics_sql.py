"""Independent DuckDB SQL for the analytics and data-quality products."""

from footfall.plans.visits_sql import _json_array, _json_object_entries

WEEKLY = """
weekly AS (
    SELECT safegraph_place_id, CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start,
           CAST(sum(raw_visit_counts) AS BIGINT) AS visits
    FROM (SELECT DISTINCT * FROM weekly_patterns) GROUP BY 1, 2
)"""

PLACE_WEEK_OVER_WEEK = f"""
WITH {WEEKLY}
SELECT w.safegraph_place_id, w.week_start, w.visits, p.visits AS prev_visits,
       CASE WHEN p.visits <> 0 THEN CAST(w.visits - p.visits AS DOUBLE) / p.visits END AS change
FROM weekly w LEFT JOIN weekly p
  ON p.safegraph_place_id = w.safegraph_place_id AND p.week_start = w.week_start - 7
"""

VISIT_ANOMALIES = f"""
WITH {WEEKLY},
stats AS (
    SELECT w.safegraph_place_id, w.week_start, w.visits, count(h.visits) AS n,
           avg(h.visits) AS mean, stddev_pop(h.visits) AS std
    FROM weekly w JOIN weekly h
      ON h.safegraph_place_id = w.safegraph_place_id
     AND h.week_start BETWEEN w.week_start - 56 AND w.week_start - 7
     AND datediff('day', h.week_start, w.week_start) % 7 = 0
    WHERE w.visits IS NOT NULL AND h.visits IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT safegraph_place_id, week_start, visits, mean, std, (visits - mean) / std AS z
FROM stats WHERE n = 8 AND std > 0 AND abs(visits - mean) > 3 * std
"""

PLACE_VISIT_TREND = f"""
WITH {WEEKLY}
SELECT safegraph_place_id, count(*) AS weeks,
       regr_slope(visits, datediff('day', DATE '2019-01-07', week_start) / 7.0) AS slope,
       regr_intercept(visits, datediff('day', DATE '2019-01-07', week_start) / 7.0) AS intercept
FROM weekly WHERE year(week_start) = 2019 AND visits IS NOT NULL
GROUP BY 1 HAVING count(*) >= 4
"""

COUNTY_VISITS_PER_RESIDENT = """
WITH v AS (
    SELECT substr(poi_cbg, 1, 5) AS county, CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start,
           CAST(sum(raw_visit_counts) AS BIGINT) AS visits
    FROM (SELECT DISTINCT * FROM weekly_patterns) WHERE poi_cbg IS NOT NULL GROUP BY 1, 2
),
r AS (
    SELECT substr(census_block_group, 1, 5) AS county,
           CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start,
           CAST(sum(number_devices_residing) AS BIGINT) AS residents
    FROM (SELECT DISTINCT * FROM home_panel_summary) GROUP BY 1, 2
)
SELECT county, week_start, visits, residents,
       CASE WHEN residents <> 0 THEN CAST(visits AS DOUBLE) / residents END AS visits_per_resident
FROM v JOIN r USING (county, week_start)
"""

COUNTY_VISITS_VS_2019 = f"""
WITH days AS (
    SELECT substr(poi_cbg, 1, 5) AS county,
           CAST(substr(date_range_start, 1, 10) AS DATE) + CAST(i - 1 AS INTEGER) AS date,
           TRY_CAST(arr[i] AS BIGINT) AS visits
    FROM (SELECT *, unnest(generate_series(1, len(arr))) AS i
          FROM (SELECT *, {_json_array('visits_by_day')} AS arr FROM weekly_patterns
                WHERE poi_cbg IS NOT NULL))
),
w AS (
    SELECT county, CAST(strftime(date, '%G') AS INTEGER) AS wy, CAST(week(date) AS INTEGER) AS iso_week,
           CAST(sum(visits) AS BIGINT) AS visits
    FROM days WHERE visits IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.county, a.iso_week, a.visits AS visits_2020, b.visits AS visits_2019,
       CASE WHEN b.visits <> 0 THEN CAST(a.visits AS DOUBLE) / b.visits END AS ratio
FROM (SELECT * FROM w WHERE wy = 2020) a
LEFT JOIN (SELECT * FROM w WHERE wy = 2019) b USING (county, iso_week)
"""

BRAND_WEEKLY_VISITS = """
SELECT safegraph_brand_ids, CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start,
       count(DISTINCT safegraph_place_id) AS places, CAST(sum(raw_visit_counts) AS BIGINT) AS visits
FROM (SELECT DISTINCT * FROM weekly_patterns) WHERE safegraph_brand_ids IS NOT NULL
GROUP BY 1, 2
"""

HOME_COUNTY_VISITOR_MATRIX = f"""
SELECT CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start, substr(poi_cbg, 1, 5) AS place_county,
       substr(k, 1, 5) AS home_county, CAST(sum(TRY_CAST(v AS BIGINT)) AS BIGINT) AS visitors
FROM ({_json_object_entries('weekly_patterns', 'visitor_home_cbgs', 'poi_cbg, date_range_start',
                            'poi_cbg IS NOT NULL')})
WHERE regexp_matches(k, '^[0-9]{{5}}')
GROUP BY 1, 2, 3
"""


def _bad_array(column: str) -> str:
    arr = f"from_json({column}, '[\"VARCHAR\"]')"
    ok = (f"json_valid({column}) AND json_type({column}::JSON) = 'ARRAY' AND "
          f"len(list_filter({arr}, lambda e: e IS NOT NULL AND NOT regexp_full_match(e, '-?[0-9]+'))) = 0")
    return f"({column} IS NOT NULL AND NOT coalesce({ok}, false))"


def _bad_map(column: str) -> str:
    ok = (f"json_valid({column}) AND json_type({column}::JSON) = 'OBJECT' AND "
          f"len(list_filter(json_keys({column}), lambda k: json_type({column}, '$.\"' || k || '\"') "
          f"NOT IN ('BIGINT', 'UBIGINT'))) = 0")
    return f"({column} IS NOT NULL AND NOT coalesce({ok}, false))"


def _null_element(column: str) -> str:
    return (f"coalesce(json_valid({column}) AND json_type({column}::JSON) = 'ARRAY' AND "
            f"len(list_filter(from_json({column}, '[\"VARCHAR\"]'), lambda e: e IS NULL)) > 0, false)")


def _bad_cbg(column: str) -> str:
    return f"NOT coalesce(regexp_full_match({column}, '[0-9]{{12}}'), false)"


def _not_integer(column: str) -> str:
    return f"NOT coalesce(regexp_full_match({column}, '[+-]?[0-9]+'), false)"


def _reasons(checks: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"list_filter([{items}], lambda r: r IS NOT NULL)"


VALIDATE_WEEKLY_PATTERNS = f"""
SELECT * FROM (
    SELECT safegraph_place_id, date_range_start, dt, {_reasons([
        ('bad_daily', _bad_array('visits_by_day')),
        ('null_daily_element', _null_element('visits_by_day')),
        ('bad_hourly', _bad_array('visits_by_each_hour')),
        ('bad_home_map', _bad_map('visitor_home_cbgs')),
        ('bad_poi_cbg', _bad_cbg('poi_cbg'))])} AS reasons
    FROM weekly_patterns)
WHERE len(reasons) > 0
"""

VALIDATE_SOCIAL_DISTANCING = f"""
SELECT * FROM (
    SELECT origin_census_block_group, date_range_start, dt, {_reasons([
        ('bad_origin', _bad_cbg('origin_census_block_group')),
        ('bad_device_count', _not_integer('device_count')),
        ('bad_home_count', _not_integer('completely_home_device_count')),
        ('bad_destinations', _bad_map('destination_cbgs'))])} AS reasons
    FROM social_distancing)
WHERE len(reasons) > 0
"""

_PATTERN_COLUMNS = (
    "safegraph_place_id, location_name, street_address, city, region, postal_code, "
    "iso_country_code, safegraph_brand_ids, brands, date_range_start, date_range_end, "
    "raw_visit_counts, raw_visitor_counts, visits_by_day, visits_by_each_hour, poi_cbg, "
    "visitor_home_cbgs, visitor_daytime_cbgs, visitor_country_of_origin, distance_from_home, "
    "median_dwell, bucketed_dwell_times, related_same_day_brand, related_same_week_brand, "
    "device_type")

PATTERN_DUPLICATES = f"""
SELECT safegraph_place_id, date_range_start, count(*) AS rows,
       count(DISTINCT row({_PATTERN_COLUMNS})) AS distinct_rows,
       list_sort(list_distinct(list(dt))) AS dts
FROM weekly_patterns GROUP BY 1, 2 HAVING count(*) > 1
"""

APPROX_HOME_CBGS_BY_COUNTY_WEEK = f"""
SELECT substr(poi_cbg, 1, 5) AS place_county,
       CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start, count(DISTINCT k) AS home_cbgs
FROM ({_json_object_entries('weekly_patterns', 'visitor_home_cbgs', 'poi_cbg, date_range_start',
                            'poi_cbg IS NOT NULL')})
GROUP BY 1, 2
"""

DELIVERY_QUALITY = f"""
WITH w AS (
    SELECT dt, {_reasons([
        ('bad_daily', _bad_array('visits_by_day')),
        ('null_daily_element', _null_element('visits_by_day')),
        ('bad_hourly', _bad_array('visits_by_each_hour')),
        ('bad_home_map', _bad_map('visitor_home_cbgs')),
        ('bad_poi_cbg', _bad_cbg('poi_cbg'))])} AS reasons
    FROM weekly_patterns
),
s AS (
    SELECT dt, {_reasons([
        ('bad_origin', _bad_cbg('origin_census_block_group')),
        ('bad_device_count', _not_integer('device_count')),
        ('bad_home_count', _not_integer('completely_home_device_count')),
        ('bad_destinations', _bad_map('destination_cbgs'))])} AS reasons
    FROM social_distancing
)
SELECT 'weekly_patterns' AS table_name, dt, reason, count(*) AS rows
FROM (SELECT dt, unnest(list_prepend('all', reasons)) AS reason FROM w) GROUP BY 1, 2, 3
UNION ALL
SELECT 'social_distancing', dt, reason, count(*)
FROM (SELECT dt, unnest(list_prepend('all', reasons)) AS reason FROM s) GROUP BY 1, 2, 3
"""
