"""Independent DuckDB SQL for the reports and the table of current place-weeks."""

from footfall.plans.places_sql import PLACE_ZONES
from footfall.plans.trips_sql import WEEKLY_COUNTY_TRIPS, _integer
from footfall.plans.visits_sql import (BOROUGH, CITY, DAILY_BOROUGH_POIVISITS_BY_SECTOR, _json_array,
                                       _json_object_entries)

NAMED_DAILY_BOROUGH_VISITS = f"""
SELECT d.date, d.borough, d.borocode, d.fips_county, d.sector,
       (SELECT n.sector FROM naics_sector n WHERE n.naics_code = d.sector) AS sector_name, d.total_visits
FROM ({DAILY_BOROUGH_POIVISITS_BY_SECTOR}) d
"""

NAMED_COUNTY_TRIPS = f"""
SELECT year_week, fips_county_origin, o.county AS county_origin, o.state AS state_origin,
       fips_county_destination, d.county AS county_destination, d.state AS state_destination,
       weekday_trips, weekend_trips, all_trips
FROM ({WEEKLY_COUNTY_TRIPS})
LEFT JOIN fips_to_county o ON o.fips = fips_county_origin
LEFT JOIN fips_to_county d ON d.fips = fips_county_destination
"""

BRAND_MARKET_SHARE = """
WITH r AS (
    SELECT substr(poi_cbg, 1, 5) AS county, CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start,
           safegraph_brand_ids, coalesce(raw_visit_counts, 0) AS n
    FROM (SELECT DISTINCT * EXCLUDE (dt) FROM weekly_patterns) WHERE poi_cbg IS NOT NULL
), c AS (
    SELECT county, week_start, CAST(sum(n) AS BIGINT) AS county_visits FROM r GROUP BY 1, 2
), b AS (
    SELECT county, week_start, safegraph_brand_ids, CAST(sum(n) AS BIGINT) AS visits
    FROM r WHERE safegraph_brand_ids IS NOT NULL GROUP BY 1, 2, 3
)
SELECT county, week_start, safegraph_brand_ids,
       (SELECT min(brand_name) FROM brand_info i WHERE i.brand_id = b.safegraph_brand_ids
        AND i.dt = (SELECT max(dt) FROM brand_info)) AS brand_name,
       visits, county_visits, CASE WHEN county_visits <> 0 THEN CAST(visits AS DOUBLE) / county_visits END AS share
FROM b JOIN c USING (county, week_start)
"""

MONTHLY_VISITS_BY_COUNTY = """
WITH codes AS (
    SELECT safegraph_place_id, substr(min(naics_code), 1, 2) AS sector FROM core_poi
    WHERE naics_code <> '' AND dt = (SELECT max(dt) FROM core_poi) GROUP BY 1
)
SELECT CAST(date_trunc('month', CAST(substr(date_range_start, 1, 10) AS DATE)) AS DATE) AS month,
       substr(poi_cbg, 1, 5) AS county, c.sector, n.sector AS sector_name,
       count(DISTINCT m.safegraph_place_id) AS places, CAST(sum(coalesce(raw_visit_counts, 0)) AS BIGINT) AS visits
FROM (SELECT DISTINCT * FROM monthly_patterns) m
LEFT JOIN codes c USING (safegraph_place_id) LEFT JOIN naics_sector n ON n.naics_code = c.sector
WHERE poi_cbg IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def _daily_maximum(table: str) -> str:
    return f"""
    SELECT safegraph_place_id, CAST(substr(date_range_start, 1, 10) AS DATE) + CAST(i - 1 AS INTEGER) AS date,
           max(TRY_CAST(arr[i] AS BIGINT)) AS n
    FROM (SELECT *, unnest(generate_series(1, len(arr))) AS i
          FROM (SELECT *, {_json_array('visits_by_day')} AS arr FROM {table}))
    GROUP BY 1, 2 HAVING n IS NOT NULL"""


MONTHLY_VS_WEEKLY_VISITS = f"""
SELECT safegraph_place_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
       CAST(sum(m.n) AS BIGINT) AS monthly_visits, CAST(sum(w.n) AS BIGINT) AS weekly_visits,
       count(*) FILTER (m.n <> w.n) AS days_differing, CAST(sum(m.n) - sum(w.n) AS BIGINT) AS difference
FROM ({_daily_maximum('monthly_patterns')}) m JOIN ({_daily_maximum('weekly_patterns')}) w
USING (safegraph_place_id, date) GROUP BY 1, 2
"""

# A run starts in a week without an active week before it and ends in one without an active week after it.
PLACE_CLOSURES = """
WITH rows AS (
    SELECT safegraph_place_id AS p, raw_visit_counts AS n,
           CAST(date_trunc('week', CAST(substr(date_range_start, 1, 10) AS DATE)) AS DATE) AS week FROM weekly_patterns
), active AS (SELECT DISTINCT p, week FROM rows WHERE n > 0),
firsts AS (SELECT p, week FROM active a WHERE NOT EXISTS (FROM active b WHERE b.p = a.p AND b.week = a.week - 7)),
lasts AS (SELECT p, week FROM active a WHERE NOT EXISTS (FROM active b WHERE b.p = a.p AND b.week = a.week + 7)),
runs AS (
    SELECT f.p, f.week AS first_week, min(l.week) AS last_week
    FROM firsts f JOIN lasts l ON l.p = f.p AND l.week >= f.week GROUP BY 1, 2
), after AS (
    SELECT r.*, (SELECT max(week) FROM rows) AS newest, min(f.week) AS next_week
    FROM runs r LEFT JOIN firsts f ON f.p = r.p AND f.week > r.last_week GROUP BY ALL
)
SELECT p AS safegraph_place_id, first_week, last_week, (last_week - first_week) // 7 + 1 AS weeks,
       CASE WHEN last_week = newest THEN 'open' WHEN next_week IS NULL THEN 'closed' ELSE 'reopened' END AS status,
       CASE WHEN next_week IS NULL THEN (newest - last_week) // 7 ELSE (next_week - last_week) // 7 - 1 END
           AS weeks_closed
FROM after
"""

ZONE_VISITOR_ORIGINS = f"""
SELECT zonename, zonecolor, CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start,
       substr(k, 1, 5) AS home_county, CAST(sum(TRY_CAST(v AS BIGINT)) AS BIGINT) AS visitors
FROM ({_json_object_entries('weekly_patterns', 'visitor_home_cbgs', 'safegraph_place_id, date_range_start')})
JOIN (SELECT DISTINCT * FROM ({PLACE_ZONES})) USING (safegraph_place_id)
WHERE regexp_matches(k, '^[0-9]{{5}}') GROUP BY 1, 2, 3, 4
"""

_WEEK = "strftime(CAST(substr(date_range_start, 1, 10) AS DATE), '%G-%V') AS year_week"

BOROUGH_RECOVERY_REPORT = f"""
WITH sd AS (SELECT DISTINCT * EXCLUDE (dt) FROM social_distancing),
v AS (
    SELECT {_WEEK}, substr(poi_cbg, 1, 5) AS fips_county, CAST(sum(raw_visit_counts) AS BIGINT) AS visits
    FROM (SELECT DISTINCT * EXCLUDE (dt) FROM weekly_patterns) GROUP BY 1, 2
), t AS (
    SELECT {_WEEK}, substr(k, 1, 5) AS fips_county, CAST(sum(TRY_CAST(v AS BIGINT)) AS BIGINT) AS inbound_trips
    FROM ({_json_object_entries('sd', 'destination_cbgs', 'date_range_start, origin_census_block_group')})
    WHERE substr(origin_census_block_group, 1, 5) <> substr(k, 1, 5) GROUP BY 1, 2
), h AS (
    SELECT {_WEEK}, substr(origin_census_block_group, 1, 5) AS fips_county,
           CASE WHEN sum({_integer('device_count')}) <> 0
                THEN CAST(sum({_integer('completely_home_device_count')}) AS DOUBLE) / sum({_integer('device_count')})
           END AS stay_home_share
    FROM sd WHERE {_integer('device_count')} IS NOT NULL AND {_integer('completely_home_device_count')} IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT {_WEEK}, substr(census_block_group, 1, 5) AS fips_county,
           CAST(sum(number_devices_residing) AS BIGINT) AS residents
    FROM (SELECT DISTINCT * EXCLUDE (dt) FROM home_panel_summary) GROUP BY 1, 2
), j AS (
    SELECT * FROM v FULL JOIN t USING (year_week, fips_county) FULL JOIN h USING (year_week, fips_county)
    FULL JOIN r USING (year_week, fips_county)
    WHERE fips_county IN {CITY}
      AND (visits IS NOT NULL OR inbound_trips IS NOT NULL OR stay_home_share IS NOT NULL OR residents IS NOT NULL)
)
SELECT j.year_week, j.fips_county, {BOROUGH.replace('poi_cbg', 'j.fips_county')} AS borough, j.visits,
       j.inbound_trips, j.stay_home_share, j.residents, CAST(j.visits AS DOUBLE) / nullif(b.visits, 0) AS visits_vs_2019,
       CAST(j.inbound_trips AS DOUBLE) / nullif(b.inbound_trips, 0) AS inbound_vs_2019
FROM j LEFT JOIN j b ON b.fips_county = j.fips_county AND b.year_week = '2019-' || substr(j.year_week, 6, 2)
"""

CURRENT_PLACE_WEEKS = """
SELECT safegraph_place_id, week_start, dt, raw_visit_counts, visits_by_day, poi_cbg, first_dt
FROM (
    SELECT *, min(dt) OVER (PARTITION BY safegraph_place_id, week_start) AS first_dt,
           row_number() OVER (PARTITION BY safegraph_place_id, week_start
                              ORDER BY dt DESC, raw_visit_counts DESC NULLS LAST, visits_by_day DESC NULLS LAST,
                                       poi_cbg DESC NULLS LAST) AS place
    FROM (SELECT *, CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start FROM weekly_patterns)
)
WHERE place = 1
"""

INDUSTRY_RECOVERY = f"""
WITH code AS (
    SELECT safegraph_place_id AS id, substr(min(naics_code), 1, 3) AS subsector FROM core_poi
    WHERE dt = (SELECT max(dt) FROM core_poi) AND naics_code <> '' GROUP BY 1
), r AS (
    SELECT isoyear(d) AS y, week(d) AS w, id, subsector, raw_visit_counts AS n
    FROM (SELECT CAST(substr(date_range_start, 1, 10) AS DATE) AS d, safegraph_place_id AS id, poi_cbg, raw_visit_counts
          FROM (SELECT DISTINCT * EXCLUDE (dt) FROM weekly_patterns)) p LEFT JOIN code USING (id)
    WHERE substr(poi_cbg, 1, 5) IN ('36061', '36005', '36047', '36081', '36085')
), s AS (
    SELECT subsector, y, w, count(DISTINCT id) FILTER (n > 0) AS places, CAST(coalesce(sum(n), 0) AS BIGINT) AS visits
    FROM r GROUP BY 1, 2, 3
)
SELECT a.subsector, (SELECT n.subsector FROM naics_subsector n WHERE n.naics_code = a.subsector) AS subsector_name,
       CAST(a.w AS INTEGER) AS iso_week, a.places, a.visits, b.places AS places_2019, b.visits AS visits_2019,
       CASE WHEN b.visits <> 0 THEN a.visits / CAST(b.visits AS DOUBLE) END AS ratio
FROM s a LEFT JOIN s b ON a.subsector IS NOT DISTINCT FROM b.subsector AND a.w = b.w AND b.y = 2019
WHERE a.y = 2020
"""

PANEL_ADJUSTED_VISITORS = f"""
WITH p AS (
    SELECT substr(census_block_group, 1, 5) AS h, CAST(substr(date_range_start, 1, 10) AS DATE) AS w, sum(number_devices_residing) AS panel
    FROM (SELECT DISTINCT * EXCLUDE (dt) FROM home_panel_summary) GROUP BY 1, 2
), u AS (
    SELECT h, avg(panel) AS usual FROM p WHERE year(w) = 2019 GROUP BY 1
), e AS (
    SELECT CAST(substr(date_range_start, 1, 10) AS DATE) AS w, substr(poi_cbg, 1, 5) AS county, substr(k, 1, 5) AS h, {_integer('v')} AS n
    FROM ({_json_object_entries('(SELECT DISTINCT * EXCLUDE (dt) FROM weekly_patterns)', 'visitor_home_cbgs', 'poi_cbg, date_range_start',
                                'poi_cbg IS NOT NULL')})
    WHERE regexp_matches(k, '^[0-9]{{5}}')
)
SELECT e.w AS week_start, county, CAST(sum(n) AS BIGINT) AS visitors,
       sum(n * usual / panel) FILTER (usual > 0 AND panel > 0) AS adjusted_visitors,
       CAST(coalesce(sum(n) FILTER (NOT coalesce(usual > 0 AND panel > 0, FALSE)), 0) AS BIGINT) AS unadjusted
FROM e LEFT JOIN p ON p.h = e.h AND p.w = e.w LEFT JOIN u ON u.h = e.h
GROUP BY 1, 2
"""
