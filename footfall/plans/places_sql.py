"""Independent DuckDB SQL for the place, zone and place-history products.

Zone containment is restated by brute force: every point is tested against every zone's edges.
"""

from footfall.plans.visits_sql import PERIOD, _json_array

# Edges of every POLYGON zone (zid numbers the zone rows), built from the WKT text.
ZONE_EDGES = r"""
zones_p AS (
    SELECT row_number() OVER () AS zid, zonename, zonecolor,
           regexp_extract(wkt, '^\s*POLYGON\s*\((.*)\)\s*$', 1) AS body
    FROM zones WHERE regexp_matches(wkt, '^\s*POLYGON\s*\((.*)\)\s*$')
),
rings AS (
    SELECT zid, generate_subscripts(rs, 1) AS rid, unnest(rs) AS ring
    FROM (SELECT zid, regexp_extract_all(body, '\(([^()]*)\)', 1) AS rs FROM zones_p)
),
verts AS (
    SELECT zid, rid, len(ps) AS n, generate_subscripts(ps, 1) AS vi, unnest(ps) AS p
    FROM (SELECT zid, rid, string_split_regex(trim(ring), '\s*,\s*') AS ps FROM rings)
),
vxy AS (
    SELECT zid, rid, n, vi,
           CAST(string_split_regex(trim(p), '\s+')[1] AS DOUBLE) AS x,
           CAST(string_split_regex(trim(p), '\s+')[2] AS DOUBLE) AS y
    FROM verts
),
edges AS (
    SELECT a.zid, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM vxy a JOIN vxy b ON a.zid = b.zid AND a.rid = b.rid AND b.vi = (a.vi % a.n) + 1
)"""


def _inside(points: str) -> str:
    """(point columns, zid) for points strictly inside a zone, from a CTE named ``points``."""
    cross = "((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1))"
    return f"""
tested AS (
    SELECT p.pid, e.zid,
           sum(CASE WHEN ((e.y1 > p.py) <> (e.y2 > p.py)) AND (({cross} > 0) = (e.y2 > e.y1))
                    THEN 1 ELSE 0 END) AS crossings,
           sum(CASE WHEN {cross} = 0 AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                     AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                    THEN 1 ELSE 0 END) AS on_edges
    FROM {points} p CROSS JOIN edges e
    GROUP BY p.pid, e.zid
),
inside AS (
    SELECT t.pid, z.zonename, z.zonecolor FROM tested t JOIN zones_p z USING (zid)
    WHERE t.crossings % 2 = 1 AND t.on_edges = 0
)"""


NEWEST_NY_POI = "SELECT * FROM core_poi WHERE dt = (SELECT max(dt) FROM core_poi) AND region = 'NY'"

PLACE_ZONES = f"""
WITH {ZONE_EDGES},
pts AS (
    SELECT row_number() OVER () AS pid, * FROM (
        SELECT DISTINCT safegraph_place_id, longitude AS px, latitude AS py
        FROM ({NEWEST_NY_POI}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
),
{_inside('pts')}
SELECT p.safegraph_place_id, i.zonename, i.zonecolor FROM inside i JOIN pts p USING (pid)
"""

POI_INFO = f"""
WITH {ZONE_EDGES},
places AS (
    SELECT row_number() OVER () AS pid, p.safegraph_place_id, p.naics_code, p.top_category,
           p.sub_category, p.latitude, p.longitude, g.area_square_feet, g.includes_parking_lot,
           g.is_synthetic, p.longitude AS px, p.latitude AS py
    FROM ({NEWEST_NY_POI}) p
    JOIN (SELECT * FROM geo_supplement WHERE dt = (SELECT max(dt) FROM geo_supplement)) g
      USING (safegraph_place_id)
),
{_inside('places')}
SELECT p.safegraph_place_id, p.naics_code, p.top_category, p.sub_category, p.latitude,
       p.longitude, p.area_square_feet, p.includes_parking_lot, p.is_synthetic,
       i.zonename, i.zonecolor
FROM places p LEFT JOIN inside i USING (pid)
"""

ZONE_WEEKLY_VISITS = f"""
WITH {ZONE_EDGES},
pts AS (
    SELECT row_number() OVER () AS pid, * FROM (
        SELECT DISTINCT safegraph_place_id, longitude AS px, latitude AS py
        FROM ({NEWEST_NY_POI}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
),
{_inside('pts')},
membership AS (
    SELECT DISTINCT p.safegraph_place_id, i.zonename, i.zonecolor FROM inside i JOIN pts p USING (pid)
),
days AS (
    SELECT safegraph_place_id,
           CAST(substr(date_range_start, 1, 10) AS DATE) + CAST(i - 1 AS INTEGER) AS date,
           TRY_CAST(arr[i] AS BIGINT) AS visits
    FROM (SELECT *, unnest(generate_series(1, len(arr))) AS i
          FROM (SELECT *, {_json_array('visits_by_day')} AS arr FROM weekly_patterns
                WHERE {PERIOD}))
)
SELECT m.zonename, m.zonecolor, strftime(d.date, '%G-%V') AS year_week,
       CAST(coalesce(sum(CASE WHEN isodow(d.date) NOT IN (6, 7) THEN d.visits END), 0) AS BIGINT)
           AS visits_weekday,
       CAST(coalesce(sum(CASE WHEN isodow(d.date) IN (6, 7) THEN d.visits END), 0) AS BIGINT)
           AS visits_weekend,
       CAST(coalesce(sum(d.visits), 0) AS BIGINT) AS visits_total
FROM days d JOIN membership m USING (safegraph_place_id)
WHERE d.visits IS NOT NULL
GROUP BY 1, 2, 3
"""

_SNAPSHOTS = """
snaps AS (
    SELECT dt, row_number() OVER (ORDER BY dt) AS idx, lead(dt) OVER (ORDER BY dt) AS next_dt
    FROM (SELECT DISTINCT dt FROM core_poi)
)"""

PLACE_SNAPSHOT_CHANGES = f"""
WITH {_SNAPSHOTS},
codes AS (
    SELECT dt, safegraph_place_id,
           list_sort(list_distinct(list(coalesce('code:' || naics_code, 'null')))) AS codes
    FROM core_poi GROUP BY 1, 2
),
pairs AS (SELECT dt AS old_dt, next_dt AS new_dt FROM snaps WHERE next_dt IS NOT NULL),
o AS (SELECT p.old_dt, p.new_dt, c.safegraph_place_id, c.codes FROM pairs p JOIN codes c ON c.dt = p.old_dt),
n AS (SELECT p.old_dt, p.new_dt, c.safegraph_place_id, c.codes FROM pairs p JOIN codes c ON c.dt = p.new_dt)
SELECT coalesce(o.old_dt, n.old_dt) AS old_dt, coalesce(o.new_dt, n.new_dt) AS new_dt,
       coalesce(o.safegraph_place_id, n.safegraph_place_id) AS safegraph_place_id,
       CASE WHEN o.codes IS NULL THEN 'added' WHEN n.codes IS NULL THEN 'removed'
            ELSE 'recoded' END AS change
FROM o FULL OUTER JOIN n ON o.old_dt = n.old_dt AND o.safegraph_place_id = n.safegraph_place_id
WHERE o.codes IS NULL OR n.codes IS NULL OR o.codes <> n.codes
"""

PLACE_HISTORY = f"""
WITH {_SNAPSHOTS},
one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY safegraph_place_id, dt
            ORDER BY sub_category NULLS LAST, location_name NULLS LAST, naics_code NULLS LAST,
                     latitude NULLS LAST, longitude NULLS LAST, region NULLS LAST) AS rk
        FROM (SELECT DISTINCT safegraph_place_id, dt, location_name, naics_code, sub_category,
                     latitude, longitude, region FROM core_poi))
    WHERE rk = 1
),
r AS (SELECT o.*, s.idx, s.next_dt FROM one o JOIN snaps s USING (dt)),
flagged AS (
    SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                     OR lag(location_name) OVER w IS DISTINCT FROM location_name
                     OR lag(naics_code) OVER w IS DISTINCT FROM naics_code
                     OR lag(sub_category) OVER w IS DISTINCT FROM sub_category
                     OR lag(latitude) OVER w IS DISTINCT FROM latitude
                     OR lag(longitude) OVER w IS DISTINCT FROM longitude
                     OR lag(region) OVER w IS DISTINCT FROM region THEN 1 ELSE 0 END AS st
    FROM r WINDOW w AS (PARTITION BY safegraph_place_id ORDER BY idx)
),
v AS (SELECT *, sum(st) OVER (PARTITION BY safegraph_place_id ORDER BY idx) AS ver FROM flagged),
runs AS (
    SELECT safegraph_place_id, ver, min(dt) AS valid_from, max(idx) AS last_idx,
           any_value(location_name) AS location_name, any_value(naics_code) AS naics_code,
           any_value(sub_category) AS sub_category, any_value(latitude) AS latitude,
           any_value(longitude) AS longitude, any_value(region) AS region
    FROM v GROUP BY safegraph_place_id, ver
)
SELECT r.safegraph_place_id, r.valid_from, s.next_dt AS valid_to, s.next_dt IS NULL AS is_current,
       r.location_name, r.naics_code, r.sub_category, r.latitude, r.longitude, r.region
FROM runs r JOIN snaps s ON s.idx = r.last_idx
"""

PLACE_VISIT_DENSITY = """
WITH areas AS (
    SELECT safegraph_place_id, min(area_square_feet) AS area_square_feet
    FROM geo_supplement WHERE dt = (SELECT max(dt) FROM geo_supplement)
    GROUP BY 1
    HAVING count(*) = count(area_square_feet) AND count(DISTINCT area_square_feet) = 1
       AND min(area_square_feet) > 0
),
weekly AS (
    SELECT safegraph_place_id, CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start,
           CAST(sum(raw_visit_counts) AS BIGINT) AS visits
    FROM (SELECT DISTINCT * FROM weekly_patterns) GROUP BY 1, 2
)
SELECT w.safegraph_place_id, w.week_start, w.visits, a.area_square_feet,
       1000.0 * w.visits / a.area_square_feet AS visits_per_1000_sqft
FROM weekly w JOIN areas a USING (safegraph_place_id)
"""
