"""Independent DuckDB SQL for routing vendor files and finding the ones still to land."""

ROUTED = r"""
WITH f AS (
    SELECT feed, key, last_modified, regexp_extract(key, '([^/]*)$', 1) AS name FROM vendor_objects
),
g AS (
    SELECT *, regexp_extract(name, '^[^.]*\.(.*)$', 1) AS ext, replace(key, '/', '-') AS flat,
           TRY_CAST(substr(name, 1, 10) AS DATE) AS name_dt,
           CASE WHEN regexp_matches(key, '^[0-9]{4}/[0-9]{2}/[0-9]{2}/')
                THEN CAST(try_strptime(substr(key, 1, 10), '%Y/%m/%d') AS DATE) END AS key_dt,
           CASE WHEN regexp_matches(key, '^[0-9]{4}/[0-9]{2}/')
                THEN CAST(try_strptime(substr(key, 1, 7) || '/01', '%Y/%m/%d') AS DATE) END AS key_month
    FROM f
)
SELECT feed, key, 'social_distancing' AS table_name, name_dt AS dt, name AS target
FROM g WHERE feed = 'social_distancing'
UNION ALL
SELECT feed, key, 'weekly_patterns', name_dt, flat FROM g WHERE feed = 'weekly_backfill' AND ext = 'csv.gz'
UNION ALL
SELECT feed, key, 'weekly_patterns', key_dt, flat FROM g WHERE feed = 'weekly_current' AND ext = 'csv.gz'
UNION ALL
SELECT feed, key, 'home_panel_summary', name_dt, name FROM g WHERE feed = 'panel_backfill' AND ext = 'csv'
UNION ALL
SELECT feed, key, 'home_panel_summary', key_dt, flat FROM g WHERE feed = 'panel_current' AND ext = 'csv'
UNION ALL
SELECT feed, key, 'monthly_patterns', NULL, flat FROM g WHERE feed = 'monthly_patterns' AND name <> '_SUCCESS'
UNION ALL
SELECT feed, key, CASE ext WHEN 'csv.gz' THEN 'core_poi' ELSE 'brand_info' END, key_month,
       strftime(key_month, '%Y%m') || '-' || name
FROM g WHERE feed = 'core_places' AND ext IN ('csv.gz', 'csv') AND NOT starts_with(key, '2020/11/06/11/')
UNION ALL
SELECT feed, key, 'geo_supplement', CAST(last_modified AS DATE), name
FROM g WHERE feed = 'geo_supplement' AND ext = 'csv.gz'
"""

ROUTE_DELIVERIES = ROUTED


def _pending(where: str = "TRUE") -> str:
    return f"""
WITH r AS ({ROUTED}),
missing AS (
    SELECT * FROM r
    WHERE ({where}) AND NOT EXISTS (
        SELECT 1 FROM landed_objects l
        WHERE l.key = CASE WHEN r.dt IS NULL THEN r.table_name || '/' || r.target
                           ELSE r.table_name || '/dt=' || strftime(r.dt, '%Y-%m-%d') || '/' || r.target END)
)
SELECT src.feed AS feed, src.key AS key, table_name, dt, target
FROM (SELECT table_name, dt, target, min({{'key': key, 'feed': feed}}) AS src
      FROM missing GROUP BY table_name, dt, target)
"""


PENDING_DELIVERIES = _pending()
SYNC_WEEKLY_PATTERNS = _pending("feed IN ('weekly_backfill', 'weekly_current')")
SYNC_SOCIAL_DISTANCING = _pending("feed = 'social_distancing'")
SYNC_HOME_PANEL_SUMMARY = _pending("feed IN ('panel_backfill', 'panel_current')")
SYNC_MONTHLY_PATTERNS = _pending("feed = 'monthly_patterns'")
SYNC_CORE_POI = _pending("feed = 'core_places' AND table_name = 'core_poi'")
SYNC_BRAND_INFO = _pending("feed = 'core_places' AND table_name = 'brand_info'")
SYNC_GEO_SUPPLEMENT = _pending("feed = 'geo_supplement'")

REPAIR_PARTITIONS = r"""
SELECT DISTINCT regexp_extract(key, '^([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$', 1) AS table_name,
       CAST(regexp_extract(key, '^([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$', 2) AS DATE) AS dt
FROM landed_objects
WHERE regexp_matches(key, '^([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$')
"""
