"""Independent DuckDB SQL for the visit products, over tables registered as views by name.

Each statement restates a product's definition without the Spark plan's shortcuts (no partial
sums before the place join), over the whole delivery history that the registered jobs use. The
tests run both sides on the same Parquet tables and compare the rows.
"""

# City counties of New York City.
CITY = "('36061', '36005', '36047', '36081', '36085')"
# Whole delivery history, as the registered jobs use it.
PERIOD = "dt > DATE '1970-01-01' AND dt < DATE '9999-12-31'"

BOROUGH = ("CASE substr(poi_cbg, 1, 5) WHEN '36061' THEN 'MN' WHEN '36005' THEN 'BX' "
           "WHEN '36047' THEN 'BK' WHEN '36081' THEN 'QN' WHEN '36085' THEN 'SI' END")
BOROCODE = ("CASE substr(poi_cbg, 1, 5) WHEN '36061' THEN 1 WHEN '36005' THEN 2 "
            "WHEN '36047' THEN 3 WHEN '36081' THEN 4 WHEN '36085' THEN 5 END")


def _json_array(column: str) -> str:
    return (f"CASE WHEN json_valid({column}) AND json_type({column}::JSON) = 'ARRAY' "
            f"THEN from_json({column}, '[\"VARCHAR\"]') END")


# Unpacks visits_by_day of the city rows of one period into (row columns, date, visits).
CITY_DAYS = f"""
city AS (
    SELECT *, {_json_array('visits_by_day')} AS arr
    FROM weekly_patterns
    WHERE {PERIOD} AND substr(poi_cbg, 1, 5) IN {CITY}
),
days AS (
    SELECT *, CAST(substr(date_range_start, 1, 10) AS DATE) + CAST(i - 1 AS INTEGER) AS date,
           TRY_CAST(arr[i] AS BIGINT) AS visits
    FROM (SELECT *, unnest(generate_series(1, len(arr))) AS i FROM city)
)"""

NEWEST_NY_PLACES = ("FROM core_poi WHERE dt = (SELECT max(dt) FROM core_poi) AND region = 'NY'")


DAILY_NYC_POIVISITS = f"""
WITH {CITY_DAYS},
places AS (
    SELECT DISTINCT safegraph_place_id, naics_code, street_address, latitude, longitude
    {NEWEST_NY_PLACES}
)
SELECT d.date, d.location_name AS poi, p.street_address AS address, d.poi_cbg, p.naics_code,
       d.visits, p.latitude, p.longitude
FROM days d LEFT JOIN places p USING (safegraph_place_id)
"""


def _daily_by_industry(width: int, name: str, by_zip: bool) -> str:
    zip_col = "postal_code AS zipcode, " if by_zip else ""
    return f"""
WITH {CITY_DAYS},
places AS (
    SELECT DISTINCT safegraph_place_id, naics_code, top_category, sub_category
    {NEWEST_NY_PLACES}
)
SELECT date, {BOROUGH} AS borough, {BOROCODE} AS borocode, {zip_col}
       substr(poi_cbg, 1, 5) AS fips_county, substr(p.naics_code, 1, {width}) AS {name},
       CAST(sum(visits) AS BIGINT) AS total_visits
FROM days d LEFT JOIN places p USING (safegraph_place_id)
GROUP BY ALL
"""


DAILY_BOROUGH_POIVISITS_BY_SECTOR = _daily_by_industry(2, "sector", False)
DAILY_BOROUGH_POIVISITS_BY_SUBSECTOR = _daily_by_industry(3, "subsector", False)
DAILY_ZIP_POIVISITS_BY_SECTOR = _daily_by_industry(2, "sector", True)
DAILY_ZIP_POIVISITS_BY_SUBSECTOR = _daily_by_industry(3, "subsector", True)

WEEKLY_NYC_POIVISITS = f"""
WITH {CITY_DAYS},
places AS (
    SELECT DISTINCT safegraph_place_id, naics_code, street_address, latitude, longitude
    {NEWEST_NY_PLACES}
)
SELECT strftime(date, '%G-%V') AS year_week, d.location_name AS poi,
       p.street_address AS address, d.poi_cbg, p.naics_code,
       CAST(sum(CASE WHEN isodow(date) NOT IN (6, 7) THEN visits END) AS BIGINT) AS visits_weekday,
       CAST(sum(CASE WHEN isodow(date) IN (6, 7) THEN visits END) AS BIGINT) AS visits_weekend,
       CAST(sum(visits) AS BIGINT) AS visits_total,
       p.latitude, p.longitude
FROM days d LEFT JOIN places p USING (safegraph_place_id)
GROUP BY year_week, poi, address, d.poi_cbg, p.naics_code, p.latitude, p.longitude
"""


def _extreme(fn: str, column: str) -> str:
    return (f"(SELECT {fn}(TRY_CAST(x AS BIGINT)) FROM unnest({_json_array(column)}) AS u(x))")


OPS_WEEKLY_NYC_POIVISITS = f"""
WITH {CITY_DAYS}
SELECT safegraph_place_id, strftime(date, '%G-%V') AS year_week, location_name AS poi, poi_cbg,
       CAST(sum(CASE WHEN isodow(date) NOT IN (6, 7) THEN visits END) AS BIGINT) AS visits_weekday,
       CAST(sum(CASE WHEN isodow(date) IN (6, 7) THEN visits END) AS BIGINT) AS visits_weekend,
       CAST(sum(visits) AS BIGINT) AS visits_total,
       raw_visitor_counts AS visitors_total,
       {_extreme('max', 'visits_by_day')} AS max_visits_per_day,
       {_extreme('min', 'visits_by_day')} AS min_visits_per_day,
       {_extreme('max', 'visits_by_each_hour')} AS max_visits_per_hour,
       {_extreme('min', 'visits_by_each_hour')} AS min_visits_per_hour,
       median_dwell
FROM days
GROUP BY safegraph_place_id, year_week, poi, poi_cbg, visitors_total, max_visits_per_day,
         min_visits_per_day, max_visits_per_hour, min_visits_per_hour, median_dwell
"""


def _json_object_entries(source: str, column: str, keep: str, where: str = "TRUE") -> str:
    """Rows (keep columns, k, v) for each entry of a JSON object column; v is the value's text."""
    return f"""
SELECT {keep}, k, json_extract_string({column}, '$."' || k || '"') AS v
FROM (SELECT *, unnest(json_keys({column})) AS k
      FROM {source}
      WHERE {where} AND json_valid({column}) AND json_type({column}::JSON) = 'OBJECT')"""


WEEKLY_NYC_POIVISITS_BY_VISITOR_HOME_CBG = f"""
SELECT strftime(CAST(substr(date_range_start, 1, 10) AS DATE), '%G-%V') AS year_week,
       location_name AS poi, poi_cbg, k AS visitor_home_cbg, TRY_CAST(v AS BIGINT) AS visits
FROM ({_json_object_entries('weekly_patterns', 'visitor_home_cbgs',
                            'location_name, poi_cbg, date_range_start',
                            PERIOD + ' AND substr(poi_cbg, 1, 5) IN ' + CITY)})
"""

DAILY_PLACE_VISITS = f"""
SELECT safegraph_place_id, poi_cbg, dt,
       CAST(substr(date_range_start, 1, 10) AS DATE) + CAST(i - 1 AS INTEGER) AS date,
       TRY_CAST(arr[i] AS BIGINT) AS visits
FROM (SELECT *, unnest(generate_series(1, len(arr))) AS i
      FROM (SELECT *, {_json_array('visits_by_day')} AS arr FROM weekly_patterns))
"""

HOURLY_PLACE_VISITS = f"""
SELECT safegraph_place_id, dt,
       CAST(CAST(substr(date_range_start, 1, 10) AS DATE) AS TIMESTAMP)
           + to_hours(CAST(i - 1 AS BIGINT)) AS hour_start,
       TRY_CAST(arr[i] AS BIGINT) AS visits
FROM (SELECT *, unnest(generate_series(1, len(arr))) AS i
      FROM (SELECT *, {_json_array('visits_by_each_hour')} AS arr FROM weekly_patterns))
"""

VISITOR_HOME_FLOWS = f"""
SELECT safegraph_place_id, poi_cbg, CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start,
       k AS visitor_home_cbg, TRY_CAST(v AS BIGINT) AS visitors
FROM ({_json_object_entries('weekly_patterns', 'visitor_home_cbgs',
                            'safegraph_place_id, poi_cbg, date_range_start')})
"""


# Quarters 2019Q1 to 2020Q3, each from its own deliveries (first day < dt < last day).
BACKFILL_DAILY_BOROUGH_VISITS = f"""
WITH quarters(quarter, first_day, last_day) AS (VALUES
    ('2019Q1', DATE '2019-01-01', DATE '2019-03-31'),
    ('2019Q2', DATE '2019-04-01', DATE '2019-06-30'),
    ('2019Q3', DATE '2019-07-01', DATE '2019-09-30'),
    ('2019Q4', DATE '2019-10-01', DATE '2019-12-31'),
    ('2020Q1', DATE '2020-01-01', DATE '2020-03-31'),
    ('2020Q2', DATE '2020-04-01', DATE '2020-06-30'),
    ('2020Q3', DATE '2020-07-01', DATE '2020-09-30')),
{CITY_DAYS},
places AS (
    SELECT DISTINCT safegraph_place_id, naics_code, top_category, sub_category
    {NEWEST_NY_PLACES}
)
SELECT q.quarter, date, {BOROUGH} AS borough, {BOROCODE} AS borocode,
       substr(poi_cbg, 1, 5) AS fips_county, substr(p.naics_code, 1, 2) AS sector,
       CAST(sum(visits) AS BIGINT) AS total_visits
FROM days d JOIN quarters q ON d.dt > q.first_day AND d.dt < q.last_day
LEFT JOIN places p USING (safegraph_place_id)
GROUP BY ALL
"""

BOROUGH_VISITOR_HOME_SHARE = f"""
WITH f AS (
    SELECT strftime(CAST(substr(date_range_start, 1, 10) AS DATE), '%G-%V') AS year_week,
           substr(poi_cbg, 1, 5) AS fips_county, k, TRY_CAST(v AS BIGINT) AS visitors
    FROM ({_json_object_entries('weekly_patterns', 'visitor_home_cbgs',
                                'poi_cbg, date_range_start',
                                PERIOD + ' AND substr(poi_cbg, 1, 5) IN ' + CITY)})
),
s AS (
    SELECT year_week, fips_county,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(CASE WHEN substr(k, 1, 5) = fips_county THEN visitors END), 0) AS BIGINT)
               AS same_borough,
           CAST(coalesce(sum(CASE WHEN substr(k, 1, 5) IN {CITY} AND substr(k, 1, 5) <> fips_county
                                  THEN visitors END), 0) AS BIGINT) AS other_boroughs,
           CAST(coalesce(sum(CASE WHEN substr(k, 1, 5) NOT IN {CITY} THEN visitors END), 0) AS BIGINT)
               AS outside_city
    FROM f GROUP BY 1, 2
)
SELECT year_week,
       CASE fips_county WHEN '36061' THEN 'MN' WHEN '36005' THEN 'BX' WHEN '36047' THEN 'BK'
                        WHEN '36081' THEN 'QN' WHEN '36085' THEN 'SI' END AS borough,
       fips_county, visitors, same_borough, other_boroughs, outside_city,
       CASE WHEN visitors > 0 THEN CAST(same_borough AS DOUBLE) / visitors END AS same_borough_share
FROM s
"""
