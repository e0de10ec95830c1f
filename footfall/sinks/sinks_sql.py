"""Independent DuckDB SQL for what the published tables and archives read back as."""

from footfall.plans.trips_sql import (BACKFILL_WEEKLY_COUNTY_TRIPS, QUARTERS_2019_2020,
                                      STATE_EDGES, SPLIT)

# City state trips of 2019Q1-2020Q4, each quarter from its own deliveries, with its label.
PUBLISH_QUARTER = f"""
WITH {QUARTERS_2019_2020},
e AS ({STATE_EDGES})
SELECT strftime(day, '%G-%V') AS year_week, origin, destination, {SPLIT}, q.quarter
FROM e JOIN quarters q ON e.dt > q.first_day AND e.dt < q.last_day
GROUP BY q.quarter, 1, 2, 3
"""

READ_PUBLISHED_ARCHIVES = f"""
SELECT year_week, fips_county_origin, fips_county_destination, weekday_trips, weekend_trips,
       all_trips
FROM ({BACKFILL_WEEKLY_COUNTY_TRIPS})
"""
