"""User recipes: any SQL over the registered tables, published like a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Example recipe: weekly raw visits and reporting places per county of the place's block group.
COUNTY_WEEKLY_VISITS = """
SELECT substr(poi_cbg, 1, 5) AS county,
       CAST(substr(date_range_start, 1, 10) AS DATE) AS week_start,
       CAST(sum(raw_visit_counts) AS BIGINT) AS visits,
       count(DISTINCT safegraph_place_id) AS places
FROM weekly_patterns
WHERE poi_cbg IS NOT NULL
GROUP BY 1, 2
"""


def run_recipe(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
               args: dict | None = None) -> DataFrame:
    """Run SQL text over the given tables, exposed as temporary views under their names.

    ``args`` are bound as named parameters (``:name``) rather than pasted into the text. The
    views exist only while the query is analysed, so they never shadow catalog tables of the
    same names afterwards; the returned DataFrame keeps its resolved plan.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql, args=args) if args else spark.sql(sql)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
