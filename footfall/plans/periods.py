"""Products computed for one delivery period, with the order they are published in."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import day_of, quarter_label
from footfall.operators.quarters import tag_quarters
from footfall.plans import panel, places, trips, visits
from footfall.sources.tables import Tables

Period = Callable[..., DataFrame]

# Deliveries that are already chosen by quarter need no further bounds.
ALL_TIME = (date(1970, 1, 1), date(9999, 12, 31))

# Period products: how to compute one period, and the published sort order.
PERIOD_PRODUCTS: dict[str, tuple[Period, list[str]]] = {
    "daily_nyc_poivisits": (
        lambda t, s, e, c, **k: visits.daily_nyc_poivisits(t.weekly_patterns, t.core_poi, s, e, closed=c, **k),
        ["date", "poi_cbg"]),
    "daily_borough_poivisits_by_sector": (
        lambda t, s, e, c, **k: visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, s, e, 2,
                                                           closed=c, **k),
        ["date", "borocode"]),
    "daily_borough_poivisits_by_subsector": (
        lambda t, s, e, c, **k: visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, s, e, 3,
                                                           closed=c, **k),
        ["date", "borocode"]),
    "daily_zip_poivisits_by_sector": (
        lambda t, s, e, c, **k: visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, s, e, 2,
                                                           by_zip=True, closed=c, **k),
        ["date", "borocode", "zipcode"]),
    "daily_zip_poivisits_by_subsector": (
        lambda t, s, e, c, **k: visits.daily_visits_by_industry(t.weekly_patterns, t.core_poi, s, e, 3,
                                                           by_zip=True, closed=c, **k),
        ["date", "borocode", "zipcode"]),
    "weekly_nyc_poivisits": (
        lambda t, s, e, c, **k: visits.weekly_nyc_poivisits(t.weekly_patterns, t.core_poi, s, e, closed=c, **k),
        ["year_week", "poi_cbg"]),
    "ops_weekly_nyc_poivisits": (
        lambda t, s, e, c, **k: visits.ops_weekly_nyc_poivisits(t.weekly_patterns, s, e, closed=c, **k),
        ["year_week", "poi_cbg"]),
    "weekly_nyc_poivisits_by_visitor_home_cbg": (
        lambda t, s, e, c, **k: visits.weekly_nyc_poivisits_by_visitor_home_cbg(t.weekly_patterns, s, e,
                                                                           closed=c, **k),
        []),
    "weekly_county_trips": (
        lambda t, s, e, c, **k: trips.weekly_county_trips(t.social_distancing, s, e, closed=c, **k),
        ["year_week", "fips_county_origin", "fips_county_destination"]),
    "weekly_state_trips": (
        lambda t, s, e, c, **k: trips.weekly_state_trips(t.social_distancing, s, e, closed=c, **k),
        ["year_week", "origin", "destination"]),
    "weekly_borough_trips": (
        lambda t, s, e, c, **k: trips.weekly_borough_trips(t.social_distancing, s, e, closed=c, **k),
        ["year_week", "origin_borough", "destination_borough"]),
    "zone_weekly_visits": (
        lambda t, s, e, c, **k: places.zone_weekly_visits(t.weekly_patterns, t.core_poi, t.zones, s, e,
                                                     closed=c, **k),
        ["zonename", "year_week"]),
}

# Products over all history whose rows have a day: how to compute them, that day, the sort order.
DATED_PRODUCTS: dict[str, tuple[Callable[[Tables], DataFrame], str, list[str]]] = {
    "weekly_nyc_summary": (lambda t: panel.weekly_nyc_summary(t.home_panel_summary), "date", ["date"]),
    "weekly_nyc_borough_summary": (
        lambda t: panel.weekly_nyc_borough_summary(t.home_panel_summary), "date", ["date", "fips_county"]),
    "device_counts_by_county": (
        lambda t: panel.device_counts_by_county_keyed(t.social_distancing), "date_range_start", []),
    "device_counts_by_state": (lambda t: panel.device_counts_by_state(t.social_distancing), "date", []),
}


class QuarterTables(Tables):
    """The tables of ``t`` with their deliveries of some quarters only, labelled ``quarter`` (strict bounds)."""

    def __init__(self, t: Tables, quarters: list[str]):
        super().__init__(t.spark, t.root, t.suffix)
        self.quarters = quarters

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        return tag_quarters(rows, self.quarters) if name in ("weekly_patterns", "social_distancing") else rows


def quarterly(t: Tables, product: str, quarters: list[str]) -> tuple[DataFrame, list[str]]:
    """A product's rows of each quarter with a ``quarter`` column, and the product's sort order.

    A period product is computed from each quarter's deliveries, all of them in one scan; the rows
    of a product over all history belong to the quarter of their day.
    """
    if product in PERIOD_PRODUCTS:
        compute, order = PERIOD_PRODUCTS[product]
        return compute(QuarterTables(t, quarters), *ALL_TIME, "both", extra_keys=("quarter",)), order
    compute, day, order = DATED_PRODUCTS[product]
    rows = compute(t).withColumn("quarter", quarter_label(day_of(day))).where(F.col("quarter").isin(quarters))
    return rows.drop("date_range_start"), order


def backfill(t: Tables, quarters: list[str], products: list[str]) -> Iterator[tuple[str, DataFrame, list[str]]]:
    """(name, rows with their quarter, sort order) of each period product for all the quarters.

    The four daily products by industry share one unpacking of the weekly rows.
    """
    family = [p for p in products if p in visits.DAILY_INDUSTRY_PRODUCTS]
    if len(family) > 1:
        tagged = QuarterTables(t, quarters)
        shared = visits.daily_industry_family(tagged.weekly_patterns, tagged.core_poi, *ALL_TIME, closed="both",
                                              extra_keys=("quarter",))
    for product in products:
        if len(family) > 1 and product in family:
            yield product, shared[product], PERIOD_PRODUCTS[product][1]
        else:
            yield product, *quarterly(t, product, quarters)
