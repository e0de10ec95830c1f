"""Geographic codes: block groups, counties, states and the study area around a city.

A census block group (CBG) code is 12 digits: county (5) + tract (6) + group (1). Its first
5 characters are the county FIPS code and its first 2 the state FIPS code. Codes are text and
keep their leading zeros.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StudyArea:
    """The city whose visits and trips are published, and the region around it."""

    # New York City's five counties: county FIPS code, borough abbreviation, borough code.
    boroughs: tuple[tuple[str, str, int], ...] = (
        ("36061", "MN", 1),
        ("36005", "BX", 2),
        ("36047", "BK", 3),
        ("36081", "QN", 4),
        ("36085", "SI", 5),
    )
    # Label that stands for the whole city where trips are summarised by state.
    city_label: str = "NYC"
    # State FIPS codes of the eight-state region around the city.
    region_states: tuple[str, ...] = ("36", "34", "09", "42", "25", "44", "50", "33")
    # Value of core_poi.region for places of the city's state.
    place_region: str = "NY"

    @property
    def city_counties(self) -> tuple[str, ...]:
        return tuple(code for code, _, _ in self.boroughs)


NYC = StudyArea()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starts_with_any(code: Column | str, prefixes: tuple[str, ...] | list[str]) -> Column:
    """True when the code starts with one of the prefixes; NULL for a NULL code.

    Written as OR-ed ``startswith`` so that Parquet scans receive it as a pushed filter.
    """
    code = _col(code)
    return reduce(lambda a, b: a | b, [code.startswith(p) for p in prefixes])


def county_of(code: Column | str) -> Column:
    """County FIPS code (first 5 characters) of a block group code."""
    return F.substring(_col(code), 1, 5)


def state_of(code: Column | str) -> Column:
    """State FIPS code (first 2 characters) of a block group or county code."""
    return F.substring(_col(code), 1, 2)


def in_city(code: Column | str, area: StudyArea = NYC) -> Column:
    return starts_with_any(code, area.city_counties)


def in_region(code: Column | str, area: StudyArea = NYC) -> Column:
    return starts_with_any(code, area.region_states)


def borough_of(county: Column | str, area: StudyArea = NYC) -> Column:
    """Borough abbreviation of a city county code, NULL elsewhere."""
    county = _col(county)
    expr = None
    for code, name, _ in area.boroughs:
        expr = (F.when(county == code, F.lit(name)) if expr is None
                else expr.when(county == code, F.lit(name)))
    return expr


def borocode_of(county: Column | str, area: StudyArea = NYC) -> Column:
    """Borough code (1-5) of a city county code, NULL elsewhere."""
    county = _col(county)
    expr = None
    for code, _, number in area.boroughs:
        expr = (F.when(county == code, F.lit(number)) if expr is None
                else expr.when(county == code, F.lit(number)))
    return expr


def state_or_city(code: Column | str, area: StudyArea = NYC) -> Column:
    """The city label for codes in a city county, otherwise the state code; NULL stays NULL."""
    code = _col(code)
    return F.when(in_city(code, area), F.lit(area.city_label)).otherwise(state_of(code))


def code_level(code: Column | str, width: int) -> Column:
    """Parent level of a hierarchical code, e.g. a 2-digit NAICS sector of a 6-digit code."""
    return F.substring(_col(code), 1, width)
