"""Meteorological seasons and their metric windows.

Spring is March-May, summer June-August, autumn September-November and
winter December-February, with December counted in the following year.
A season's metric window runs from its first day (inclusive) to its last
calendar day (exclusive): the last day is deliberately left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASONS = ("spring", "summer", "autumn", "winter")
# first month of each season
SEASON_START_MONTH = {"spring": 3, "summer": 6, "autumn": 9, "winter": 12}
TEMPERATURE_YEARS = (2022, 2023, 2024, 2025)


def season_of(d: Column) -> Column:
    m = F.month(d)
    return (F.when(m.isin(3, 4, 5), F.lit("spring")).when(m.isin(6, 7, 8), F.lit("summer"))
            .when(m.isin(9, 10, 11), F.lit("autumn")).otherwise(F.lit("winter")))


def season_year_of(d: Column) -> Column:
    return F.when(F.month(d) == 12, F.year(d) + 1).otherwise(F.year(d))


def window_start(year: Column, season: Column) -> Column:
    start_month = (F.when(season == "spring", F.lit(3)).when(season == "summer", F.lit(6))
                   .when(season == "autumn", F.lit(9)).when(season == "winter", F.lit(12)))
    start_year = F.when(season == "winter", year - 1).otherwise(year)
    return F.make_date(start_year, start_month, F.lit(1))


def window_end(year: Column, season: Column) -> Column:
    """Last calendar day of the season: the exclusive end of its window."""
    return F.last_day(F.add_months(window_start(year, season), 2))


def in_window(d: Column) -> Column:
    """False exactly when the date is its season's last calendar day."""
    return d != window_end(season_year_of(d), season_of(d))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
