"""Calendar parts, seasons and time parsing.

All times are UTC wall-clock values stored as ``timestamp_ntz``, so no
expression here depends on the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


# Text layout of stored times, ISO days and the day-of-year key of normals.
STORAGE_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyy-MM-dd"
DAY_MONTH_FORMAT = "MM-dd"

_STORAGE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Astronomical season labels and their first day as month*100 + day.
SPRING, SUMMER, AUTUMN, WINTER = "Printemps", "Été", "Automne", "Hiver"
SPRING_START, SUMMER_START, AUTUMN_START, WINTER_START = 320, 621, 922, 1221


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=_c(seconds))


def parse_time_text(text: Column | str, fmt: str = STORAGE_FORMAT) -> Column:
    """Parse stored time text; NULL when the text does not match ``fmt`` exactly."""
    t = _c(text)
    valid = t.rlike(_STORAGE_PATTERN) if fmt == STORAGE_FORMAT else F.lit(True)
    parsed = F.try_to_timestamp(t, F.lit(fmt))
    return F.when(valid & parsed.isNotNull(), F.to_timestamp_ntz(t, F.lit(fmt)))


def format_time(ts: Column | str, fmt: str = DAY_FORMAT) -> Column:
    """Format a time as text, by default an ISO day."""
    return F.date_format(_c(ts), fmt)


def day_month(ts: Column | str) -> Column:
    """The ``MM-DD`` key of a day; 02-29 is its own key."""
    return F.date_format(_c(ts), DAY_MONTH_FORMAT)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, weekday (Monday 0), month, day of year and year of a time."""
    t = _c(ts)
    return {
        "hour": F.hour(t),
        "weekday": F.weekday(t),
        "month": F.month(t),
        "day_of_year": F.dayofyear(t),
        "year": F.year(t),
    }


def cyclical(value: Column | str, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*value/period``, with no offset."""
    angle = _c(value).cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def _month_day(ts: Column) -> Column:
    return F.month(ts) * 100 + F.dayofmonth(ts)


def astronomical_season(ts: Column | str) -> Column:
    """Printemps from 20 March, Été from 21 June, Automne from 22 September, else Hiver."""
    md = _month_day(_c(ts))
    return (
        F.when(md.between(SPRING_START, SUMMER_START - 1), F.lit(SPRING))
        .when(md.between(SUMMER_START, AUTUMN_START - 1), F.lit(SUMMER))
        .when(md.between(AUTUMN_START, WINTER_START - 1), F.lit(AUTUMN))
        .otherwise(F.lit(WINTER))
    )


def season_year(ts: Column | str) -> Column:
    """Calendar year, plus one from 21 to 31 December (winter belongs to the next year)."""
    t = _c(ts)
    return F.year(t) + F.when(_month_day(t) >= WINTER_START, 1).otherwise(0)


def meteorological_season(ts: Column | str) -> Column:
    """1 for December to February, 2 spring, 3 summer, 4 September to November."""
    return F.floor((F.pmod(F.month(_c(ts)), F.lit(12)) + 3) / 3).cast("int")
