"""Weather indicators derived from daily values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Heatwave thresholds in °C: day maximum and night minimum, both strict.
HEATWAVE_MAX = 33.0
HEATWAVE_MIN = 18.0
# Alert threshold in °C written into forecast reports.
ALERT_THRESHOLD = 35


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def thermal_amplitude(tmax: Column | str, tmin: Column | str) -> Column:
    """Daily maximum minus minimum."""
    return _c(tmax) - _c(tmin)


def anomaly(value: Column | str, normal: Column | str) -> Column:
    """Departure of a value from its climate normal."""
    return _c(value) - _c(normal)


def heatwave_flag(tmax: Column | str, tmin: Column | str, hi: float = HEATWAVE_MAX, lo: float = HEATWAVE_MIN) -> Column:
    """1 when both values are strictly above their thresholds; a missing value gives 0."""
    hot = (_c(tmax) > F.lit(hi)) & (_c(tmin) > F.lit(lo))
    return F.when(hot, 1).otherwise(0).cast("int")


def round_report(value: Column | str, digits: int = 1) -> Column:
    """Round for reports, ties to even."""
    return F.bround(_c(value), digits)
