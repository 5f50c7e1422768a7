"""Row numbering of a station's readings without a per-station window.

A window partitioned by station alone would sort a whole station's history
in one task, and one station may hold a large share of the archive.  Here
rows are numbered within ``(station, day)`` windows, days are counted, and a
running sum over the (small) per-day counts gives each day its offset.  Row
``t`` of a station is then ``offset(day) + rank within day``, and rows ``k``
apart meet in blocks of consecutive numbers, which hash evenly whatever the
station sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormline.schema import STATION, TIME


def number_rows(df: DataFrame, order: list[Column], name: str = "t") -> DataFrame:
    """Add ``name`` = 1..n per station following ``order`` (which must start with time).

    One shuffle on ``(station, day)`` carries the rows; the rank within the
    day and the day's size come from windows on that partitioning, the
    running day offsets from a window over the small per-day table, which
    joins back on ``(station, day)`` without moving the rows again.
    """
    with_day = df.withColumn("_day", F.to_date(TIME))
    day = Window.partitionBy(STATION, "_day")
    ranked = with_day.withColumns(
        {"_rn": F.row_number().over(day.orderBy(*order)), "_n": F.count(F.lit(1)).over(day)}
    )
    days = ranked.groupBy(STATION, "_day").agg(F.max("_n").alias("_n"))
    before = Window.partitionBy(STATION).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(STATION, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ranked.join(offsets, [STATION, "_day"])
    return numbered.withColumn(name, (F.col("_off") + F.col("_rn")).cast("long")).drop("_day", "_rn", "_n", "_off")


def reading_order(measurements: list[str]) -> list[Column]:
    """Time first, ties broken by the measurements in table order, NULL first."""
    return [F.col(TIME).asc()] + [F.col(m).asc_nulls_first() for m in measurements]
