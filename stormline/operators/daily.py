"""Daily roll-ups, the gap-free calendar, climate normals and heatwave streaks.

Every series is keyed by station.  The hourly-to-daily aggregation shuffles
on ``(station, day)`` after a map-side partial aggregate, so a station that
holds a large share of the readings still spreads over many tasks.  Daily
tables are bounded by the calendar (one row per station and day), so the
per-station windows that follow never hold more than a station's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormline.functions.calendar import day_month
from stormline.functions.weather import anomaly, heatwave_flag
from stormline.schema import DAILY_SPEC, MEASUREMENTS, STATION, TIME

_AGGREGATES = {"max": F.max, "min": F.min, "avg": F.avg, "sum": F.sum}


def _day(ts: str = TIME):
    return F.to_date(F.col(ts))


def calendar_spine(daily: DataFrame, day: str = TIME) -> DataFrame:
    """Every day from each station's first to its last day."""
    span = daily.groupBy(STATION).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    return span.select(STATION, F.explode(F.sequence("_lo", "_hi")).alias(day))


def fill_calendar(daily: DataFrame, zero_columns: list[str] = (), day: str = TIME) -> DataFrame:
    """Give every day between a station's first and last day a row.

    Days without a row get NULL values, except ``zero_columns`` (sums), which
    read 0 as a sum over no values does.
    """
    filled = calendar_spine(daily, day).join(daily, [STATION, day], "left")
    if zero_columns:
        filled = filled.fillna(0.0, subset=list(zero_columns))
    return filled.select(daily.columns)


def summarize_days(readings: DataFrame, spec=DAILY_SPEC) -> DataFrame:
    """One row per station and calendar day, gaps included.

    ``spec`` lists ``(output, aggregate, measurement)``; measurements the
    frame lacks are skipped.  Sums read 0 on days without values.
    """
    aggs, zero = [], []
    for name, fn, src in spec:
        if src not in readings.columns:
            continue
        expr = _AGGREGATES[fn](src)
        if fn == "sum":
            expr = F.coalesce(expr, F.lit(0.0))
            zero.append(name)
        aggs.append(expr.alias(name))
    per_day = readings.groupBy(STATION, _day().alias(TIME)).agg(*aggs)
    return fill_calendar(per_day, zero)


def daily_means(readings: DataFrame, columns: list[str] = MEASUREMENTS) -> DataFrame:
    """Daily mean of every measurement, gap days included with NULL means."""
    present = [c for c in columns if c in readings.columns]
    per_day = readings.groupBy(STATION, _day().alias(TIME)).agg(*[F.avg(c).alias(c) for c in present])
    return fill_calendar(per_day)


def coverage(readings: DataFrame) -> DataFrame:
    """Span of each station's daily table and the number of days holding readings."""
    days = readings.select(STATION, _day().alias("_day")).dropDuplicates()
    return days.groupBy(STATION).agg(
        (F.datediff(F.max("_day"), F.min("_day")) + 1).cast("long").alias("n_days"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days_with_readings"),
    )


def missing_periods(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Each station's longest runs of days between opening and closing that ``days`` lacks.

    A station still open should have readings up to the last day of any
    station.  The day before the opening and the day after the end stand in as
    neighbours, so a run is the gap between two consecutive days.
    """
    latest = days.agg(F.max("day")).scalar()
    periods = stations.withColumn("_end", F.coalesce("closed_on", latest)).where(F.col("opened_on") <= F.col("_end"))
    inside = days.join(periods.select(STATION, "opened_on", "_end"), STATION).where(F.col("day").between(F.col("opened_on"), F.col("_end")))
    known = (
        inside.select(STATION, "day")
        .union(periods.select(STATION, F.date_sub("opened_on", 1)))
        .union(periods.select(STATION, F.date_add("_end", 1)))
    )
    following = F.lead("day").over(Window.partitionBy(STATION).orderBy("day"))
    gaps = known.withColumn("_next", following).where(F.datediff("_next", "day") > 1)
    runs = gaps.select(
        STATION,
        F.date_add("day", 1).alias("start_date"),
        F.date_sub("_next", 1).alias("end_date"),
        (F.datediff("_next", "day") - 1).cast("int").alias("n_days"),
    )
    return runs.join(periods.drop("_end"), STATION)


def climate_normals(daily: DataFrame, value: str = "temp_max") -> DataFrame:
    """Mean of ``value`` per station and ``MM-DD`` over all years, unsmoothed."""
    return daily.groupBy(STATION, day_month(TIME).alias("day_month")).agg(
        F.avg(value).alias("normale_climatologique")
    )


def with_normals(daily: DataFrame, value: str = "temp_max") -> DataFrame:
    """Attach each day's normal and the departure from it.

    The normal is a window average over ``(station, MM-DD)``: when the frame
    is already partitioned by station this needs a sort, not a shuffle or a
    join back.
    """
    md = Window.partitionBy(STATION, day_month(TIME))
    normal = F.avg(value).over(md)
    return daily.withColumn("normale_climatologique", normal).withColumn(
        "ecart_normale", anomaly(value, "normale_climatologique")
    )


def with_heatwave(daily: DataFrame) -> DataFrame:
    """Heatwave flag and the number of consecutive flagged days ending on each day.

    The calendar must be gap-free (see :func:`fill_calendar`): a day without
    readings has flag 0 and ends a run.
    """
    w = Window.partitionBy(STATION).orderBy(TIME).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = daily.withColumn("flag_canicule", heatwave_flag("temp_max", "temp_min"))
    last_calm = F.max(F.when(F.col("flag_canicule") == 0, F.col(TIME))).over(w)
    first_day = F.min(TIME).over(w)
    run_start_before = F.coalesce(last_calm, F.date_sub(first_day, 1))
    streak = F.when(F.col("flag_canicule") == 1, F.datediff(TIME, run_start_before)).otherwise(0)
    return flagged.withColumn("jours_canicule_consecutifs", streak.cast("long"))


def anomaly_heatwave(daily: DataFrame) -> DataFrame:
    """Per station and day: departure from normal and the running heatwave streak."""
    enriched = with_normals(with_heatwave(daily))
    return enriched.select(
        STATION,
        TIME,
        "temp_max",
        "temp_min",
        "normale_climatologique",
        "ecart_normale",
        "flag_canicule",
        "jours_canicule_consecutifs",
    )


def heatwave_episodes(streaks: DataFrame) -> DataFrame:
    """Maximal runs of flagged days, with their length and peak temperatures."""
    hot = streaks.where(F.col("flag_canicule") == 1).withColumn(
        "start_date", F.date_sub(TIME, F.col("jours_canicule_consecutifs").cast("int") - 1)
    )
    return hot.groupBy(STATION, "start_date").agg(
        F.max(TIME).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("temp_max").alias("max_temp_max"),
        F.max("temp_min").alias("max_temp_min"),
    )


def future_calendar(readings: DataFrame, periods: int = 100) -> DataFrame:
    """The ``periods`` days following each station's last reading day."""
    last = readings.groupBy(STATION).agg(F.max(_day()).alias("_last"))
    return last.select(
        STATION, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("horizon"), "_last"
    ).select(STATION, F.col("horizon").cast("int"), F.date_add("_last", F.col("horizon")).alias(TIME))
