"""Streaming daily summary, heatwave state and hourly profile.

Readings arrive in any order, some late and some repeated.  Each stream
turns NaN into NULL, drops undated rows and de-duplicates whole rows in the
state store (a repeated reading is remembered and ignored, however late it
comes), then keeps running aggregates per key.  Aggregates are kept as sums
and counts, so a late reading updates its day or hour exactly.  The state
of both operators lives in the stream's checkpoint; a stop and restart
resumes from the last committed batch without loss or double counting.

Updated keys are appended per batch to a changelog; the current table is the
latest version of each key.  The daily view adds the days without readings
between a station's first and last day, as the batch summary does.  Each
batch also refreshes the heatwave flags and streaks of the stations it
touched, so the streak table is kept current as readings arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormline.functions.cleaning import nan_to_null
from stormline.operators.daily import fill_calendar, with_heatwave
from stormline.operators.profiles import PROFILE_COLUMNS
from stormline.schema import ARCHIVE_SCHEMA, DAILY_SPEC, MEASUREMENTS, STATION, TIME
from stormline.streaming.common import changelog_writer, latest_per_key, read_changelog, read_stream, run_until_caught_up

_SUM_SPEC = sorted({src for _, fn, src in DAILY_SPEC if fn in ("avg", "sum")})
_DAILY_STATE = T.StructType(
    [T.StructField(STATION, T.StringType()), T.StructField(TIME, T.DateType()),
     T.StructField("temp_max", T.DoubleType()), T.StructField("temp_min", T.DoubleType())]
    + [T.StructField(f"s_{c}", T.DoubleType()) for c in _SUM_SPEC]
    + [T.StructField(f"n_{c}", T.LongType()) for c in _SUM_SPEC]
)


def distinct_readings(stream: DataFrame) -> DataFrame:
    """Dated readings with NaN as NULL, each distinct row once however often it arrives."""
    return nan_to_null(stream, MEASUREMENTS).where(F.col(TIME).isNotNull()).dropDuplicates()


def daily_state(readings: DataFrame) -> DataFrame:
    """Per station and day: extremes of temperature and (sum, count) of every averaged or summed measurement."""
    aggs = [F.max("temperature_2m").alias("temp_max"), F.min("temperature_2m").alias("temp_min")]
    aggs += [F.sum(c).alias(f"s_{c}") for c in _SUM_SPEC] + [F.count(c).alias(f"n_{c}") for c in _SUM_SPEC]
    return readings.groupBy(STATION, F.to_date(TIME).alias(TIME)).agg(*aggs)


def daily_from_state(state: DataFrame) -> DataFrame:
    """The daily summary from the maintained per-day state, gap days included."""
    cols = {}
    for name, fn, src in DAILY_SPEC:
        if fn in ("max", "min"):
            cols[name] = F.col(name)
        elif fn == "avg":
            cols[name] = F.try_divide(F.col(f"s_{src}"), F.col(f"n_{src}"))
        else:
            cols[name] = F.coalesce(F.col(f"s_{src}"), F.lit(0.0))
    days = state.select(STATION, TIME, *[e.alias(n) for n, e in cols.items()])
    return fill_calendar(days, [n for n, fn, _ in DAILY_SPEC if fn == "sum"])


_HEATWAVE_COLUMNS = [STATION, TIME, "temp_max", "temp_min", "flag_canicule", "jours_canicule_consecutifs"]
_HEATWAVE_STATE = T.StructType(
    [T.StructField(STATION, T.StringType()), T.StructField(TIME, T.DateType()),
     T.StructField("temp_max", T.DoubleType()), T.StructField("temp_min", T.DoubleType()),
     T.StructField("flag_canicule", T.IntegerType()), T.StructField("jours_canicule_consecutifs", T.LongType())]
)


def daily_batch_writer(spark: SparkSession, run_dir: str):
    """``foreachBatch`` step: append the batch's changed days, then refresh the heatwave
    flags and streaks of the stations those days belong to.

    A late reading can change its day and every streak after it, so each
    touched station's streaks are recomputed over its whole (bounded) daily
    history from the state as of this batch, and appended under the same
    batch number.  A replayed batch rewrites both folders from the same state.
    """
    daily_dir, heat_dir = f"{run_dir}/daily", f"{run_dir}/heatwave"
    write_daily = changelog_writer(daily_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_daily(batch, batch_id)
        written = spark.read.schema(_DAILY_STATE).parquet(f"{daily_dir}/batch_id={batch_id}")
        touched = written.select(STATION).dropDuplicates()
        state = read_changelog(spark, daily_dir, _DAILY_STATE).where(F.col("batch_id") <= batch_id)
        current = latest_per_key(state.join(touched, STATION, "left_semi"), [STATION, TIME])
        streaks = with_heatwave(daily_from_state(current)).select(*_HEATWAVE_COLUMNS)
        streaks.write.mode("overwrite").parquet(f"{heat_dir}/batch_id={batch_id}")

    return write


def start_daily_stream(spark: SparkSession, source: str, run_dir: str, max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Start (or resume) the daily-state stream.

    Its changelogs are ``run_dir/daily`` (per-day state) and
    ``run_dir/heatwave`` (flags and streaks of the stations each batch touched).
    """
    readings = distinct_readings(read_stream(spark, source, ARCHIVE_SCHEMA, max_files_per_trigger))
    return (
        daily_state(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{run_dir}/checkpoint-daily")
        .foreachBatch(daily_batch_writer(spark, run_dir))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_daily(spark: SparkSession, run_dir: str) -> DataFrame:
    state = latest_per_key(read_changelog(spark, f"{run_dir}/daily", _DAILY_STATE), [STATION, TIME])
    return daily_from_state(state)


def streaming_daily_summary_job(spark: SparkSession, source: str, run_dir: str) -> DataFrame:
    run_until_caught_up(start_daily_stream(spark, source, run_dir))
    return current_daily(spark, run_dir).select(STATION, TIME, *[n for n, _, _ in DAILY_SPEC])


def current_heatwave(spark: SparkSession, run_dir: str) -> DataFrame:
    """The latest flag and streak of every station and day, as maintained by the stream."""
    changes = read_changelog(spark, f"{run_dir}/heatwave", _HEATWAVE_STATE)
    return latest_per_key(changes, [STATION, TIME]).select(*_HEATWAVE_COLUMNS)


def streaming_heatwave_job(spark: SparkSession, source: str, run_dir: str) -> DataFrame:
    run_until_caught_up(start_daily_stream(spark, source, run_dir))
    return current_heatwave(spark, run_dir)


_PROFILE_STATE = T.StructType(
    [T.StructField(STATION, T.StringType()), T.StructField("heure", T.IntegerType())]
    + [T.StructField(f"s_{n}", T.DoubleType()) for n in PROFILE_COLUMNS]
    + [T.StructField(f"n_{n}", T.LongType()) for n in PROFILE_COLUMNS]
)


def start_profile_stream(spark: SparkSession, source: str, run_dir: str, max_files_per_trigger: int | None = None, trigger: dict | None = None):
    readings = distinct_readings(read_stream(spark, source, ARCHIVE_SCHEMA, max_files_per_trigger))
    aggs = [F.sum(src).alias(f"s_{n}") for n, src in PROFILE_COLUMNS.items()]
    aggs += [F.count(src).alias(f"n_{n}") for n, src in PROFILE_COLUMNS.items()]
    state = readings.groupBy(STATION, F.hour(TIME).cast("int").alias("heure")).agg(*aggs)
    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{run_dir}/checkpoint-profile")
        .foreachBatch(changelog_writer(f"{run_dir}/profile"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_profile(spark: SparkSession, run_dir: str) -> DataFrame:
    state = latest_per_key(read_changelog(spark, f"{run_dir}/profile", _PROFILE_STATE), [STATION, "heure"])
    return state.select(
        STATION, "heure", *[F.try_divide(F.col(f"s_{n}"), F.col(f"n_{n}")).alias(n) for n in PROFILE_COLUMNS]
    )


def streaming_hourly_profile_job(spark: SparkSession, source: str, run_dir: str) -> DataFrame:
    run_until_caught_up(start_profile_stream(spark, source, run_dir))
    return current_profile(spark, run_dir)
