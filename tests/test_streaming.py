"""Streams reach the batch result, survive a stop and restart, and ignore repeats."""

import os
from pyspark.sql import functions as F

from stormline.plans import daily, explore
from stormline.schema import ARCHIVE_SCHEMA
from stormline.sources.tables import read_archive, read_table
from stormline.streaming import summaries
from stormline.streaming.common import run_until_caught_up
from tests.compare import _close

ROOT = os.environ["TEST_DATA_DIR"]
TABLES = os.path.join(ROOT, "sf0.01")


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r[:key]))


def same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(u, v, 1e-9) for u, v in zip(x, y)), (x, y)


def split_into_files(spark, df, folder, parts):
    """Land the rows as several files, in shuffled order, plus one file of repeats."""
    shuffled = df.withColumn("_part", (F.rand(7) * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


def land(spark, src_folders, landing, schema):
    for src in src_folders:
        spark.read.schema(schema).parquet(src).coalesce(1).write.mode("append").parquet(landing)


def test_daily_stream_restart_matches_batch(spark, tmp_path):
    archive = read_archive(spark, TABLES)
    parts = split_into_files(spark, archive, str(tmp_path / "src"), 4)
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    land(spark, parts[:2], landing, ARCHIVE_SCHEMA)
    run_until_caught_up(summaries.start_daily_stream(spark, landing, run, max_files_per_trigger=1))
    # stop, more files land (including a repeat of an earlier file), restart on the same checkpoint
    land(spark, parts[2:] + parts[:1], landing, ARCHIVE_SCHEMA)
    run_until_caught_up(summaries.start_daily_stream(spark, landing, run, max_files_per_trigger=1))
    got = summaries.current_daily(spark, run).select(daily.daily_summary(spark, TABLES).columns)
    same(rows(got, 2), rows(daily.daily_summary(spark, TABLES), 2))
    streaks = summaries.current_heatwave(spark, run).select(
        "station_id", "date", "flag_canicule", "jours_canicule_consecutifs"
    )
    expected = daily.daily_anomaly_heatwave(spark, TABLES).select(
        "station_id", "date", "flag_canicule", "jours_canicule_consecutifs"
    )
    same(rows(streaks, 2), rows(expected, 2))


def test_profile_stream_matches_batch(spark, tmp_path):
    archive = read_archive(spark, TABLES)
    parts = split_into_files(spark, archive, str(tmp_path / "src"), 3)
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    land(spark, parts + parts[1:2], landing, ARCHIVE_SCHEMA)
    run_until_caught_up(summaries.start_profile_stream(spark, landing, run, max_files_per_trigger=2))
    got = summaries.current_profile(spark, run)
    same(rows(got, 2), rows(explore.hourly_profile_report(spark, TABLES), 2))
