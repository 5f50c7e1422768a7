"""Ingest jobs: payload checks and tabulation, insert-only loads, schema
migration and the merge of the old archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.schema import (
    ARCHIVE_COLUMNS,
    ARCHIVE_SCHEMA,
    LATER_MEASUREMENTS,
    MEASUREMENTS,
    PAYLOAD_VARIABLES,
    STATION,
    TABLE_SCHEMAS,
    TIME,
)
from stormline.sources import ingest, payloads
from stormline.sources.tables import read_archive, read_readings, read_table, table_path

LATER_FIELDS = [f for f in ARCHIVE_SCHEMA.fields if f.name in LATER_MEASUREMENTS]


def expand_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid landed response as one row per reading time, all variables kept."""
    rows = ingest.payload_readings(read_table(spark, tables_dir, "payloads"))
    return rows.select("payload_id", STATION, "fetched_at", TIME, *PAYLOAD_VARIABLES)


def payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses that fail a structural check or name an unknown station, with every reason."""
    return payloads.validation_failures(
        read_table(spark, tables_dir, "payloads"), read_table(spark, tables_dir, "stations")
    )


def conform_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tabulated payload columns each target table keeps, ignores or fills with NULL.

    Targets are taken by the column names their files hold, so a table that
    has not been migrated yet shows the later columns as ignored.
    """
    batch = expand_payloads(spark, tables_dir).drop("payload_id", "fetched_at").columns
    rows = []
    for target in ("hourly_weather", "legacy_hourly"):
        target_columns = spark.read.parquet(table_path(tables_dir, target)).columns
        rows += [(target, c, s) for c, s in ingest.conform_columns(batch, target_columns)]
    return spark.createDataFrame(rows, "target string, column_name string, status string")


def ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows that loading the landed responses inserts: unseen keys, earliest fetch wins."""
    return ingest.new_payload_readings(read_table(spark, tables_dir, "payloads"), read_archive(spark, tables_dir))


def dropped_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload readings for stored station hours whose measurements differ from the stored row."""
    readings = ingest.payload_readings(read_table(spark, tables_dir, "payloads"))
    stored = read_readings(spark, tables_dir)
    single = stored.groupBy(STATION, TIME).agg(
        F.count(F.lit(1)).alias("_copies"), F.min_by(F.struct(*MEASUREMENTS), F.lit(0)).alias("_s")
    ).where(F.col("_copies") == 1)
    joined = readings.join(single, [STATION, TIME])
    changed = F.array_compact(
        F.array(*[F.when(~F.col(m).eqNullSafe(F.col(f"_s.{m}")), F.lit(m)) for m in sorted(MEASUREMENTS)])
    )
    out = joined.withColumn("changed", changed).where(F.size("changed") > 0)
    return out.select(STATION, TIME, "payload_id", "fetched_at", "changed", F.size("changed").cast("int").alias("n_changed"))


def backfill_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings that gain measurements from landed responses, after filling."""
    landed = ingest.landed_values(read_table(spark, tables_dir, "payloads"))
    filled = ingest.fill_missing(ingest.lacks_values(read_readings(spark, tables_dir)), landed).where(F.size("filled") > 0)
    return filled.select(*ARCHIVE_COLUMNS, "filled")


def migrate_legacy_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old-schema archive with the five later measurement columns added as NULL."""
    legacy = ingest.stored_table(spark, table_path(tables_dir, "legacy_hourly"), TABLE_SCHEMAS["legacy_hourly"])
    migrated, _ = ingest.evolve_schema(legacy, LATER_FIELDS, order=[STATION, TIME, *MEASUREMENTS])
    return migrated


def migrate_stored_table(spark: SparkSession, path: str, staging_path: str) -> list[str]:
    """Widen the stored old-schema table at ``path`` and return the columns added.

    A table that has all columns is left alone.
    """
    stored = ingest.stored_table(spark, path, TABLE_SCHEMAS["legacy_hourly"])
    migrated, added = ingest.evolve_schema(stored, LATER_FIELDS, order=[STATION, TIME, *MEASUREMENTS])
    if added:
        ingest.replace_table(migrated, path, staging_path)
    return added


def merge_legacy_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old-archive readings the current archive lacks, parsed and conformed to its columns."""
    rows, _ = ingest.legacy_rows_to_load(read_table(spark, tables_dir, "legacy_hourly"), read_archive(spark, tables_dir))
    return rows.select(*ARCHIVE_COLUMNS)
