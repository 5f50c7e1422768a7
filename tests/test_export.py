"""Report files round-trip: what is written reads back as the report's rows."""

import json
import os

from pyspark.sql import functions as F
from stormline.schema import ARCHIVE_SCHEMA, LEGACY_SCHEMA

ROOT = os.environ["TEST_DATA_DIR"]
TABLES = os.path.join(ROOT, "sf0.01")


def test_old_files_read_null_in_later_columns(spark, tmp_path):
    table = str(tmp_path / "archive")
    old = spark.createDataFrame([("S", "2020-01-01 00:00:00", 1.0, 0.0, 2.0, 0.0, 50.0, 10.0)], LEGACY_SCHEMA)
    old.withColumn("date", F.to_timestamp_ntz("date")).write.parquet(table + "/part=old")
    new = spark.createDataFrame([], ARCHIVE_SCHEMA)
    new.write.parquet(table + "/part=new")
    got = spark.read.schema(ARCHIVE_SCHEMA).parquet(table + "/part=old").collect()[0]
    assert got.temperature_2m == 1.0 and got.surface_pressure is None and got.shortwave_radiation is None
