"""Audits of the raw archive: missing values and per-station defects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.functions.cleaning import is_missing
from stormline.schema import MEASUREMENTS, STATION, TIME


def null_counts(archive: DataFrame) -> DataFrame:
    """Rows where each column is NULL or NaN, over all rows as stored; one row per column."""
    counts = []
    for f in archive.schema.fields:
        missing = is_missing(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name).isNull()
        counts.append(F.count_if(missing).alias(f.name))
    wide = archive.agg(F.count(F.lit(1)).alias("_n"), *counts)
    stacked = F.stack(
        F.lit(len(archive.columns)), *[x for c in archive.columns for x in (F.lit(c), F.col(f"`{c}`"))]
    )
    return wide.select(stacked.alias("column_name", "n_missing"), F.col("_n").alias("n_rows"))


def quality_report(archive: DataFrame, catalogue_ids: DataFrame) -> DataFrame:
    """Per station: undated rows, extra copies, conflicting keys, NaN cells and catalogue membership.

    Three aggregation levels, each with map-side partial aggregates: whole
    rows (copies), then ``(station, date)`` keys, then stations.
    """
    nan_cells = sum(F.when(F.isnan(m), 1).otherwise(0) for m in MEASUREMENTS)
    rows = archive.groupBy(STATION, TIME, *MEASUREMENTS).agg(F.count(F.lit(1)).alias("_copies"))
    rows = rows.withColumn("_nan", nan_cells * F.col("_copies"))
    keys = rows.groupBy(STATION, TIME).agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("_copies").alias("_rows"), F.sum("_nan").alias("_nan")
    )
    per_station = keys.groupBy(STATION).agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum(F.when(F.col(TIME).isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("n_undated"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("n_extra_copies"),
        F.count_if(F.col(TIME).isNotNull() & (F.col("_distinct") >= 2)).cast("long").alias("n_conflicting_keys"),
        F.sum("_nan").cast("long").alias("n_nan"),
        F.min(TIME).alias("first_date"),
        F.max(TIME).alias("last_date"),
    )
    known = catalogue_ids.select(F.col(STATION).alias("_known")).dropDuplicates()
    joined = per_station.join(known, per_station[STATION] == known["_known"], "left")
    return joined.select(
        STATION,
        "n_rows",
        "n_undated",
        "n_extra_copies",
        "n_conflicting_keys",
        "n_nan",
        F.col("_known").isNotNull().alias("in_catalogue"),
        "first_date",
        "last_date",
    )
