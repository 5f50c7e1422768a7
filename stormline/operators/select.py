"""Column selection, ordering and top-k helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormline.schema import STATION, TIME


def rename_present(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that the frame holds; others are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop helper columns, ignoring absent ones."""
    return df.drop(*[c for c in columns if c in df.columns])


def complete_cases(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Rows with no NULL (or NaN) in ``subset``, or in any column."""
    cols = list(subset) if subset is not None else df.columns
    return df.dropna(subset=cols)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric columns, in frame order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def select_features(df: DataFrame, target: str, required: list[str] | None = None, optional: Iterable[str] = ()) -> list[str]:
    """Feature names: every numeric column but the target, or ``required`` plus the optional ones present."""
    if required is None:
        return numeric_columns(df, [target])
    return list(required) + [c for c in optional if c in df.columns and c not in required]


def number_in_time_order(df: DataFrame, ties: Iterable[str], name: str = "position") -> DataFrame:
    """Number each station's rows from 1 in time order, undated rows last.

    Rows are numbered within a day and shifted by the days before, so no task
    sorts a station's whole history.
    """
    day = F.to_date(TIME)
    counts = df.groupBy(F.col(STATION).alias("_s"), day.alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_s").orderBy(F.col("_d").asc_nulls_last())) - F.col("_n")
    within = Window.partitionBy(STATION, day).orderBy(F.col(TIME), *[F.col(c).asc_nulls_first() for c in ties])
    here = F.col(STATION).eqNullSafe(F.col("_s")) & day.eqNullSafe(F.col("_d"))
    joined = df.withColumn("_r", F.row_number().over(within)).join(counts.withColumn("_before", before), here)
    return joined.select(*df.columns, (F.col("_before") + F.col("_r")).alias(name))


def top_k(df: DataFrame, by: str, k: int, name: str, keys: Iterable[str] = (STATION,)) -> DataFrame:
    """The ``k`` rows with the highest ``by`` per group, ties broken by ``name``, ranked from 1."""
    w = Window.partitionBy(*keys).orderBy(F.col(by).desc(), F.col(name).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def trailing_period(df: DataFrame, as_of: str, days: int = 3650) -> DataFrame:
    """Rows whose calendar day lies from ``as_of - days`` to ``as_of``, both included.

    The bounds are written on the raw time column so the filter reaches the
    Parquet reader.
    """
    last = F.to_date(F.lit(as_of))
    lo = F.date_sub(last, days).cast("timestamp_ntz")
    hi = F.date_add(last, 1).cast("timestamp_ntz")
    return df.where((F.col(TIME) >= lo) & (F.col(TIME) < hi))
