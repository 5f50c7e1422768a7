"""Distribution summaries: box statistics, kernel densities and approximate quantiles.

Exact statistics first collapse a group's readings to its distinct values
with their counts (a map-side partial aggregate), so the work after the
shuffle grows with the number of distinct values, not with the readings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.schema import STATION


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct non-NULL values per group with their multiplicity."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))


def box_statistics(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """n, min, quartiles (linear interpolation), max and 1.5-IQR whiskers per group."""
    counts = value_counts(df, keys, value)
    quart = counts.groupBy(*keys).agg(
        F.sum("_cnt").cast("long").alias("n"),
        F.min(value).alias("min"),
        F.percentile(value, [0.25, 0.5, 0.75], F.col("_cnt")).alias("_q"),
        F.max(value).alias("max"),
    )
    quart = quart.select(
        *keys, "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    whiskers = counts.join(quart, keys).groupBy(*keys).agg(
        F.min(F.when(F.col(value) >= lo_fence, F.col(value))).alias("whisker_low"),
        F.max(F.when(F.col(value) <= hi_fence, F.col(value))).alias("whisker_high"),
    )
    return quart.join(whiskers, keys)


def gaussian_kde(df: DataFrame, keys: list[str], value: str, grid: int = 100) -> DataFrame:
    """Gaussian kernel density on ``grid`` points from ``min - 2h`` to ``max + 2h``.

    Bandwidth ``h = s * n^(-1/5)`` (Scott) with the sample deviation ``s``.
    Groups with fewer than two values or no spread give no rows.
    """
    stats = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp(value).alias("_s"),
            F.min(value).alias("_lo"),
            F.max(value).alias("_hi"),
        )
        .where((F.col("_n") >= 2) & (F.col("_lo") < F.col("_hi")))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2)))
    )
    points = stats.select(
        *keys, "_n", "_h", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point")
    )
    start = F.col("_lo") - 2 * F.col("_h")
    step = (F.col("_hi") + 2 * F.col("_h") - start) / F.lit(grid - 1)
    points = points.withColumn("x", start + step * F.col("point"))
    counts = value_counts(df, keys, value)
    pairs = points.join(counts, keys)
    z = (F.col("x") - F.col(value)) / F.col("_h")
    kernel = F.col("_cnt") * F.exp(-0.5 * z * z)
    dens = pairs.groupBy(*keys, "point", "x", "_n", "_h").agg(F.sum(kernel).alias("_k"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return dens.select(*keys, F.col("point").cast("int"), "x", (F.col("_k") / norm).alias("density"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with a rank error of at most ``n / accuracy``, in bounded memory."""
    q = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n_values"), F.percentile_approx(value, probs, accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return q.select(*keys, "n_values", F.inline(pairs))


def hourly_approx_median(df: DataFrame, value: str, hour_col: str, accuracy: int = 10000) -> DataFrame:
    q = df.where(F.col(value).isNotNull()).groupBy(STATION, hour_col).agg(
        F.count(value).alias("n_values"), F.percentile_approx(value, 0.5, accuracy).alias("median_approx")
    )
    return q
