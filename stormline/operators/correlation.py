"""Pearson correlations: pairwise-complete matrices, lead correlations and
the cross-correlation function.

Matrices come from moments that each task gathers for all pairs at once.
Lead correlations come from the ``regr_sxx``, ``regr_syy`` and ``regr_sxy``
aggregates, which skip a row when either side is NULL (pairwise-complete)
and are numerically stable.  A correlation is NULL when either side is
constant, which is told by its extremes: merging partial aggregates can leave
a tiny sum of squares that is not 0.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormline.operators.series import number_rows, reading_order
from stormline.schema import MEASUREMENTS, STATION
from stormline.session import ship_package


def _corr(y: str, x: str) -> Column:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    varied = [F.max(F.when(both, F.col(side))) > F.min(F.when(both, F.col(side))) for side in (x, y)]
    corr = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(varied[0] & varied[1], corr)


#: What is kept of a pair's readings: count, means, centred sums and extremes.
MOMENTS = ["n", "mean_x", "mean_y", "xx", "yy", "xy", "low_x", "high_x", "low_y", "high_y"]


def pair_moments(values: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """MOMENTS of every pair of columns over the rows where both are present (NaN is missing)."""
    present = ~np.isnan(values)
    shift = np.where(present, values, 0).sum(0) / np.maximum(present.sum(0), 1)
    centred = np.where(present, values - shift, 0)
    known = present.astype(float)
    n, sums, squares, products = known.T @ known, centred.T @ known, (centred**2).T @ known, centred.T @ centred
    mean = sums / np.maximum(n, 1)
    spread = squares - sums * mean
    low, high = np.empty_like(n), np.empty_like(n)
    for other in range(values.shape[1]):
        both = present & present[:, [other]]
        low[:, other], high[:, other] = np.where(both, values, np.inf).min(0), np.where(both, values, -np.inf).max(0)
    x, y = (first, second), (second, first)
    cross = products[x] - sums[x] * mean[y]
    return [n[x], shift[first] + mean[x], shift[second] + mean[y], spread[x], spread[y], cross, low[x], high[x], low[y], high[y]]


def _moments(batches, keys: list[str], columns: list[str], first: np.ndarray, second: np.ndarray):
    """One row per run of rows with equal keys."""
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows, bool)
        changes[0] = True
        for key in keys:
            codes = batch[key].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            changes[1:] |= codes[1:] != codes[:-1]
        starts = np.flatnonzero(changes)
        values = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(float) for c in columns])
        found = [pair_moments(part, first, second) for part in np.split(values, starts[1:])]
        heads = batch.select(keys).take(pa.array(starts)) if keys else None
        arrays = [pa.array([moments[i] for moments in found], pa.list_(pa.float64())) for i in range(len(MOMENTS))]
        yield pa.RecordBatch.from_arrays([*(heads.columns if keys else []), *arrays], names=[*keys, *MOMENTS])


def pairwise_stats(readings: DataFrame, pairs: list[tuple[str, str]], keys: list[str]) -> DataFrame:
    """Per group and pair ``(a, b)``: rows where both are present and Pearson r over them.

    Tasks sort their rows by group and turn each run of them into the moments
    of all pairs by a few matrix products.  Only these moments are shuffled.
    They merge without loss of precision: the centred sums are moved to the
    common mean before they are added up.
    """
    ship_package(readings.sparkSession)
    columns = list(dict.fromkeys([c for pair in pairs for c in pair]))
    first, second = (np.array([columns.index(pair[side]) for pair in pairs]) for side in (0, 1))
    rows = readings.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    key_types = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[: len(keys)]]
    gather = partial(_moments, keys=keys, columns=columns, first=first, second=second)
    sorted_rows = rows.sortWithinPartitions(*keys) if keys else rows
    gathered = sorted_rows.mapInArrow(gather, ", ".join([*key_types, *(f"{m} array<double>" for m in MOMENTS)]))
    parts = gathered.select(*keys, F.posexplode(F.arrays_zip(*MOMENTS)).alias("_p", "_m")).select(*keys, "_p", "_m.*").where("n > 0")
    group = Window.partitionBy(*keys, "_p")
    for side in "xy":
        mean = F.sum(F.col("n") * F.col(f"mean_{side}")).over(group) / F.sum("n").over(group)
        parts = parts.withColumn(f"off_{side}", F.col(f"mean_{side}") - mean)

    def total(product: str) -> Column:
        a, b = product
        return F.sum(F.col(product) + F.col("n") * F.col(f"off_{a}") * F.col(f"off_{b}"))

    varied = (F.max("high_x") > F.min("low_x")) & (F.max("high_y") > F.min("low_y"))
    corr = F.try_divide(total("xy"), F.sqrt(total("xx")) * F.sqrt(total("yy")))
    stats = parts.groupBy(*keys, "_p").agg(F.sum("n").cast("long").alias("n_pairs"), F.when(varied, corr).alias("corr"))
    name = [F.get(F.array(*[F.lit(pair[side]) for pair in pairs]), F.col("_p")) for side in (0, 1)]
    return stats.select(*keys, name[0].alias("_a"), name[1].alias("_b"), "n_pairs", "corr")


def correlation_matrix(readings: DataFrame, columns: list[str] = MEASUREMENTS, keys: list[str] = (STATION,)) -> DataFrame:
    """Every ordered pair of ``columns``, diagonal included, with pair counts and Pearson r.

    Each unordered pair is aggregated once and mirrored; the diagonal is
    exactly 1 where defined (two or more distinct values).  A pair with no
    complete reading in a group has ``n_pairs`` 0 and NULL r.
    """
    keys = list(keys)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    stats = pairwise_stats(readings, pairs, keys)
    stats = stats.withColumn("corr", F.when(F.col("_a") == F.col("_b"), F.when(F.col("corr").isNotNull(), 1.0)).otherwise(F.col("corr")))
    mirrored = stats.unionByName(
        stats.where(F.col("_a") != F.col("_b")).select(*keys, F.col("_b").alias("_a"), F.col("_a").alias("_b"), "n_pairs", "corr")
    )
    grid = _grid(readings, keys, [(a, b) for a in columns for b in columns])
    out = grid.join(mirrored, [*keys, "_a", "_b"], "left")
    return out.select(
        *keys, F.col("_a").alias("col_a"), F.col("_b").alias("col_b"), F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), "corr"
    )


def _grid(readings: DataFrame, keys: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Every group crossed with every listed pair, so pairs without data still get a row."""
    groups = readings.select(*keys).dropDuplicates()
    arr = F.array(*[F.struct(F.lit(a).alias("_a"), F.lit(b).alias("_b")) for a, b in pairs])
    return groups.select(*keys, F.inline(arr))


def lower_triangle(readings: DataFrame, columns: list[str], keys: list[str] = (STATION,)) -> DataFrame:
    """Pearson r for each pair whose row variable comes later in ``columns`` than its column variable."""
    keys = list(keys)
    pairs = [(b, a) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    stats = pairwise_stats(readings, pairs, keys)
    out = _grid(readings, keys, pairs).join(stats, [*keys, "_a", "_b"], "left")
    return out.select(*keys, F.col("_a").alias("row_var"), F.col("_b").alias("col_var"), "corr")


def lead_correlation(
    readings: DataFrame, target: str = "temperature_2m", leads=(1, 24), columns: list[str] = MEASUREMENTS, block: int = 4096
) -> DataFrame:
    """Pearson r of each column ``k`` rows later against ``target`` now, per station and ``k``.

    ``k`` counts rows in time order (ties broken by the measurements), so
    gaps in time are ignored.  Numbered rows are cut into blocks, and the last
    rows of a block also precede the next one.  So every pair of rows meets in
    one block, and hardly any reading is sent twice.
    """
    block = max(block, *leads)
    numbered = number_rows(readings, reading_order(MEASUREMENTS)).select(STATION, "t", F.col(target).alias("_y"), F.array(*columns).alias("_v"))
    own = F.floor((F.col("t") - 1) / block)
    needed_next = (F.col("t") - 1) % block >= block - max(leads)
    blocks = numbered.withColumn("_block", F.explode(F.when(needed_next, F.array(own, own + 1)).otherwise(F.array(own))))
    order = Window.partitionBy(STATION, "_block").orderBy("t")
    before = F.array(*[F.struct(F.lit(k).alias("lead_rows"), F.lag("_y", k).over(order).alias("_y")) for k in leads])
    pairs = blocks.select(STATION, "_v", before.alias("_before"), (F.col("_block") == own).alias("_own")).where("_own")
    pairs = pairs.select(STATION, "_v", F.inline("_before")).where("_y is not null")
    # Unpivot the measurements by position and aggregate per (station, lead, column).
    long = pairs.select(
        STATION, "lead_rows", "_y", "_v", F.explode(F.sequence(F.lit(1), F.lit(len(columns)))).alias("_c")
    ).select(STATION, "lead_rows", "_c", "_y", F.element_at("_v", F.col("_c")).alias("_x"))
    stats = long.groupBy(STATION, "lead_rows", "_c").agg(
        F.regr_count("_x", "_y").alias("n_pairs"), _corr("_x", "_y").alias("corr")
    )
    names = F.array(*[F.lit(c) for c in columns])
    found = stats.select(
        STATION, "lead_rows", F.element_at(names, F.col("_c")).alias("column_name"), "n_pairs", "corr"
    )
    grid = readings.select(STATION).dropDuplicates().select(
        STATION,
        F.explode(F.array(*[F.lit(k) for k in leads])).alias("lead_rows"),
    ).select(STATION, "lead_rows", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    out = grid.join(found, [STATION, "lead_rows", "column_name"], "left")
    return out.select(
        STATION, F.col("lead_rows").cast("int"), "column_name", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), "corr"
    )


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _block_lag_sums(x_ext: pd.Series, y_block: pd.Series, max_lag: pd.Series) -> pd.Series:
    """For each block: sum over i of x_ext[i+k] * y_block[i], for k = 0..max_lag.

    Blocks are zero-padded into one array per Arrow batch, so all lags of all
    blocks come from a single sliding-window product.
    """
    if len(y_block) == 0:
        return pd.Series([], dtype=object)
    width = int(max_lag.iloc[0]) + 1
    ys = np.zeros((len(y_block), width))
    xs = np.zeros((len(y_block), 2 * width))
    for j, (xe, yb) in enumerate(zip(x_ext, y_block)):
        ys[j, : len(yb)] = yb
        xs[j, : len(xe)] = xe
    windows = np.lib.stride_tricks.sliding_window_view(xs, width, axis=1)[:, :width, :]
    sums = np.einsum("jki,ji->jk", windows, ys)
    return pd.Series(list(sums))


def cross_correlation(readings: DataFrame, x: str, y: str, max_lag: int = 96) -> DataFrame:
    """ccf(k) = sum_t (x[t+k]-mx)(y[t]-my) / (n sx sy) for k = 0..min(max_lag, n-1).

    Rows are numbered per station and cut into blocks of ``max_lag + 1``
    rows.  Every row is grouped with its own block and, as continuation,
    with the block before, so one grouping brings each block together with
    the rows its lags reach: each row crosses the shuffle twice whatever the
    number of lags, and no group exceeds two blocks.  ``sx`` and ``sy`` are population
    deviations; a constant side gives NULL.
    """
    ship_package(readings.sparkSession)
    block = max_lag + 1
    numbered = number_rows(readings, reading_order(MEASUREMENTS))
    stats = readings.groupBy(STATION).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
        ((F.max(x) > F.min(x)) & (F.max(y) > F.min(y))).alias("_varied"),
    )
    centred = numbered.join(stats, STATION).select(
        STATION,
        "t",
        (F.col(x) - F.col("_mx")).alias("_x"),
        (F.col(y) - F.col("_my")).alias("_y"),
        F.floor((F.col("t") - 1) / block).alias("_b"),
    )
    # Each row belongs to its own block and, as the continuation, to the one before.
    roles = F.array(
        F.struct(F.col("_b").alias("_blk"), F.lit(True).alias("_own")),
        F.struct((F.col("_b") - 1).alias("_blk"), F.lit(False).alias("_own")),
    )
    tagged = centred.select(STATION, "t", "_x", "_y", F.inline(roles)).where(F.col("_blk") >= 0)
    entry = F.struct("t", "_x", "_y")
    joined = tagged.groupBy(STATION, "_blk").agg(
        F.sort_array(F.collect_list(F.when(F.col("_own"), entry))).alias("_mine"),
        F.sort_array(F.collect_list(F.when(~F.col("_own"), F.struct("t", "_x")))).alias("_next"),
    ).where(F.size("_mine") > 0)
    joined = joined.select(STATION, F.col("_mine._x").alias("_xs"), F.col("_mine._y").alias("_ys"), F.col("_next._x").alias("_xn"))
    x_ext = F.concat(F.col("_xs"), F.col("_xn"))
    partial = joined.select(STATION, _block_lag_sums(x_ext, F.col("_ys"), F.lit(max_lag)).alias("_s"))
    per_lag = partial.select(STATION, F.posexplode("_s").alias("lag", "_v")).groupBy(STATION, "lag").agg(
        F.sum("_v").alias("_sum")
    )
    out = per_lag.join(stats, STATION).where(F.col("lag") <= F.col("_n") - 1)
    ccf = F.try_divide(F.col("_sum"), F.col("_n") * F.col("_sx") * F.col("_sy"))
    return out.select(STATION, F.col("lag").cast("int"), F.when(F.col("_varied"), ccf).alias("ccf"))


def lead_lag(readings: DataFrame, columns: list[str], target: str, max_lag: int = 48, block: int = 4096) -> DataFrame:
    """Cross-correlation of every column with ``target`` for lags from ``-max_lag`` to ``max_lag``.

    A positive lag sets later values of the column against the current target,
    a negative one earlier values.  Rows are numbered per station and cut into
    blocks; the first ``max_lag`` rows of a block also continue the block
    before, so every pair of rows meets in one group of bounded size.
    """
    ship_package(readings.sparkSession)
    names = [*columns, target]
    stats = readings.groupBy(STATION).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array(*[F.avg(c) for c in names]).alias("_mean"),
        F.array(*[F.when(F.max(c) > F.min(c), F.stddev_pop(c)) for c in names]).alias("_deviation"),
    )
    numbered = number_rows(readings, reading_order(MEASUREMENTS)).select(STATION, "t", F.array(*names).alias("_v"))
    own = F.floor((F.col("t") - 1) / block)
    continues = (own > 0) & ((F.col("t") - 1) % block < max_lag)
    centred = numbered.join(stats.select(STATION, "_mean"), STATION).select(
        STATION,
        "t",
        F.zip_with("_v", "_mean", lambda v, m: v - m).alias("v"),
        F.explode(F.when(continues, F.array(own, own - 1)).otherwise(F.array(own))).alias("block"),
    )

    def sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("t")
        values = np.stack(rows["v"].to_numpy())
        size = int(((rows["t"] - 1) // block == key[1]).sum())
        found = []
        for lag in range(min(max_lag, len(values) - 1) + 1):
            later = values[lag : lag + size]
            now = values[: len(later)]
            found.append((lag, later[:, :-1].T @ now[:, -1]))
            if lag:
                found.append((-lag, now[:, :-1].T @ later[:, -1]))
        return pd.DataFrame({STATION: key[0], "lag": [k for k, _ in found], "sums": [s for _, s in found]})

    partial = centred.groupBy(STATION, "block").applyInPandas(sums, f"{STATION} string, lag int, sums array<double>")
    total = partial.select(STATION, "lag", F.posexplode("sums").alias("c", "s")).groupBy(STATION, "lag", "c").agg(F.sum("s").alias("s"))
    deviation = F.get("_deviation", F.col("c")) * F.get("_deviation", F.lit(len(columns)))
    return total.join(stats.select(STATION, "_n", "_deviation"), STATION).select(
        STATION,
        F.get(F.array(*map(F.lit, columns)), F.col("c")).alias("column_name"),
        "lag",
        F.try_divide(F.col("s"), F.col("_n") * deviation).alias("ccf"),
    )
