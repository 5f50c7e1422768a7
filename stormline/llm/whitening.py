"""Whitening of embeddings by components found from an exact characteristic polynomial.

Embeddings are taken as whole numbers of a fixed step, so that their scatter
matrix is an exact integer matrix, whatever the order in which tasks add it
up.  Everything that follows works on that matrix, whose size is the square
of the dimension and does not grow with the number of vectors:

1. The characteristic polynomial is computed modulo many primes, each by
   reduction to Hessenberg form, and put together by Chinese remaindering.
   The primes are spread over tasks.
2. All roots are real, so the sign changes of the polynomial shifted by a
   count its roots above a exactly (Descartes).  Bisection on that count
   isolates the largest roots to as many digits as wanted.
3. Inverse iteration with long integers finds the null space at each root,
   and with it the components.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.common import write_once
from stormline.session import ship_package

#: Steps per unit: entry c becomes floor(STEPS * c).
STEPS = 1024
#: Partial sums travel as digits of this many bits, which Spark adds up as longs.
DIGIT_BITS, DIGITS = 40, 5
#: Binary places of eigenvalues after the point, and of components.
ROOT_BITS, VECTOR_BITS = 64, 192
ROWS_AT_ONCE = 1024


def whole_numbers(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a column, by dimension: their row numbers and a matrix of integers.

    Null vectors and those with null or non-finite entries are left out.
    Entries too large for a 64-bit integer take its limit.
    """
    vectors = column.cast(pa.large_list(pa.float64()))
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)  # a null entry becomes NaN
    starts = np.cumsum(sizes) - sizes
    found = []
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = values[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(matrix).all(axis=1)
        steps = np.floor(matrix[usable] * STEPS)
        limit = 2.0**63
        whole = np.where(np.abs(steps) < limit, steps, 0).astype(np.int64)
        whole[steps >= limit], whole[steps <= -limit] = np.iinfo(np.int64).max, np.iinfo(np.int64).min
        found.append((rows[usable], whole))
    return found


def _products(x: np.ndarray) -> np.ndarray:
    """The exact sum of outer products of the rows, which start with a 1 to give count and sums too."""
    x = np.column_stack((np.ones(len(x), np.int64), x))
    if len(x) * float(np.abs(x.astype(float)).max()) ** 2 < 2.0**53:  # doubles hold every partial sum
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def _scatter(batches):
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, whole in whole_numbers(batch["embedding"]):
            for start in range(0, len(whole), ROWS_AT_ONCE):
                part = _products(whole[start : start + ROWS_AT_ONCE])
                totals[whole.shape[1]] = totals.get(whole.shape[1], 0) + part
    for size, total in totals.items():
        flat = total[np.triu_indices(size + 1)]
        digits = [(flat >> (DIGIT_BITS * i)) & ((1 << DIGIT_BITS) - 1) for i in range(DIGITS - 1)]
        digits.append(flat >> (DIGIT_BITS * (DIGITS - 1)))
        columns = [np.full(len(flat), size), np.arange(len(flat)), *digits]
        names = ["size", "entry", *(f"d{i}" for i in range(DIGITS))]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)


def scatter_matrix(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, integer sums and n² times the covariance, all exact.

    Where vectors differ in dimension, those of the most frequent one count.
    Only sums reach the driver: about half the square of the dimension.
    """
    ship_package(vectors.sparkSession)
    names = [f"d{i}" for i in range(DIGITS)]
    partial_sums = vectors.select("embedding").mapInArrow(_scatter, "size long, entry long, " + ", ".join(f"{d} long" for d in names))
    rows = partial_sums.groupBy("size", "entry").agg(*(F.sum(d).alias(d) for d in names)).collect()
    entries = {(r.size, r.entry): sum(r[d] << (DIGIT_BITS * i) for i, d in enumerate(names)) for r in rows}
    if not entries:
        return 0, np.empty(0, object), np.empty((0, 0), object)
    size = max((n, size) for (size, entry), n in entries.items() if entry == 0)[1]
    full = np.empty((size + 1, size + 1), object)
    for k, (i, j) in enumerate(zip(*np.triu_indices(size + 1), strict=True)):
        full[i, j] = full[j, i] = entries[size, k]
    n, sums = full[0, 0], full[0, 1:]
    return n, sums, n * full[1:, 1:] - np.outer(sums, sums)


def is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 2**32."""
    if any(n % p == 0 for p in (2, 3, 5, 7)):
        return n in (2, 3, 5, 7)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x in (1, n - 1):
            continue
        if not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, lowest first, of the characteristic polynomial modulo a prime below 2**31."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for j in range(size - 2):
        below = np.flatnonzero(h[j + 1 :, j])
        if not len(below):
            continue
        pivot = j + 1 + below[0]
        h[[j + 1, pivot]] = h[[pivot, j + 1]]
        h[:, [j + 1, pivot]] = h[:, [pivot, j + 1]]
        factors = h[j + 2 :, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2 :] = (h[j + 2 :] - factors[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2 :] * factors % p).sum(axis=1)) % p
    minors = np.zeros((size + 1, size + 1), np.int64)  # row k: polynomial of the leading k by k block
    minors[0, 0] = 1
    for k in range(1, size + 1):
        minors[k, 1:] = minors[k - 1, :-1]
        path, weights = 1, np.empty(k, np.int64)
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * path % p
            path = path * int(h[i, i - 1]) % p if i else 0
        minors[k] = (minors[k] - (weights[:, None] * minors[:k] % p).sum(axis=0)) % p
    return minors[size]


def _polynomials(batches, matrix: np.ndarray):
    for batch in batches:
        primes = batch["prime"].to_pylist()
        rows = [polynomial_modulo(matrix, p).tolist() for p in primes]
        yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(rows, pa.list_(pa.int64()))], names=["prime", "residues"])


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact integer coefficients, lowest first, for a positive semidefinite integer matrix.

    No coefficient exceeds the product of (1 + eigenvalue), which the trace
    bounds; that decides how many primes are needed.
    """
    size = len(matrix)
    limit = 2 * (1 + -(-int(np.trace(matrix)) // size)) ** size
    primes, product = [], 1
    for p in filter(is_prime, count((1 << 31) - 1, -2)):
        primes.append((p,))
        product *= p
        if product > limit:
            break
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame(spark.sparkContext.parallelize(primes, tasks), "prime long")
    found = dealt.mapInArrow(partial(_polynomials, matrix=matrix), "prime long, residues array<long>").collect()
    totals = [0] * (size + 1)
    for row in found:
        others = product // row.prime
        unit = others * pow(others, -1, row.prime)
        totals = [t + r * unit for t, r in zip(totals, row.residues, strict=True)]
    return [t - product if (t := total % product) > product // 2 else t for total in totals]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots of a polynomial with only real roots are greater than ``a``, with multiplicity."""
    c = list(polynomial)
    for start in range(len(c) - 1):
        for i in range(len(c) - 2, start - 1, -1):
            c[i] += a * c[i + 1]
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in pairwise(signs))


def largest_roots(polynomial: list[int], wanted: int) -> list[int]:
    """The largest positive roots in falling order, times 2**ROOT_BITS and to at least 80 binary digits or one unit."""
    size = len(polynomial) - 1
    zeros = next(i for i, c in enumerate(polynomial) if c)
    scaled = [c << (ROOT_BITS * (size - k)) for k, c in enumerate(polynomial)][zeros:]
    top = -scaled[-2] if len(scaled) > 1 else 0  # the sum of all roots
    roots: list[int] = []
    for k in range(1, min(wanted, size - zeros) + 1):
        low, high = 0, roots[-1] + 1 + (roots[-1] >> 79) if roots else top
        while high - low > 1 + (low >> 80):
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= k else (low, middle)
        roots.append(high)
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A solution, up to a factor, of a nearly singular integer system by elimination with long integers."""
    a = np.column_stack((matrix, right))
    size = len(matrix)
    for j in range(size):
        pivot = j + int(np.argmax(np.abs(a[j:, j])))
        a[[j, pivot]] = a[[pivot, j]]
        if not a[j, j]:
            a[j, j] = 1  # the root is exact: any tiny pivot leads to the null space
        factors = (a[j + 1 :, j] << VECTOR_BITS) // a[j, j]
        a[j + 1 :, j:] -= (factors[:, None] * a[j, j:]) >> VECTOR_BITS
    x = np.zeros(size, object)
    for i in range(size - 1, -1, -1):
        x[i] = ((a[i, size] << VECTOR_BITS) - int((a[i, i + 1 : size] * x[i + 1 :]).sum())) // a[i, i]
    return x


def _unit(x: np.ndarray) -> np.ndarray:
    return (x << VECTOR_BITS) // max(math.isqrt(int((x * x).sum())), 1)


def components(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """One unit eigenvector per root, as rows of doubles; equal roots get perpendicular ones."""
    size = len(matrix)
    random = np.random.default_rng(3)
    found: list[np.ndarray] = []
    for root in roots:
        shifted = matrix << ROOT_BITS
        shifted[np.diag_indices(size)] -= root
        x = _unit(random.integers(1, 1 << 60, size).astype(object))
        for _ in range(2):
            x = _unit(_solve(shifted, x))
            for other in found:
                x = x - ((other * (int((x * other).sum()) >> VECTOR_BITS)) >> VECTOR_BITS)
            x = _unit(x)
        found.append(x)
    return np.array([[float(Fraction(int(v), 1 << VECTOR_BITS)) for v in x] for x in found]).reshape(len(found), size)


def _deviations(whole: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact squared distances from the mean, times n²."""
    largest = max(n * max(abs(int(whole.max())), abs(int(whole.min()))), 1) + max(abs(int(s)) for s in sums) if len(whole) else 0
    if largest**2 * len(sums) < 1 << 63:
        away = n * whole - sums.astype(np.int64)
        return pa.array((away * away).sum(axis=1)).cast(pa.decimal128(38, 0))
    away = n * whole.astype(object) - sums
    exact = [int(d) for d in (away * away).sum(axis=1)]
    return pa.array([Decimal(d) if d < 10**38 else None for d in exact], pa.decimal128(38, 0))


def _whiten(batches, n: int, sums: np.ndarray, projection: np.ndarray):
    mean = np.array([s / n for s in sums])
    for batch in batches:
        for rows, whole in whole_numbers(batch["embedding"]):
            if whole.shape[1] != len(sums):
                continue
            values = (whole - mean) @ projection
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), _deviations(whole, n, sums), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                names=["vec_id", "deviation", "whitened"],
            )


def whitened_embeddings(vectors: DataFrame, wanted: int = 8) -> DataFrame:
    """Project all vectors on their leading components, scaled to unit variance.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    that are null, or hold null or non-finite entries, are left out; where
    dimensions differ, so are all but the most frequent one.  Returns one row
    per vector and component: ``vec_id``, ``component`` from 1 by falling
    variance, ``n`` (vectors used), ``deviation`` (the vector's squared
    distance from the mean in steps, times n², exact; null from 10**38 on),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the results is from the
    identity).  Directions without variance are no components, so an empty
    table, a single vector or only equal vectors give no rows.  Repeated rows
    count each time.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    n, sums, matrix = scatter_matrix(vectors)
    trace = int(np.trace(matrix)) if n else 0
    if trace:
        roots = largest_roots(characteristic_polynomial(spark, matrix), wanted)
        explained = [float(Fraction(r, trace << ROOT_BITS)) for r in roots]
        deviations = [math.sqrt(Fraction(r, n * n << ROOT_BITS)) for r in roots]
        projection = components(matrix, roots).T / deviations
        rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
        whitened = write_once(rows.mapInArrow(partial(_whiten, n=n, sums=sums, projection=projection), schema), "whitened-embeddings")
        pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
        covariances = whitened.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs, strict=True))
    else:
        whitened, explained, error = spark.createDataFrame([], schema), [], 0.0
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("i")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embeddings_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their eight leading components; ``deviation`` is null where it exceeds a long."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    deviation = F.when(F.col("deviation") <= (1 << 63) - 1, F.col("deviation")).cast("long")
    return whitened_embeddings(vectors).withColumn("deviation", deviation)
