"""Quality classifier trained by co-training on two views of a document.

One classifier sees the text's content (characters, common words, repetition),
the other only the metadata (language, source, length).  In each round both
label all unlabelled documents they are sure of for each other, and Spark adds
up the sums from which the regressions are fitted again.  Each view's scores
are then calibrated on labelled rows held back from training, and the sum of
their log odds scores every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.common import read_documents, write_once
from stormline.llm.quality import COUNTS, measures

LANGUAGES = ["de", "en", "es", "fr"]
SOURCE_BUCKETS = 16


def content_view(rows: dict[str, list]) -> np.ndarray:
    """Shares of character classes and common words, and how repetitive the text is."""
    counts = np.array([rows[c] for c in COUNTS], float).T
    words = np.maximum(counts[:, :1], 1)
    characters = np.array(rows["characters"], float).reshape(len(words), -1)
    common = np.array([1 - c[-1] / max(sum(c), 1) for c in rows["common"]]).reshape(-1, 1)
    return np.hstack([np.sqrt(characters / np.maximum(characters.sum(1, keepdims=True), 1)), common, np.log1p(words), counts[:, 1:] / words / [10, 1, 1, 1]])


def metadata_view(rows: dict[str, list]) -> np.ndarray:
    """Language, source (hashed) and stated length."""
    size = len(rows["lang"])
    view = np.zeros((size, len(LANGUAGES) + SOURCE_BUCKETS + 2))
    for i, (lang, source, n_chars) in enumerate(zip(rows["lang"], rows["source"], rows["n_chars"], strict=True)):
        if lang in LANGUAGES:
            view[i, LANGUAGES.index(lang)] = 1
        view[i, len(LANGUAGES) + zlib.crc32((source or "").encode()) % SOURCE_BUCKETS] = 1
        length = np.log1p(max(n_chars or 0, 0)) / 10
        view[i, -2:] = length, length**2
    return view


VIEWS = [content_view, metadata_view]


#: Gradient and negative Hessian of a log likelihood.
Slopes = tuple[np.ndarray, np.ndarray]


def slopes(x: np.ndarray, y: np.ndarray | float, weights: np.ndarray) -> Slopes:
    x = np.hstack([x, np.ones((len(x), 1))])
    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    return x.T @ (y - p), (x * (p * (1 - p))[:, None]).T @ x


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression with an intercept."""
    return newton([x.shape[1] + 1], lambda weights: [slopes(x, y, weights[0])], penalty)[0]


def newton(sizes: list[int], sums: Callable[[list[np.ndarray]], list[Slopes]], penalty: float = 1.0, steps: int = 30, close: float = 1e-6) -> list[np.ndarray]:
    """Fit several regressions at once by Newton's method; ``sums`` gives each one's slopes at its weights."""
    models = [np.zeros(size) for size in sizes]
    for _ in range(steps):
        moved = 0.0
        for i, (gradient, curvature) in enumerate(sums(models)):
            ridge = np.full(sizes[i], penalty)
            ridge[-1] = 1e-3
            step = np.linalg.solve(curvature + np.diag(ridge), gradient - ridge * models[i])
            models[i] = models[i] + step
            moved = max(moved, np.abs(step).max())
        if moved < close:
            break
    return models


def log_odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


def _views(batches):
    """Both views of each document as 32-bit numbers."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            rows = part.to_pydict()
            views = [pa.array([row.tobytes() for row in view(rows).astype(np.float32)], pa.binary()) for view in VIEWS]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *views], names=["doc_id", "content", "metadata"])


def _unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(batch[c].to_pylist()), np.float32).reshape(batch.num_rows, -1).astype(float) for c in ("content", "metadata")]


def _pseudo_sums(batches, teachers: list[np.ndarray], models: list[np.ndarray], limit: float):
    """Slopes and number of the rows each view gets from the other, by view and label, summed over the task."""
    total = None
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _unpacked(batch)
        odds = [log_odds(v, w) for v, w in zip(x, teachers, strict=True)]
        parts = []
        for view in (0, 1):
            for label, given in ((0, odds[1 - view] <= -limit), (1, odds[1 - view] >= limit)):
                gradient, curvature = slopes(x[view][given], label, models[view])
                parts += [gradient, curvature.ravel(), [given.sum()]]
        found = np.concatenate(parts)
        total = found if total is None else total + found
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])


def co_train(labelled: list[np.ndarray], y: np.ndarray, pool: DataFrame, rounds: int, sure: float) -> list[np.ndarray]:
    """One weight vector per view, from labelled rows and all rows of ``pool`` that the other view is sure of.

    Pseudo-labels of a class weigh as much together as its labelled rows, so
    that the result doesn't depend on the size of the corpus.
    """
    sizes = [x.shape[1] + 1 for x in labelled]
    weights = [fit_logistic(x, y) for x in labelled]
    limit = float(np.log(sure / (1 - sure)))
    for _ in range(rounds):

        def sums(models: list[np.ndarray], teachers: list[np.ndarray] = weights) -> list[Slopes]:
            parts = pool.mapInArrow(partial(_pseudo_sums, teachers=teachers, models=models, limit=limit), "place int, value double")
            values = np.array([r.value for r in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()])
            found, at = [], 0
            for x, model, size in zip(labelled, models, sizes, strict=True):
                gradient, curvature = slopes(x, y, model)
                for label in (0, 1) if len(values) else ():
                    g, c, n = np.split(values[at : at + size + size**2 + 1], [size, size + size**2])
                    share = (y == label).sum() / max(n[0], 1)
                    gradient, curvature = gradient + share * g, curvature + share * c.reshape(size, size)
                    at += size + size**2 + 1
                found.append((gradient, curvature))
            return found

        weights = newton(sizes, sums, steps=12, close=1e-3)
    return weights


def _score(batches, model: list[tuple[np.ndarray, np.ndarray]], prior: float):
    for batch in batches:
        if batch.num_rows:
            # Each calibrated view holds the prior once.
            odds = sum(log_odds(log_odds(x, w)[:, None], c) for x, (w, c) in zip(_unpacked(batch), model, strict=True)) - prior
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "score"])


def quality_scores(docs: DataFrame, labels: DataFrame, rounds: int = 3, sure: float = 0.95, sample: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """Probability of good quality for every document, and whether it reaches ``threshold``.

    Reads ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` of the
    documents and ``doc_id`` and ``quality`` (0 or 1) of the labels; of two
    labels for one document the better counts.  The first fit takes at most
    ``sample`` labelled rows, chosen by hash; all unlabelled documents take part
    in co-training, and every document is scored.  Null metadata counts as
    unknown and null text as empty.  Without labels of both classes every score
    is the share of good labels, or 0.5 without any.
    """
    extra = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("n_chars").cast("long"))
    viewed = measures(extra, keep=["lang", "source", "n_chars"]).mapInArrow(_views, "doc_id long, content binary, metadata binary")
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    measured = write_once(viewed.join(known, "doc_id", "left"), "quality-views")
    order = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 40))
    rated = measured.where("quality is not null")
    # The smallest hashes; a bound on them keeps each task from sending a full sample.
    drawn = rated.where(order <= (1 << 40) * (1.2 * sample + 1000) / max(1, rated.count())).orderBy(order, "doc_id").limit(sample)
    train = drawn.toArrow().combine_chunks()
    y = train["quality"].to_numpy().astype(float)
    share = y.mean() if len(y) else 0.5
    if not 0 < share < 1 or min(y.sum(), (1 - y).sum()) < 2:
        return measured.select("doc_id", F.lit(float(share)).alias("score"), F.lit(bool(share >= threshold)).alias("kept"))
    held = np.zeros(len(y), bool)
    for label in (0, 1):  # a fifth of each class, one row at least
        held[np.flatnonzero(y == label)[::5]] = True
    x = _unpacked(train.to_batches()[0])
    weights = co_train([v[~held] for v in x], y[~held], measured.where("quality is null").select("content", "metadata"), rounds, sure)
    model = [(w, fit_logistic(log_odds(v[held], w)[:, None], y[held], penalty=0.1)) for v, w in zip(x, weights, strict=True)]
    prior = float(np.log(share / (1 - share)))
    scored = measured.select("doc_id", "content", "metadata").mapInArrow(partial(_score, model=model, prior=prior), "doc_id long, score double")
    return scored.withColumn("kept", F.col("score") >= threshold)


def documents_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score, learnt from the labels table."""
    return quality_scores(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
