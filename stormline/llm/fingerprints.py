"""Document fingerprints: the k smallest shingle hashes of a text.

Such a bottom-k sketch is a fixed random sample of the text's distinct word
shingles.  Two sketches tell how alike the texts are, how much of one lies in
the other and how many distinct shingles each has.  The sketch of a union is
made from the sketches of its parts, so long texts are read in parts and whole
sources are summed up without reading their texts again.

A sketch with fewer than k hashes holds all shingles, and everything derived
from it is exact.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stormline.llm.shingles import column_words, shingle_set
from stormline.session import ship_package

#: Hashes in a sketch; the standard error of a resemblance is 0.044 at most.
SIZE = 128
WIDTH = 5
#: Bytes kept of each hash, so that a sketch takes 8 characters a hash as text.
BYTES = 6
RANGE = 1 << (8 * BYTES)
SHINGLES_AT_ONCE = 1 << 20


def merge(sketches: Sequence[np.ndarray], size: int = SIZE) -> np.ndarray:
    """The sketch of the union of what the given sketches describe."""
    return reduce(np.union1d, sketches, np.empty(0, np.uint64))[:size]


def sketch(words: np.ndarray, width: int = WIDTH, size: int = SIZE) -> np.ndarray:
    """The sketch of a text given by its word hashes, merged from parts of bounded size."""
    parts = (words[at : at + SHINGLES_AT_ONCE + width - 1] for at in range(0, max(len(words) - width + 1, 1), SHINGLES_AT_ONCE))
    return merge([np.unique(shingle_set(part, width) >> np.uint64(64 - 8 * BYTES))[:size] for part in parts], size)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles among all of both texts; 1 for two texts without any."""
    union = merge([a, b], size)
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union) if len(union) else 1.0


def distinct(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles, from how densely the smallest hashes lie."""
    return (size - 1) * RANGE / float(a[size - 1]) if len(a) == size else float(len(a))


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 for a text without any."""
    own = distinct(a, size)
    return min(1.0, resemblance(a, b, size) * distinct(merge([a, b], size), size) / own) if own else 1.0


def encode(a: np.ndarray) -> str:
    """A sketch as text, 8 characters a hash, equal for equal sketches."""
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BYTES :].tobytes()).decode()


def decode(text: str) -> np.ndarray:
    digits = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, BYTES)
    return np.pad(digits, ((0, 0), (8 - BYTES, 0))).reshape(-1).view(">u8").astype(np.uint64)


def _fingerprint(batches, texts: Mapping[str, str], pairs: Mapping[str, tuple[str, str]], keep: Sequence[str]):
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            made = {name: [sketch(words) for _, words in column_words(batch[column])] for name, column in texts.items()}
            columns = [batch[name] for name in keep]
            columns += [pa.array([encode(s) for s in sketches], pa.string()) for sketches in made.values()]
            columns += [pa.array([distinct(s) for s in sketches], pa.float64()) for sketches in made.values()]
            for measure in (resemblance, containment):
                columns += [pa.array([measure(x, y) for x, y in zip(made[a], made[b], strict=True)], pa.float64()) for a, b in pairs.values()]
            names = [*keep, *made, *(f"{n}_shingles" for n in made), *pairs, *(f"{n}_contained" for n in pairs)]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def with_fingerprints(docs: DataFrame, texts: Mapping[str, str], pairs: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints; all other columns stay.

    ``texts`` names the new columns and the text column behind each; every
    fingerprint gets a column ``<name>_shingles`` with the estimated number of
    distinct shingles.  ``pairs`` names comparisons of two fingerprints: their
    resemblance, and in ``<name>_contained`` how much of the first lies in the
    second.  Shingles are five words with A-Z lower-cased; fewer words make
    one shingle.  A null or empty text has an empty fingerprint, which is like
    another empty one (1) and unlike all others (0).  Texts never leave their
    task.
    """
    ship_package(docs.sparkSession)
    pairs = dict(pairs or {})
    keep = [name for name in docs.columns if name not in texts.values()]
    fields = [f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep]
    fields += [f"`{n}` string" for n in texts] + [f"`{n}_shingles` double" for n in texts]
    fields += [f"`{n}` double" for n in pairs] + [f"`{n}_contained` double" for n in pairs]

    def fingerprint(batches):
        return _fingerprint(batches, texts, pairs, keep)

    return docs.select(*keep, *(F.col(c).cast("string") for c in dict.fromkeys(texts.values()))).mapInArrow(fingerprint, ", ".join(fields))


def _hashes(fingerprint: Column) -> Column:
    """The hashes of an encoded fingerprint, as text that sorts like the numbers."""
    digits = F.hex(F.unbase64(fingerprint))
    starts = F.when(F.length(digits) > 0, F.sequence(F.lit(1), F.length(digits), F.lit(2 * BYTES)))
    return F.transform(starts, lambda at: F.substring(digits, at, F.lit(2 * BYTES)))


def merged_fingerprints(fingerprints: DataFrame, by: str, size: int = SIZE) -> DataFrame:
    """One fingerprint for all documents of each value of ``by``, null included.

    Reads ``by`` and ``fingerprint`` and returns ``by`` and ``fingerprint``.
    Every task keeps only the smallest hashes of each value before they move,
    so a value may cover most of the corpus.
    """
    hashes = fingerprints.select(by, F.explode_outer(_hashes(F.col("fingerprint"))).alias("hash")).groupBy(by, "hash").agg(F.lit(1).alias("one"))
    smallest = hashes.withColumn("rank", F.row_number().over(W.partitionBy(by).orderBy(F.col("hash").asc_nulls_last()))).where(F.col("rank") <= size)
    joined = F.array_join(F.array_sort(F.collect_list("hash")), "")
    in_one_line = F.regexp_replace(F.base64(F.unhex(joined)), "\\s", "")
    return smallest.groupBy(by).agg(in_one_line.alias("fingerprint"))
