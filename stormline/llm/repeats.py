"""Passages that repeat across documents, found with a sparse suffix array.

Only suffixes at minimisers are kept: a word position whose hash is the
smallest of its window.  Equal text selects equal positions, so every repeated
passage of ``min_words`` has a retained suffix near its start from which at
least ``min_words - window + 1`` words are shared.  Each suffix carries a hash
of those core words and short fingerprints of the words just before and after
them.  Sorting puts the suffixes that share most next to each other; neighbours
are compared and the match is extended left and right.

Where a core stands in three surroundings or more, the best match need not be a
neighbour.  Such suffixes are also grouped by each stretch of ``min_words``
words that holds their core, so that no repeated stretch is lost.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stormline.llm.common import PLACE, located, read_documents, write_once
from stormline.llm.shingles import column_words, mix, window_hashes
from stormline.session import ship_package

#: Positions of which the smallest is kept, and words that make up a position's hash.
WINDOW = 8
GRAM = 4


def minimisers(words: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Positions selected by content; of equal hashes the last in a window counts, so runs stay sparse."""
    grams = window_hashes(words, gram)
    if len(grams) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(axis=1))


def _settle(keys: np.ndarray, before: np.ndarray, after: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Match suffixes that agree in everything they carry before they move.

    One of them keeps its key and stands for all in the global order.  The
    others need no better neighbour, so they get scattered keys: a passage
    that fills much of the corpus doesn't fill one task.
    """
    words = np.hstack((keys.view(np.uint64)[:, None], before, after))
    whole = window_hashes(words.ravel(), words.shape[1])[:: words.shape[1]]
    _, first, group, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    last = np.zeros(len(first), np.int64)
    last[group] = np.arange(len(keys))
    stands = first[group] == np.arange(len(keys))
    twins = np.where(stands, rows[last[group]], rows[first[group]])
    scattered = mix(rows.astype(np.uint64) * np.uint64(1 << 32) + starts.astype(np.uint64)).view(np.int64)
    return np.where(stands, keys, scattered), pa.array(twins, pa.int64(), mask=times[group] == 1)


def _suffixes(batches, min_words: int):
    core, side = min_words - WINDOW + 1, WINDOW - 1
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for row, (_, words) in zip(part["row"].to_pylist(), column_words(part["text"]), strict=True):
                if len(words) < min_words:
                    continue
                starts = minimisers(words)
                starts = starts[starts + core <= len(words)]
                marks = np.concatenate((np.zeros(side, np.uint16), (words >> np.uint64(48)).astype(np.uint16) | np.uint16(1), np.zeros(side, np.uint16)))
                before = np.lib.stride_tricks.sliding_window_view(marks, side)[starts][:, ::-1]
                after = np.lib.stride_tricks.sliding_window_view(marks, side)[starts + side + core]
                for column, values in zip(columns, (np.full(len(starts), row), starts, window_hashes(words, core)[starts].view(np.int64), before, after), strict=True):
                    column.append(values)
            if columns[0]:
                rows, starts, keys, before, after = map(np.concatenate, columns)
                keys, twins = _settle(keys, before, after, rows, starts)
                sides = [pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * side), len(x), [None, pa.py_buffer(np.ascontiguousarray(x).tobytes())]).cast(pa.binary()) for x in (after, before)]
                yield pa.RecordBatch.from_arrays([pa.array(keys), *sides, pa.array(rows, pa.int64()), pa.array(starts, pa.int32()), twins], names=["core", "after", "before", "row", "start", "twin"])


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading entries agree and are words."""
    return np.cumprod((a == b) & (a != 0), axis=1).sum(axis=1)


def _stretches(keys: np.ndarray, after: np.ndarray, before: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All stretches around the cores from ``first`` to ``last`` that stand in many surroundings.

    Returns the suffix of each stretch, how many words before the core it
    starts, and its hash.  Of suffixes that agree in all they carry one is
    enough, since the others have matched it.
    """
    side = after.shape[1]
    new_core = np.append(True, keys[1:] != keys[:-1])
    new_side = np.append(True, (after[1:] != after[:-1]).any(axis=1) | (before[1:] != before[:-1]).any(axis=1))
    group = np.cumsum(new_core) - 1
    surroundings = np.bincount(group, new_core | new_side)
    surroundings[[0, -1]] += 2  # these cores may go on outside the table
    heads = np.flatnonzero((new_core | new_side) & (surroundings[group] > 2))
    heads = heads[(heads >= first) & (heads < last)]
    found = []
    for left in range(side + 1):
        around = np.hstack((before[heads, :left], after[heads, : side - left])).astype(np.uint64)
        whole = (around != 0).all(axis=1)  # the others reach beyond their text
        parts = np.hstack((keys[heads, None].view(np.uint64) + np.uint64(left), around))[whole]
        found.append((heads[whole], np.full(len(parts), left), window_hashes(parts.ravel(), side + 1)[:: side + 1].view(np.int64)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _neighbours(batches, min_words: int):
    """Extend each suffix's match with its sorted neighbours; the last suffix of a batch is carried into the next."""
    core, side = min_words - WINDOW + 1, WINDOW - 1
    carried: pa.Table | None = None

    def compare(table: pa.Table, first: int, last: int) -> pa.RecordBatch:
        keys, rows, starts = (table[c].to_numpy() for c in ("core", "row", "start"))
        after, before = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint16).reshape(-1, side) for c in ("after", "before"))
        left, right = np.zeros(len(keys), np.int64), np.full(len(keys), -1)
        settled = table["twin"].combine_chunks().is_valid().to_numpy(zero_copy_only=False)
        twins = table["twin"].combine_chunks().fill_null(0).to_numpy()
        left[settled], right[settled] = _shared(before[settled], before[settled]), _shared(after[settled], after[settled])
        other = np.full(len(keys), -1)
        same = np.flatnonzero(keys[1:] == keys[:-1])
        l, r = _shared(before[same], before[same + 1]), _shared(after[same], after[same + 1])
        for own, partner in ((same, same + 1), (same + 1, same)):
            better = l + r > left[own] + right[own]
            left[own[better]], right[own[better]], other[own[better]] = l[better], r[better], partner[better]
        found = np.flatnonzero((right >= 0) & (left + right + core >= min_words))
        found = found[(found >= first) & (found < last)]
        near, lead, stretches = _stretches(keys, after, before, first, last)
        begins = np.concatenate((starts[found] - left[found], starts[near] - lead))
        ends = np.concatenate((starts[found] + core + right[found], starts[near] - lead + min_words))
        others = np.concatenate((np.where(settled[found], twins[found], rows[other[found]]), rows[near]))
        open_ones = np.arange(len(begins)) >= len(found)
        stretches = np.concatenate((np.zeros(len(found), np.int64), stretches))
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[np.concatenate((found, near))]), pa.array(begins, pa.int64()), pa.array(ends, pa.int64()), pa.array(others, mask=open_ones), pa.array(stretches, mask=~open_ones)],
            names=["row", "first_word", "end_word", "other", "stretch"],
        )

    for batch in batches:
        table = pa.Table.from_batches([batch])
        # The two last suffixes stay: one still lacks its next neighbour, the other is its previous one.
        joined = table if carried is None else pa.concat_tables([carried, table])
        begin = 0 if carried is None else carried.num_rows - 1
        yield compare(joined, begin, joined.num_rows - 1)
        carried = joined.slice(max(0, joined.num_rows - 2))
    if carried is not None:
        yield compare(carried, carried.num_rows - 1, carried.num_rows)


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every maximal stretch of repeated passages of at least ``min_words`` words.

    Reads ``doc_id`` and ``text`` (other columns are ignored); A-Z count as
    lower case.  Returns ``doc_id``, ``first_word`` and ``end_word`` (word
    positions, end exclusive), ``n_words`` and ``other_id``, a document that
    shares part of the stretch; it is the document itself when a passage
    repeats only there.  Null, empty and shorter texts give no rows.  Rows
    whose identifier is null or repeats are documents of their own, reported
    under the identifier they have.
    """
    ship_package(docs.sparkSession)
    known = located(docs).select(F.xxhash64(*PLACE).alias("row"), F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").cast("string").alias("text"))
    suffixes = known.select("row", "text").mapInArrow(partial(_suffixes, min_words=min_words), "core long, after binary, before binary, row long, start int, twin long")
    ordered = suffixes.repartition("core").sortWithinPartitions("core", "after", "before", "row", "start")
    matches = write_once(ordered.mapInArrow(partial(_neighbours, min_words=min_words), "row long, first_word long, end_word long, other long, stretch long"), "repeats")
    spans = merge_spans(matches.where("stretch is null").drop("stretch").unionByName(_repeated(matches.where("stretch is not null").drop("other"))))
    names, others = known.select("row", "doc_id"), known.select(F.col("row").alias("other"), F.col("doc_id").alias("other_id"))
    return spans.join(names, "row").join(others, "other").select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "other_id")


def _repeated(stretches: DataFrame) -> DataFrame:
    """The stretches that occur more than once, each with another row that holds it."""
    shared = stretches.groupBy("stretch").agg(F.count("*").alias("n"), F.min("row").alias("low"), F.max("row").alias("high")).where("n > 1")
    other = F.when(F.col("row") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return stretches.join(shared, "stretch").select("row", "first_word", "end_word", other.alias("other"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Join the overlapping spans of each row."""
    order = W.partitionBy("row").orderBy("first_word", "end_word")
    reach = F.max("end_word").over(order.rowsBetween(W.unboundedPreceding, -1))
    opens = F.coalesce((F.col("first_word") > reach).cast("int"), F.lit(1))
    grouped = spans.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(order.rowsBetween(W.unboundedPreceding, 0)))
    other = F.coalesce(F.min(F.when(F.col("other") != F.col("row"), F.col("other"))), F.min("other"))
    return grouped.groupBy("row", "passage").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), other.alias("other"))


def documents_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of 50 words or more that occur more than once in the corpus."""
    return repeated_passages(read_documents(spark, tables_dir), 50)
