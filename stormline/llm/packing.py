"""Packing tokenised documents into training windows with minimum bin slack.

Documents are cut at multiples of the window, which leaves one remainder per
document.  How many remainders of each length exist is a table no longer than
the window, so the filling is planned on that table alone: the longest
remainder left opens a window, and subset sums over the other lengths (a
bitset) find what fills it best.  A pattern found once is repeated while its
lengths last.  Pieces then find their window by their rank within their
length, which each task counts for its own pieces, so that no tokens move.

Where the order of documents matters, as after mixing for a curriculum, each
stored file is packed by itself and the files follow each other.  A task then
places the pieces of a few million tokens at a time as soon as it has them,
and only the number of sequences before them is added later.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stormline.llm.common import read_documents, write_once
from stormline.session import ship_package

END_OF_DOCUMENT = 1
SEGMENT = 1 << 20

#: How byte-level BPE splits text before merging: contractions, letters, digits, other marks, white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=1)
def _encoder(vocabulary: str):
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def segments(text: str, size: int = SEGMENT) -> Iterator[str]:
    """Cut a long text before a space that follows a visible character: no token spans such a place."""
    start = 0
    while len(text) - start > size:
        end = text.find(" ", start + size)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def token_ids(text: str | None, encoder) -> np.ndarray:
    parts = [np.array(encoder.encode_ordinary(part), np.uint32) for part in segments(text or "")]
    return np.concatenate([*parts, np.array([END_OF_DOCUMENT], np.uint32)])


def _tokenised(batches: Iterable[pa.RecordBatch], vocabulary: str | None, *others: str) -> Iterator[tuple]:
    """Every document's identifier and token ids, and its values of the ``others``."""
    encoder = _encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            for doc_id, text, *values in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", *others)), strict=True):
                yield doc_id, token_ids(text, encoder), *values


def _pieces(doc_id: int | None, ids: np.ndarray, window: int) -> Iterator[tuple]:
    """A document's tokens cut at multiples of the window: the columns of ``PIECE``, then the ids."""
    for start in range(0, len(ids), window):
        piece = ids[start : start + window]
        yield doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids), piece


PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def _batch(pieces: Sequence[tuple], with_ids: bool, **others: list) -> pa.RecordBatch:
    columns = {name: pa.array([piece[i] for piece in pieces], pa.int64()) for i, name in enumerate(PIECE)}
    columns |= {name: pa.array(values) for name, values in others.items()}
    if with_ids:
        offsets = np.cumsum([0, *(len(piece[-1]) for piece in pieces)]).astype(np.int32)
        values = np.concatenate([piece[-1] for piece in pieces]).astype(np.int32)
        columns["ids"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
    return pa.RecordBatch.from_pydict(columns)


def _schema(with_ids: bool, *others: str) -> str:
    return ", ".join([*(f"{name} long" for name in PIECE), *others, *["ids array<int>"] * with_ids])


def _cut(batches, vocabulary: str | None, window: int, with_ids: bool):
    seen: Counter[int] = Counter()
    for documents in batched(_tokenised(batches, vocabulary), 500):
        pieces, nth = [], []
        for piece in chain.from_iterable(_pieces(*document, window) for document in documents):
            pieces.append(piece)
            nth.append(seen[piece[2]])
            seen[piece[2]] += 1
        yield _batch(pieces, with_ids, nth=nth)


def token_pieces(docs: DataFrame, window: int, vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """The tokens of every document, cut at multiples of the window; a null text has only the end mark.

    ``nth`` counts the pieces of one length within their ``task``.
    """
    ship_package(docs.sparkSession)
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_cut, vocabulary=vocabulary, window=window, with_ids=with_ids), _schema(with_ids, "nth long")
    )
    return pieces.withColumn("task", F.spark_partition_id())


def best_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many items of each length come closest to filling ``room``, longest lengths first.

    Bit s of a bitset says whether some choice adds up to s.  The sets before
    each length are kept to read the choice back.
    """
    within = (1 << (room + 1)) - 1
    reached, layers = 1, []
    for length in sorted(counts, reverse=True):
        most = min(counts[length], room // length)
        if most <= 0:
            continue
        layers.append((length, reached))
        step = 1
        while most > 0:
            step = min(step, most)
            reached |= (reached << (length * step)) & within
            most -= step
            step *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    choice = {}
    for length, before in reversed(layers):
        used = 0
        while not before >> (total - used * length) & 1:
            used += 1
        if used:
            choice[length] = used
            total -= used * length
    return choice


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which ranks of which length go to which windows.

    Returns (length, first rank, last rank, pieces per window, first window,
    offset of the first piece) for every run of equally filled windows.
    """
    counts = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(counts, 0)
    plan, windows = [], 0
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        choice = best_filling(rest, window - longest)
        choice[longest] = choice.get(longest, 0) + 1
        times = min(counts[length] // used for length, used in choice.items())
        offset = 0
        for length, used in sorted(choice.items(), reverse=True):
            plan.append((length, ranks[length], ranks[length] + used * times - 1, used, windows, offset))
            ranks[length] += used * times
            offset += used * length
            counts[length] -= used * times
            if not counts[length]:
                del counts[length]
        windows += times
    return plan


def _plan(counts: DataFrame, window: int) -> DataFrame:
    """The plan for a table of lengths and their numbers, which has at most ``window`` rows."""

    def plan(table: pa.Table) -> pa.Table:
        found = plan_windows(dict(zip(table["length"].to_pylist(), table["n"].to_pylist(), strict=True)), window)
        names = ["length", "first", "last", "used", "window", "offset"]
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(names)})

    schema = "length long, first long, last long, used long, window long, offset long"
    return write_once(counts.groupBy().applyInArrow(plan, schema), "packing-plan")


def pack_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    A piece's rank within its length is its number in its task, shifted by the
    tasks before.  Shifts and the plan are stored first: Spark sends them to all
    tasks while they are small, and joins by length beyond that.
    The plan has a few rows for each of at most ``window`` lengths.
    """
    ship_package(pieces.sparkSession)
    sizes = write_once(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    shifted = F.sum("n").over(W.partitionBy("length").orderBy("task")) - F.col("n")
    before = write_once(sizes.select("length", "task", shifted.alias("before")), "piece-ranks")
    plan = _plan(sizes.groupBy("length").agg(F.sum("n").alias("n")), window)
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("nth") + F.col("before"))
    inside = F.col("rank") - F.col("first")
    return ranked.join(plan, "length").where("rank between first and last").select(
        *(name for name in pieces.columns if name not in ("nth", "task")),
        (F.col("window") + F.floor(inside / F.col("used"))).alias("sequence_id"),
        (F.col("offset") + F.pmod(inside, F.col("used")) * F.col("length")).alias("offset"),
    )


def _placed(pieces: list[tuple], window: int, with_ids: bool, **stretch) -> Iterator[pa.RecordBatch]:
    """The pieces of one stretch with their places in its own sequences, numbered from 0."""
    places = defaultdict(list)
    for length, first, last, used, opened, offset in plan_windows(Counter(piece[2] for piece in pieces), window):
        places[length] += [(opened + i // used, offset + i % used * length) for i in range(last - first + 1)]
    following = {length: iter(found) for length, found in places.items()}
    for part in batched(pieces, 500):
        nth, offset = zip(*(next(following[piece[2]]) for piece in part), strict=True)
        yield _batch(part, with_ids, nth=nth, offset=offset, **{name: [value] * len(part) for name, value in stretch.items()})


def _fill(batches, vocabulary: str | None, window: int, with_ids: bool, room: int):
    held: list[tuple] = []
    size = stretch = 0
    file = at = None
    for doc_id, ids, its_file, its_at in _tokenised(batches, vocabulary, "file", "at"):
        if held and (its_file != file or size >= room):
            yield from _placed(held, window, with_ids, file=file, at=at, stretch=stretch)
            held, size, stretch = [], 0, stretch + 1
        if not held:
            file, at = its_file, its_at
        held += _pieces(doc_id, ids, window)
        size += len(ids) + 32  # a piece takes memory of its own, however short
    if held:
        yield from _placed(held, window, with_ids, file=file, at=at, stretch=stretch)


def pack_in_order(docs: DataFrame, window: int, vocabulary: str | None = None, with_ids: bool = False, room: int = 1 << 22) -> DataFrame:
    """Pack documents read from Parquet files so that sequences follow the files and the rows in them.

    The documents of a file are packed in stretches of about ``room`` tokens,
    each by the task that reads it.  So tokens are stored once and never
    shuffled; the table of stretches, which numbers their sequences, is small.
    """
    ship_package(docs.sparkSession)
    place = docs.metadataColumn("_metadata")
    read = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), place["file_name"].alias("file"), place["row_index"].alias("at")
    )
    schema = _schema(with_ids, "nth long", "offset long", "file string", "at long", "stretch long")
    filled = read.mapInArrow(partial(_fill, vocabulary=vocabulary, window=window, with_ids=with_ids, room=room), schema)
    pieces = write_once(filled.withColumn("task", F.spark_partition_id()), "placed-pieces")
    stretches = pieces.groupBy("file", "at", "task", "stretch").agg((F.max("nth") + 1).alias("sequences"))
    before = F.sum("sequences").over(W.orderBy("file", "at", "task", "stretch")) - F.col("sequences")
    numbered = write_once(stretches.select("task", "stretch", before.alias("before")), "packed-stretches")
    ids = ["ids"] * with_ids
    return pieces.join(numbered, ["task", "stretch"]).select(*PIECE, *ids, (F.col("before") + F.col("nth")).alias("sequence_id"), "offset")


def pack_documents(
    docs: DataFrame, window: int = 2048, vocabulary: str | None = None, with_ids: bool = False, in_order: bool = False
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, its ``ids`` if asked for,
    ``sequence_id`` and ``offset`` in the sequence.  A null or empty text is a
    document of one token, the end mark.  Rows that repeat an identifier are
    packed like any other.  ``vocabulary`` is a rank file of byte-level BPE,
    by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    With ``in_order``, documents read from Parquet files keep their order from
    file to file, so that sequences follow a curriculum; only inside a file
    are pieces moved to fill sequences (:func:`pack_in_order`).
    """
    if in_order:
        return pack_in_order(docs, window, vocabulary, with_ids)
    return pack_pieces(write_once(token_pieces(docs, window, vocabulary, with_ids), "token-pieces"), window)


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, tables_dir), 2048)
