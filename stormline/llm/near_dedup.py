"""Near-duplicate documents: MinHash bands, sequential Bayesian verification, exact confirmation.

1. Each text becomes a set of word shingles and a MinHash signature.
   Documents with equal sets form a class, and one document stands for it, so
   thousands of copies are compared once.
2. Signatures are cut into bands; two classes that agree in a band are a
   candidate pair.
3. A candidate's signatures are compared batch by batch, first one bit of each
   value, which travels with the band keys, then the values themselves.  After each batch
   the pair is dropped when the posterior probability that its similarity
   reaches the limit falls below the chosen miss probability.
4. Survivors are confirmed on their full shingle sets.

Pairs inside a band's bucket are never listed in full.  Each round compares
the members of a bucket with one pivot and joins what is linked; buckets whose
members are all in one component are done, whatever their size.  What is left
after a few rounds is compared exhaustively in blocks, again skipping pairs
that are already connected.
"""

from __future__ import annotations

import hashlib
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.common import PLACE, located, read_documents, without, write_once
from stormline.llm.components import connected_components
from stormline.llm.shingles import column_words, hash_functions, shingle_set, signature, window_hashes
from stormline.session import ship_package

ROWS = 5
BATCH = 25
BLOCK = 128
PIVOT_ROUNDS = 3
#: Values of a signature of which one bit goes along with the band keys.
SKETCH = 128


def band_count(percent: int, miss: float) -> int:
    """Bands of five rows needed so that a pair at the limit misses all of them with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** ROWS))


def least_matches(seen: int, percent: float, miss: float) -> int:
    """Fewest equal values among ``seen`` that keep a pair in the running.

    With a uniform prior the posterior of the similarity is a beta
    distribution; its tail beyond the limit is a binomial sum.
    """
    limit, tail = percent / 100, 0.0
    for matches in range(seen + 1):
        tail += math.comb(seen + 1, matches) * limit**matches * (1 - limit) ** (seen + 1 - matches)
        if tail >= miss:
            return matches
    return seen


def survives(a: np.ndarray, b: np.ndarray, floors: list[tuple[int, int]]) -> np.ndarray:
    """For rows of signatures, which pairs pass every batch of the sequential test."""
    alive = np.arange(len(a))
    matches = np.zeros(len(a), np.int64)
    start = 0
    for end, floor in floors:
        matches[alive] += (a[alive, start:end] == b[alive, start:end]).sum(axis=1)
        alive = alive[matches[alive] >= floor]
        start = end
    passed = np.zeros(len(a), bool)
    passed[alive] = True
    return passed


def _floors(percent: int, miss: float) -> list[tuple[int, int]]:
    size = ROWS * band_count(percent, miss)
    ends = [*range(BATCH, size, BATCH), size]
    return [(end, least_matches(end, percent, miss)) for end in ends]


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _small(batches, rows: int = 1000):
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sketch(values: np.ndarray) -> np.ndarray:
    """The lowest bits of a signature's first values, as two integers."""
    bits = np.zeros(SKETCH, np.uint8)
    bits[: len(values)] = values[:SKETCH] & np.uint32(1)
    return np.packbits(bits).view(np.int64)


def _sketches_allow(percent: int, miss: float) -> str:
    """Whether ``sketch`` and ``p.sketch`` leave a pair in the running: bits of unlike values agree half the time."""
    seen = min(SKETCH, ROWS * band_count(percent, miss))
    most = seen - least_matches(seen, (100 + percent) / 2, miss)
    return f"bit_count(sketch[0] ^ p.sketch[0]) + bit_count(sketch[1] ^ p.sketch[1]) <= {most}"


def _sign(batches, width: int, bands: int):
    functions = hash_functions(ROWS * bands)
    for batch in _small(batches):
        counts, keys, signatures, sketches, buckets = [], [], [], [], []
        for _, words in column_words(batch["text"]):
            shingles = shingle_set(words, width)
            values = signature(shingles, functions) if len(shingles) else np.empty(0, np.uint32)
            counts.append(len(shingles))
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            signatures.append(values.tobytes())
            sketches.append(sketch(values))
            bands = values.reshape(-1, ROWS).astype(np.uint64)
            buckets.append(window_hashes(np.column_stack((np.arange(len(bands), dtype=np.uint64), bands)).ravel(), ROWS + 1)[:: ROWS + 1].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                *(batch[name] for name in (*PLACE, "doc_id")),
                pa.array(counts, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(signatures, pa.binary()),
                _lists(sketches, pa.int64()),
                _lists(buckets, pa.int64()),
            ],
            names=[*PLACE, "doc_id", "n_shingles", "set_key", "signature", "sketch", "buckets"],
        )


def signatures(rows: DataFrame, width: int, percent: int, miss: float) -> DataFrame:
    """Per located document a number, the size and a digest of its shingle set, its signature and its band keys."""
    ship_package(rows.sparkSession)
    signed = rows.select(*PLACE, F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").cast("string").alias("text")).mapInArrow(
        partial(_sign, width=width, bands=band_count(percent, miss)),
        "file long, at long, doc_id long, n_shingles long, set_key binary, signature binary, sketch array<long>, buckets array<long>",
    )
    return signed.withColumn("row", F.monotonically_increasing_id())


def _shingle_rows(batches, width: int):
    for batch in _small(batches):
        rows = [shingle_set(words, width).view(np.int64) for _, words in column_words(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["id"], _lists(rows, pa.int64())], names=["id", "shingles"])


def _prune(batches, floors: list[tuple[int, int]]):
    for batch in batches:
        pair = [
            np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("sig_a", "sig_b")
        ]
        yield batch.select(["a", "b"]).filter(pa.array(survives(*pair, floors)))


def _linked(pairs: DataFrame, reps: DataFrame, sets: DataFrame, percent: int, floors: list[tuple[int, int]]) -> DataFrame:
    """The candidate pairs (a, b) whose shingle sets reach the limit."""

    def beside(df: DataFrame, table: DataFrame, value: str, side: str, name: str) -> DataFrame:
        return df.join(table.select(F.col("id").alias(side), F.col(value).alias(name)), side)

    signed = beside(beside(pairs, reps, "signature", "a", "sig_a"), reps, "signature", "b", "sig_b")
    survivors = signed.select("a", "b", "sig_a", "sig_b").mapInArrow(partial(_prune, floors=floors), "a long, b long")
    full = beside(beside(survivors, sets, "shingles", "a", "set_a"), sets, "shingles", "b", "set_b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return full.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _compare_block(key, table: pa.Table, percent: int, floors: list[tuple[int, int]]) -> pa.Table:
    """Link the members of one or two blocks of a bucket, skipping what is already connected."""
    table = table.combine_chunks()
    ids, block, component = (table[c].to_numpy() for c in ("id", "block", "component"))
    signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)
    sets = table["shingles"].combine_chunks()
    group = {int(c): int(c) for c in component}

    def root(c: int) -> int:
        while group[c] != c:
            c = group[c]
        return c

    links = []
    low, high, band = key[-2].as_py(), key[-1].as_py(), table["band"][0].as_py()
    for i in np.flatnonzero(block == low):
        partner = np.arange(len(ids)) > i if low == high else block == high
        others = np.flatnonzero(partner & (component != component[i]))
        # A pair that shares several bands is compared in the first of them.
        agree = (signs[others] == signs[i]).reshape(len(others), signs.shape[1] // ROWS, ROWS).all(axis=2)
        others = others[agree.argmax(axis=1) == band]
        if not len(others):
            continue
        own = sets[int(i)].values.to_numpy(zero_copy_only=False)
        for j in others[survives(np.broadcast_to(signs[i], (len(others), signs.shape[1])), signs[others], floors)]:
            a, b = root(int(component[i])), root(int(component[j]))
            if a == b:
                continue
            other = sets[int(j)].values.to_numpy(zero_copy_only=False)
            common = len(np.intersect1d(own, other, assume_unique=True))
            if 100 * common >= percent * (len(own) + len(other) - common):
                group[max(a, b)] = min(a, b)
                links.append((int(ids[i]), int(ids[j])))
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def _rest(members: DataFrame, reps: DataFrame, sets: DataFrame, percent: int, floors: list[tuple[int, int]]) -> DataFrame:
    """Compare everything in the buckets that pivots left open, in pairs of blocks of bounded size.

    Members of a bucket's largest component are already connected, so they
    meet only the others: their blocks come last and are not paired with each
    other.
    """
    sizes = members.groupBy("bucket", "component").count()
    blocks = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("all"))
        .select(
            "bucket",
            F.col("main.component").alias("main"),
            F.ceil((F.col("all") - F.col("main.count")) / BLOCK).alias("others"),
            F.ceil(F.col("main.count") / BLOCK).alias("mains"),
        )
    )
    is_main = F.col("component") == F.col("main")
    number = F.xxhash64("id")
    block = F.when(is_main, F.col("others") + F.pmod(number, "mains")).otherwise(F.pmod(number, "others"))
    last = F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    dealt = (
        members.join(blocks, "bucket")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .select("bucket", "band", "id", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    full = dealt.join(reps.select("id", "signature"), "id").join(sets, "id")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return _compare_block(key, table, percent, floors)

    return full.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def _open(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets that still hold more than one component."""
    labelled = members.join(components.withColumnRenamed("node", "id").withColumnRenamed("component", "joined"), "id", "left")
    labelled = labelled.select("id", "band", "bucket", "sketch", F.coalesce("joined", "id").alias("component"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("l"), F.max("component").alias("h")).where("l < h")
    return labelled.join(mixed.select("bucket"), "bucket")


def _grouped(rows: DataFrame, percent: int, width: int = 5, miss: float = 1e-5) -> DataFrame:
    """``near_duplicates`` of located documents, with each one's place.

    Classes and links go by a number for each row.  Identifiers only decide which
    document stands for a component: the smallest, null last.
    """
    floors = _floors(percent, miss)
    signed = write_once(signatures(rows, width, percent, miss), "signatures")
    filled = signed.where("n_shingles > 0")
    reps = write_once(
        filled.groupBy("set_key")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row", "file", "at", "signature", "sketch", "buckets")).alias("r"))
        .select("set_key", F.col("r.row").alias("id"), F.struct("r.unnamed", "r.doc_id", "r.row").alias("first"), "r.file", "r.at", "r.signature", "r.sketch", "r.buckets"),
        "classes",
    )
    keys = reps.select("id", "sketch", F.posexplode("buckets").alias("band", "bucket"))
    shared = keys.groupBy("bucket").count().where("count > 1").select("bucket")
    members = write_once(keys.join(shared, "bucket"), "bands")

    # Shingle sets only of documents that have a candidate at all.  Their places are stored, so that Spark knows their size.
    wanted = write_once(reps.select("id", *PLACE).join(members.select("id").distinct(), "id", "left_semi"), "compared-documents")
    texts = rows.join(wanted, PLACE).select("id", F.col("doc.text").cast("string").alias("text"))
    sets = write_once(texts.mapInArrow(partial(_shingle_rows, width=width), "id long, shingles array<long>"), "shingles")

    components = None
    left = members.withColumn("component", F.col("id"))
    for turn in range(PIVOT_ROUNDS + 1):
        if turn < PIVOT_ROUNDS:
            # The smallest row number first, then a member of some other component each time.
            order = F.col("id") if turn == 0 else F.xxhash64("component", F.lit(turn))
            pivots = left.groupBy("bucket").agg(F.min(F.struct(order.alias("o"), "id", "component", "sketch")).alias("p"))
            # Every member meets the pivot here, so the pivot itself is done in this bucket.
            left = write_once(left.join(pivots, "bucket").where("id != p.id"), "left")
            pairs = left.where("component != p.component").where(_sketches_allow(percent, miss)).select(
                F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")
            )
            found = _linked(pairs.distinct(), reps, sets, percent, floors)
        else:
            found = _rest(left, reps, sets, percent, floors)
        found = write_once(found.distinct(), "links")
        if components is None or not found.isEmpty():
            # Components found before are stars already; only new links have to be worked in.
            links = found if components is None else components.union(found)
            components = write_once(connected_components(links, *links.columns), "labels")
        if turn < PIVOT_ROUNDS:
            left = _open(left, components)
            if left.isEmpty():
                break

    own = reps.select("set_key", F.col("id").alias("node"), "first")
    firsts = components.join(own, "node").groupBy("component").agg(F.min("first").alias("shared"))
    labels = components.join(firsts, "component").select("node", "shared")
    classes = own.join(labels, "node", "left").select("set_key", F.coalesce("shared", "first").alias("first"))
    return signed.join(classes, "set_key", "left").select(
        *PLACE,
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, miss: float = 1e-5) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` on word shingles.

    Reads ``doc_id`` and ``text`` (other columns are ignored) and returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest identifier
    reachable) and ``kept``, true for one row of every component, which has
    that identifier.  Empty and null texts have no shingles and are linked
    with nothing.  ``miss`` bounds the chance that a pair at the limit shares
    no band, and that one batch of the sequential test drops it.  Rows whose
    identifier is null or repeats are each judged by their own text.
    """
    return _grouped(located(docs), percent, width, miss).drop(*PLACE)


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents with one of every group of near duplicates, columns unchanged."""
    rows = located(docs)
    return without(rows, _grouped(rows, percent).where("not kept"))


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies (85% of word shingles in common)."""
    return near_duplicates(read_documents(spark, tables_dir), percent=85)
