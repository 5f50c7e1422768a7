"""Quality rules: counts of repetition, and divergence from the language's usual text.

A document is compared with the reference of its language in two ways: which
kinds of characters it is made of, and how often it uses the language's most
common words.  The references are averages over all documents of the language
that pass the counting rules, so they follow the corpus; languages never share
one, since clean text in a rare script would then look odd.  The distance is the
Jensen-Shannon distance, 0 for equal and 1 for disjoint distributions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.common import PLACE, located, read_documents, without, write_once
from stormline.llm.shingles import column_words, texts, window_hashes, word_hashes
from stormline.session import ship_package

#: The most common words of the languages whose word use is compared.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er",
    "en": "the of and to a in is that was for it with as on be by at this from or an are which not",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se il",
}

#: Kinds of characters, told apart by the first byte of their UTF-8 form.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\x0b\x0c\r",
    "stop": b".,;:?'\"()-",
    "exclamation": b"!",
    "symbol": bytes(set(range(33, 127)) - set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.,;:?'\"()-!")),
    "accented": bytes(range(0xC2, 0xCA)),
    "other_script": bytes([*range(0xCA, 0xF5)]),
}
_CONTINUATION = len(CLASSES) + 1
_CLASS = np.full(256, len(CLASSES), np.uint8)  # what no class names: control characters
for _i, _members in enumerate(CLASSES.values()):
    _CLASS[list(_members)] = _i
_CLASS[0x80:0xC0] = _CONTINUATION
_SPACE = list(CLASSES).index("space")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _vocabulary(lang: str | None) -> np.ndarray:
    return word_hashes(np.frombuffer(COMMON_WORDS[lang].encode(), np.uint8))[1]


def repeated_words(words: np.ndarray, width: int = 3) -> int:
    """How many words lie in a run of ``width`` words that occurs twice or more."""
    windows = window_hashes(words, width)
    if not len(windows):
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(times[which] > 1)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + width, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    seen, repeats = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.strip(b" \t\r\x0b\x0c"):
            seen.add(line)
    return repeats


def _measure(batches, keep: list[str]):
    vocabularies = {lang: _vocabulary(lang) for lang in COMMON_WORDS}
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            counts, characters, common = [], [], []
            rows = zip(texts(batch["text"]), column_words(batch["text"], fold=False), column_words(batch["text"]), batch["lang"].to_pylist(), strict=True)
            for data, (_, words), (_, folded), lang in rows:
                kinds = np.bincount(_CLASS[data], minlength=_CONTINUATION + 1)
                vocabulary = vocabularies.get(lang, np.empty(0, np.uint64))
                hits = [(folded == word).sum() for word in vocabulary]
                counts.append(
                    (
                        len(words),
                        len(data) - kinds[_CONTINUATION] - kinds[_SPACE],
                        _SYMBOL[data].sum(),
                        repeated_lines(data.tobytes()),
                        repeated_words(words),
                    )
                )
                characters.append(kinds[:_CONTINUATION].tolist())
                common.append([*map(int, hits), len(words) - int(sum(hits))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["lang"],
                    *(pa.array([int(row[i]) for row in counts], pa.int64()) for i in range(len(COUNTS))),
                    pa.array(characters, pa.list_(pa.int64())),
                    pa.array(common, pa.list_(pa.int64())),
                    *(batch[name] for name in keep),
                ],
                names=["doc_id", "reference", *COUNTS, "characters", "common", *keep],
            )


def measures(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per document the counts behind the rules, both histograms and the columns to ``keep``."""
    ship_package(docs.sparkSession)
    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")]
    taken = docs.select(*columns, *(name for name in keep if name != "lang"))
    schema = ["doc_id long", "reference string", *(f"{c} long" for c in COUNTS), "characters array<long>", "common array<long>"]
    schema += [f"{name} {taken.schema[name].dataType.simpleString()}" for name in keep]
    return taken.mapInArrow(partial(_measure, keep=list(keep)), ", ".join(schema))


def references(measured: DataFrame, min_words: int, min_documents: int) -> dict[tuple[str, str], np.ndarray]:
    """The mean histogram of every language with ``min_documents`` usable documents: a few rows for each.

    Every document counts the same, whatever its length.
    """
    usable = measured.where(~F.col("base_failed") & (F.col("n_words") >= min_words) & F.col("reference").isNotNull())
    found = {}
    for name in ("characters", "common"):
        share = usable.select("reference", F.posexplode(name).alias("i", "n"), F.aggregate(name, F.lit(0).cast("long"), lambda a, x: a + x).alias("all"))
        means = share.where("all > 0").groupBy("reference", "i").agg(F.sum(F.col("n") / F.col("all")).alias("p"), F.count("*").alias("documents"))
        rows = means.where(F.col("documents") >= min_documents).collect()
        for reference in {row.reference for row in rows}:
            values = np.array([p for _, p in sorted((row.i, row.p) for row in rows if row.reference == reference)])
            found[reference, name] = values / values.sum()
    return found


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> float:
    p = counts / counts.sum()
    middle = (p + reference) / 2

    def entropy(x: np.ndarray) -> float:
        x = x[x > 0]
        return float(-(x * np.log2(x)).sum())

    return max(0.0, entropy(middle) - (entropy(p) + entropy(reference)) / 2) ** 0.5


def _diverge(batches, found: dict[tuple[str, str], np.ndarray], keep: Sequence[str]):
    for batch in batches:
        columns = []
        for name in ("characters", "common"):
            distances = []
            for reference, counts in zip(batch["reference"].to_pylist(), batch[name].to_pylist(), strict=True):
                usual = found.get((reference, name))
                distances.append(jensen_shannon(np.array(counts), usual) if usual is not None and sum(counts) else None)
            columns.append(pa.array(distances, pa.float64()))
        kept = batch.select([*keep, "doc_id", *COUNTS, "base_failed"])
        yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*kept.schema.names, "character_distance", "word_distance"])


def quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_character_distance: float = 0.22,
    max_word_distance: float = 0.28,
    min_words_compared: int = 100,
    min_documents: int = 20,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Judge every document; one row per input row.

    Reads ``doc_id``, ``text`` and ``lang``, and passes on the columns to
    ``keep``; others are ignored, a null text has no words.  ``base_failed`` marks texts shorter than ``min_words``
    or with more than ``max_repeat_percent`` of their words in repeated runs.
    The others are kept unless their characters or common words are further
    from the language's reference than allowed; word use is compared only from
    ``min_words_compared`` words on, since short texts vary widely.  Every value
    of ``lang`` has a reference of its own.  Where it is null, or has fewer than
    ``min_documents`` documents that pass the counting rules, there is nothing
    to compare with and the distances are null.  An empty table gives an empty
    result.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = write_once(measures(docs, keep).withColumn("base_failed", failed), "quality-measures")
    found = references(measured, min_words, min_documents)
    schema = [*(f"{name} {measured.schema[name].dataType.simpleString()}" for name in keep), "doc_id long", *(f"{c} long" for c in COUNTS)]
    schema += ["base_failed boolean", "character_distance double", "word_distance double"]
    judged = measured.mapInArrow(partial(_diverge, found=found, keep=keep), ", ".join(schema))
    compared = (F.col("n_words") >= min_words_compared) & F.col("word_distance").isNotNull()
    usual = (F.coalesce("character_distance", F.lit(0.0)) <= max_character_distance) & (
        ~compared | (F.col("word_distance") <= max_word_distance)
    )
    return judged.withColumn("kept", ~F.col("base_failed") & usual)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, columns unchanged."""
    rows = located(docs)
    judged = quality_rules(rows.select("file", "at", "doc.doc_id", "doc.text", "doc.lang"), keep=PLACE)
    return without(rows, judged.where("not kept"))


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts, distances and verdict."""
    return quality_rules(read_documents(spark, tables_dir))
