"""Groups of spelling variants: words one letter apart, attached to the most frequent spelling.

Near words are found by walking all words through a trie at once.  The trie is
a table of edges, each from a node (the letters so far) to the next letter.
A walk is a row (word, position, node, edits).  Level by level, all walks are
joined with the edges that leave their nodes; a walk without an edit may leave
its word once, by another, an extra or a missing letter.  Walks that end at
another word with one edit are the near words.

One edit leaves the first or the second half of a word as it is.  So there
are two tries, one of words read backwards, and in each a walk starts where
the first half ends: few branches are left there, and no node is visited by
more than a small share of the words.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.llm.common import write_once
from stormline.llm.shingles import mix, texts
from stormline.session import ship_package

#: Closes every word in the trie, so that no word ends inside another.
END = "."
#: Longer words are compared by the hashes of what one missing letter leaves, since a trie needs a level per letter.
LONGEST = 64
#: A task passes on its counts when it holds so many words.
WORDS_HELD = 500_000


def _counts(batches, min_letters: int):
    runs = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")
    held: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in texts(batch["text"]):
            held.update(runs.findall(text.tobytes().lower().decode()))
            if len(held) > WORDS_HELD:
                yield passed_on()
                held.clear()
    yield passed_on()


def vocabulary(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of every run of letters that is long and frequent enough; only A-Z are lower-cased."""
    ship_package(docs.sparkSession)

    def count(batches):
        return _counts(batches, min_letters)

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _readings(words: DataFrame) -> DataFrame:
    """Every word forwards and backwards, closed by the end mark."""
    ways = F.array(
        F.struct(F.lit(False).alias("backwards"), F.concat("word", F.lit(END)).alias("word")),
        F.struct(F.lit(True).alias("backwards"), F.concat(F.reverse("word"), F.lit(END)).alias("word")),
    )
    read = words.select(F.explode(ways).alias("way")).select("way.*")
    return read.withColumn("half", F.floor((F.length("word") - F.col("backwards").cast("int")) / 2).cast("int"))


def trie_edges(readings: DataFrame) -> DataFrame:
    """Edges (``backwards``, ``node``, ``letter``) of the trie.

    ``nearest`` and ``farthest`` say how many letters after the half of the
    words behind an edge it lies.
    ``only`` is the word behind the edge when there is just one; a walk is
    then compared with the rest of that word at once.  ``next`` has a bit for
    every letter that can follow, which spares walks that would end there.  A word is needed from
    one letter before its half on, where its near words start to look for it.
    """
    depths = F.sequence(F.greatest(F.col("half") - 1, F.lit(0)), F.length("word") - 1)
    steps = readings.select("backwards", "word", "half", F.explode(depths).alias("depth"))
    node, letter = F.substring("word", F.lit(1), F.col("depth")), F.substring("word", F.col("depth") + 1, F.lit(1))
    after = _bit(F.substring("word", F.col("depth") + 2, F.lit(1)))
    past = F.col("depth") - F.col("half")
    edges = steps.groupBy("backwards", node.alias("node"), letter.alias("letter")).agg(
        F.min("word").alias("only"), F.max("word").alias("last"), F.bit_or(after).alias("next"), F.min(past).alias("nearest"), F.max(past).alias("farthest")
    )
    return edges.withColumn("only", F.when(F.col("only") == F.col("last"), F.col("only"))).drop("last")


def _bit(letter: F.Column) -> F.Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def _advance(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Take every walk over the edges of its node, as far as it can go on from there.

    ``only`` is set where a walk has ended at another word.
    """

    def letter(at: F.Column) -> F.Column:
        return F.substring("word", at + 1, F.lit(1))

    position, edits = F.col("position"), F.col("edits")
    stays = F.col("letter") == letter(position)
    leaves = (edits == 0) & ~stays

    def move(allowed: F.Column, letters: int, edits: F.Column) -> F.Column:
        to = position + letters
        goes_on = F.col("next").bitwiseAND(_bit(letter(to))) != 0
        rest = F.substring("word", to + 1, F.length("word"))
        ends = (edits == 1) & (F.substring("only", F.length("node") + 2, F.length("only")) == rest)
        possible = allowed & F.when(F.col("only").isNull(), goes_on).otherwise(ends)
        return F.when(possible, F.struct(to.alias("position"), edits.cast("int").alias("edits")))

    moves = F.array(
        move(stays, 1, edits),
        move(leaves, 1, F.lit(1)),  # another letter
        move(leaves, 0, F.lit(1)),  # an extra letter
        move(leaves & (F.col("letter") == letter(position + 1)), 2, F.lit(1)),  # a missing letter
    )
    met = walks.join(edges.drop("nearest", "farthest"), ["backwards", "node"]).where((edits == 0) | stays)
    moved = met.select("backwards", "word", F.concat("node", "letter").alias("node"), "only", F.explode(moves).alias("m"))
    return moved.where("m is not null").select("backwards", "word", "m.position", "node", "m.edits", "only")


def _trie_pairs(words: DataFrame) -> DataFrame:
    """Ordered pairs of near words of up to LONGEST letters."""
    readings = write_once(_readings(words.where(F.length("word") <= LONGEST)), "spelling-readings")
    # Sorted, so that each level reads only its own part of the files.
    edges = write_once(trie_edges(readings).sortWithinPartitions("nearest"), "spelling-trie")
    half = F.col("half")
    walks = readings.select("backwards", "word", half.alias("position"), F.substring("word", F.lit(1), half).alias("node"), F.lit(0).alias("edits"))
    level, ended = 0, []
    while not walks.isEmpty():
        # The halves of near words differ by one letter at most.
        reached = edges.where((F.col("nearest") <= level + 1) & (F.col("farthest") >= level - 1))
        moved = write_once(_advance(walks, reached), "spelling-walks")
        walks = moved.where("only is null").drop("only")
        ended.append(moved.where("only is not null").select("backwards", "word", F.col("only").alias("near")))
        level += 1
    if not ended:
        return words.select("word", F.col("word").alias("near")).limit(0)

    def read(column: str) -> F.Column:
        letters = F.substring(column, F.lit(1), F.length(column) - 1)
        return F.when(F.col("backwards"), F.reverse(letters)).otherwise(letters).alias(column)

    return reduce(DataFrame.union, ended).select(read("word"), read("near"))


def _without_one(batches):
    """For every word the hash of its letters (``gap`` -1) and of what is left without each one of them."""
    for batch in batches:
        for key, word in zip(batch["id"].to_pylist(), batch["word"].to_pylist(), strict=True):
            values = mix(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64))
            factors = np.full(len(values) + 1, 0x9E3779B97F4A7C15, np.uint64)
            factors[0] = 1
            factors = np.cumprod(factors, dtype=np.uint64)
            before = np.concatenate(([np.uint64(0)], np.cumsum(values * factors[:-1], dtype=np.uint64)))
            moved = np.concatenate(([np.uint64(0)], np.cumsum(values[1:] * factors[:-2], dtype=np.uint64)))
            left = np.concatenate((before[-1:], before[:-1] + moved[-1] - moved))
            for start in range(0, len(left), 100_000):
                part = left[start : start + 100_000]
                gaps = np.arange(start - 1, start - 1 + len(part))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), key)), pa.array(gaps), pa.array(part.view(np.int64))], names=["id", "gap", "left"])


def _long_pairs(words: DataFrame) -> DataFrame:
    """Ordered pairs of near words of at least LONGEST letters."""
    named = words.where(F.length("word") >= LONGEST).select(F.xxhash64("word").alias("id"), "word")
    left = write_once(named.mapInArrow(_without_one, "id long, gap long, left long"), "spelling-long")
    a, b = (left.select(F.col("id").alias(x), F.col("gap").alias(f"gap_{x}"), "left") for x in "ab")
    one = a.where("gap_a >= 0")
    replaced = one.join(b.withColumnRenamed("gap_b", "gap_a"), ["left", "gap_a"]).where("a != b").select("a", "b")
    missing = one.join(b.where("gap_b < 0"), "left").select("a", "b")
    found = replaced.union(missing).union(missing.select("b", "a")).distinct()
    near = named.select(F.col("id").alias("b"), F.col("word").alias("near"))
    return found.join(named.withColumnRenamed("id", "a"), "a").join(near, "b").select("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) that differ by one inserted, deleted or replaced letter."""
    return _trie_pairs(words).union(_long_pairs(words)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (``word``, ``root``) to the last word; every round doubles the steps taken.

    Each form is at least twice as frequent as its word, so chains are short
    and have no cycle.
    """
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = write_once(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        forms = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return forms


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """Every frequent word of the texts with the spelling it is probably meant to have.

    Reads ``text``; other columns are ignored and a null text has no words.
    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased, that have ``min_letters`` letters and occur ``min_count``
    times.  Returns ``word``, ``n``, ``n_near`` (words one letter apart),
    ``form`` and ``form_n`` (the most frequent of these, ties to the smallest
    by code point, if at least ``dominance`` times as frequent, else null) and
    ``root`` (where following the forms ends; the word itself without one).
    An empty table gives an empty result.
    """
    words = write_once(vocabulary(docs, min_letters, min_count), "spelling-words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= dominance * F.col("n")
    judged = write_once(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
        ),
        "spelling-forms",
    )
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
