"""Bottom-k fingerprints against exact sets, on random words."""

import random

import pytest
from pyspark.sql import functions as F

from stormline.llm import fingerprints
from stormline.llm.shingles import word_hashes


def sketch(words):
    import numpy as np

    return fingerprints.sketch(word_hashes(np.frombuffer(" ".join(words).encode(), np.uint8))[1])


def sets(words):
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_estimates_are_near_the_exact_figures():
    rng = random.Random(3)
    for share in (0, 0.3, 0.7, 1):
        a = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
        b = a[: int(3000 * share)] + [f"w{rng.randrange(10**6)}" for _ in range(2000)]
        x, y = sets(a), sets(b)
        assert fingerprints.resemblance(sketch(a), sketch(b)) == pytest.approx(len(x & y) / len(x | y), abs=0.13)
        assert fingerprints.containment(sketch(a), sketch(b)) == pytest.approx(len(x & y) / len(x), abs=0.25)
        assert fingerprints.distinct(sketch(a)) == pytest.approx(len(x), rel=0.3)


def test_small_texts_are_exact_and_parts_merge(monkeypatch):
    rng = random.Random(5)
    a, b = ([f"w{rng.randrange(12)}" for _ in range(60)] for _ in range(2))
    b[:30] = a[:30]
    x, y = sets(a), sets(b)
    assert fingerprints.resemblance(sketch(a), sketch(b)) == len(x & y) / len(x | y)
    assert fingerprints.containment(sketch(a), sketch(b)) == pytest.approx(len(x & y) / len(x))
    whole = sketch(a * 20 + b)
    monkeypatch.setattr(fingerprints, "SHINGLES_AT_ONCE", 7)
    assert (sketch(a * 20 + b) == whole).all()
    assert (fingerprints.decode(fingerprints.encode(whole)) == whole).all()


def test_rows_keep_their_columns_and_equal_texts_their_fingerprints(spark):
    texts = ["a b c d e f g", "A  b c\td e f g", None, "", "one", "a b c d e f h", "x " * 100_000]
    rows = [(i, t, "a b c d e f g", "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, sketches string")
    made = fingerprints.with_fingerprints(docs, {"own": "text", "given": "other"}, {"near": ("own", "given")}).orderBy("doc_id").collect()
    assert [r.near for r in made] == [1, 1, 0, 0, 0, pytest.approx(2 / 4), 0]
    assert [r.own_shingles for r in made] == [3, 3, 0, 0, 1, 3, 1]
    assert made[0].own == made[1].own == made[0].given and made[2].own == made[3].own == "" and made[0].sketches == "kept"
    empty = fingerprints.with_fingerprints(docs.where("false"), {"own": "text"})
    assert empty.collect() == [] and empty.columns == ["doc_id", "other", "sketches", "own", "own_shingles"]


def test_fingerprints_of_groups_equal_those_of_their_joined_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(0, 90))) for _ in range(40)]
    docs = spark.createDataFrame([(t, [None, "a", "b"][i % 3]) for i, t in enumerate(texts)] + [("", "c")], "text string, source string")
    merged = fingerprints.merged_fingerprints(fingerprints.with_fingerprints(docs, {"fingerprint": "text"}), "source")
    found = {r.source: r.fingerprint for r in merged.collect()}
    assert found["c"] == ""
    for i, source in enumerate([None, "a", "b"]):
        parts = [sketch(t.split()) for t in texts[i::3]]
        assert found[source] == fingerprints.encode(fingerprints.merge(parts))
    assert merged.where(F.col("source").isNull()).count() == 1
