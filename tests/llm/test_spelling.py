"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from stormline.llm import spelling


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(3)


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


def brute_force(texts, min_letters=5, min_count=3):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = [r.translate(lower) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if len(w) >= min_letters and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    result = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        result[w] = (n[w], len(near[w]), form[w], n.get(form[w]), root)
    return result


def found(spark, texts):
    rows = spelling.spelling_variants(frame(spark, texts)).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


def test_random_words_agree_with_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))) for _ in range(250)]
    words += ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(8, 24))) for _ in range(60)]
    for word in words[250:310]:
        k = rng.randrange(len(word))
        words += [word[:k] + word[k + 1 :], word[:k] + "z" + word[k + 1 :], word[:k] + "z" + word[k:]]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(20)]
    texts += [None, "", " \n", "ABABA ababa Ababa, Éaaaa éaaaa x1y2z3", "aaaaaa aaaaaa aaaaaa"]
    expected = brute_force(texts)
    assert sum(e[2] is not None for e in expected.values()) > 30
    assert found(spark, texts) == expected


def test_very_long_words(spark):
    long = "ab" * 3000
    others = [long[:4000] + long[4001:], "z" + long[1:], long[:63] + "a", long[:64], long[:63], long[:62] + "xa", "q" * 200_000]
    texts = [" ".join([long] * 6), " ".join(others * 3)]
    assert found(spark, texts) == brute_force(texts)


@pytest.mark.parametrize("texts", [[], [None, "", "a b c"], ["alone alone alone"]])
def test_few_or_no_words(spark, texts):
    assert found(spark, texts) == brute_force(texts)
