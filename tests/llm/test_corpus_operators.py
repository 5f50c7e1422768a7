"""Corpus operators against brute force and exact round trips.

All texts are made up for the tests: random words, planted copies, and
invented addresses and numbers.
"""

import gzip
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormline.llm import classifier, exact_dedup, licences, mixing, near_dedup, packing, personal_data, quality, repeats, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, run int"


def frame(spark, texts, sources=None):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, "en", (sources or ["a"])[i % len(sources or ["a"])], len(t or ""), "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(4000)}" for _ in range(n)]

    base = [words(rng.randrange(60, 160)) for _ in range(40)]
    near = [w[:70] + ["changed"] + w[71:] for w in base[:12]]
    passage = words(55)
    shared = [words(30) + passage + words(30) for _ in range(6)]
    odd = [None, "", " \n\t ", "one", "One", "a b c d e", "x " * 3000, "tied tied", "tied tied", "tied tied"]
    return [*map(" ".join, base + near + shared), *odd, " ".join(base[0]), " ".join(words(20_000))]


OPERATORS = [
    exact_dedup.exact_duplicates,
    exact_dedup.drop_exact_duplicates,
    near_dedup.near_duplicates,
    near_dedup.drop_near_duplicates,
    quality.quality_rules,
    quality.drop_low_quality,
    mixing.mixing_report,
    mixing.mix_documents,
    packing.pack_documents,
    licences.licence_notices,
    personal_data.personal_data,
    repeats.repeated_passages,
]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(frame(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_exact_duplicates(spark, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    for row in exact_dedup.exact_duplicates(frame(spark, texts), fan_in=2, runs=8).collect():
        group = groups[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("rounds", [0, 3])
def test_near_duplicates_equal_brute_force(spark, texts, rounds, monkeypatch):
    monkeypatch.setattr(near_dedup, "PIVOT_ROUNDS", rounds)
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    sets = list(map(shingles, texts))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_dedup.near_duplicates(frame(spark, texts), 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_without_identifiers_keep_one_of_each(spark):
    alone, copied = (" ".join(f"{c}{i}" for i in range(60)) for c in "ac")
    docs = spark.createDataFrame([(None, alone), (None, copied), (7, copied), (8, copied + " end"), (None, None)], "doc_id long, text string")
    kept = near_dedup.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, alone), (7, copied)]


def test_quality_counts_and_verdict(spark, texts):
    junk = " ".join(f"w{i}###" for i in range(200))
    rows = {r.doc_id: r for r in quality.quality_rules(frame(spark, [*texts, junk, "a b\na b\n\n\nc"])).collect()}
    assert len(rows) == len(texts) + 2
    assert rows[len(texts)].n_symbols == 600 and not rows[len(texts)].kept and not rows[len(texts)].base_failed
    last = rows[len(texts) + 1]
    assert (last.n_words, last.word_chars, last.n_dup_lines, last.n_repeat_words, last.base_failed) == (5, 5, 1, 0, True)
    assert rows[0].kept and rows[texts.index("x " * 3000)].n_repeat_words == 3000


def test_clean_text_in_a_rare_language_stays(spark):
    rng = random.Random(3)

    def prose(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(120))

    rows = [(i, prose("abcdeo"), "pt") for i in range(90)] + [(i, prose("абвгде"), "ru") for i in range(90, 120)]
    rows += [(120, prose("αβγδε"), "el"), (121, prose("अआइईउ"), None), (None, prose("абвгде"), "ru"), (None, "too short", "ru")]
    rows += [(122, prose("#$%&"), "ru")]
    kept = quality.drop_low_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert Counter(r.lang for r in kept) == {"pt": 90, "ru": 31, "el": 1, None: 1}


def test_mixing_takes_each_source_to_its_target(spark, texts):
    sources = ["b", "a", None, "c"]
    rows = mixing.mixing_report(frame(spark, texts, sources)).collect()
    assert len(rows) == len(texts)
    total = sum(r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 2 * r["size"]
        by_source[sources[r.doc_id % 4]].append(r)
    for group in by_source.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
        assert group[0].target <= 2 * group[0].source_size
    assert abs(sum(g[0].target for g in by_source.values()) - 1.5 * total) < 1e-6 * total
    mixed = mixing.mix_documents(frame(spark, texts, sources))
    assert mixed.columns == frame(spark, texts).columns
    words = Counter()
    for r in mixed.collect():
        assert texts[r.doc_id].startswith(r.text)
        words[r.doc_id] += len(r.text.split())
    assert words == Counter({r.doc_id: r.taken for r in rows if r.taken})


def test_packing_holds_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*texts, "two  spaces \n\n and\tmarks’s don't ", "ünï çödé 数据 🙂 12345"]
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(frame(spark, texts), 256, with_ids=True).collect():
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.length))
    for pieces in [*sequences.values(), *documents.values()]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
    assert max(sum(n for _, n in s) for s in sequences.values()) <= 256
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 256 + 1


def test_long_texts_are_cut_where_no_token_is():
    text = "ab cd  \n ef " * 50
    assert "".join(packing.segments(text, 7)) == text and len(list(packing.segments(text, 7))) > 20


@pytest.mark.parametrize("seed", range(5))
def test_best_filling_is_the_best_sum(seed):
    rng = random.Random(seed)
    counts = {rng.randrange(3, 30): rng.randrange(1, 4) for _ in range(5)}
    sums = {0}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n + 1)}
    choice = packing.best_filling(counts, 50)
    assert all(n <= counts[length] for length, n in choice.items())
    assert sum(length * n for length, n in choice.items()) == max(s for s in sums if s <= 50)


def repeated_words(texts):
    """Places of all words in stretches of 50 that occur twice, by brute force."""
    words = [(t or "").lower().split() for t in texts]
    seen = Counter(tuple(w[i : i + 50]) for w in words for i in range(len(w) - 49))
    return {(d, i + k) for d, w in enumerate(words) for i in range(len(w) - 49) if seen[tuple(w[i : i + 50])] > 1 for k in range(50)}


def test_repeated_passages_equal_brute_force(spark, texts):
    rows = repeats.repeated_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, i) for r in rows for i in range(r.first_word, r.end_word)} == repeated_words(texts)


def test_passages_whose_core_stands_in_many_other_texts_are_found(spark):
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(9000)}" for _ in range(n)]

    texts = []
    for _ in range(12):
        passage = words(52)
        texts += [" ".join(words(9) + passage + words(9)) for _ in range(2)]
        texts += [" ".join(words(9) + passage[5:] + words(9)) for _ in range(40)]
    want = repeated_words(texts)
    assert len({d for d, _ in want}) >= 24
    rows = repeats.repeated_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, i) for r in rows for i in range(r.first_word, r.end_word)} == want


def test_repeated_passages_of_rows_without_identifier_of_their_own(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(None, passage), (7, f"start {passage}"), (7, f"three more words {passage}"), (7, "short")]
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in found} == {(None, 0, 60), (7, 1, 61), (7, 3, 63)}


def test_licence_notices(spark):
    docs = ["Some text.\nReleased under the MIT license!\nMore text.", "All rights are wrong.", None, "Licensed under\nthe Apache License, Version 2.0.", ""]
    found = {(r.doc_id, r.licence) for r in licences.licence_notices(frame(spark, docs)).collect()}
    assert found == {(0, "MIT"), (3, "Apache-2.0")}


def test_a_licence_notice_exactly_at_the_limit_is_found(spark):
    rows = licences.licence_notices(frame(spark, ["© 2024 All rights reserved."])).collect()
    assert [(r.licence, r.dice) for r in rows] == [("all-rights-reserved", 0.8)]


def test_personal_data_patterns(spark):
    docs = ["mail a.b@x.org_c@y.org, 10.0.0.300 or 10.0.0.30", "card 4111 1111 1111 1111 and +1 (017) 555-7713.", None, "4111 1111 1111 1112", ""]
    rows = {r.doc_id: r for r in personal_data.personal_data(frame(spark, docs)).collect()}
    assert rows[0].spans == "email:5:14,email:14:22,ip:38:47"
    assert rows[1].spans.startswith("card:5:24,phone:29:46")
    assert [rows[i].spans for i in (2, 3, 4)] == ["", "", ""]


def test_a_phone_number_without_prefix_is_found_where_no_pattern_matches(spark):
    # Made-up numbers.
    docs = [f"call +1 (017) 555-{7000 + i} today" for i in range(60)] + ["call (017) 555-7713 today", "it was 1984"]
    rows = {r.doc_id: r for r in personal_data.personal_data(frame(spark, docs)).collect()}
    assert (rows[60].n_phone, rows[60].spans) == (0, "phone:5:10,phone:11:19")
    assert rows[61].spans == ""


def test_messages_carry_a_label_to_a_distant_repeat():
    skip = np.full((5, 5), -2.0) + np.eye(5) * 4
    local = np.log(np.array([[0.01, 0.01, 0.01, 0.01, 0.96], [0.5, 0.1, 0.1, 0.1, 0.2]]))
    assert personal_data.beliefs(local, [(0, 1, skip)])[1].argmax() == 4
    assert personal_data.beliefs(local, [])[1].argmax() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, "http://b c", "same"), (3, None, None), (4, "u", ""), (5, "u", "long\r\n\r\n" * 900), (5, "u", "long\r\n\r\n" * 900), (6, "u", "ü")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), segment=1000)
    rows = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert Counter(r.type for r in rows) == {"response": 5, "revisit": 2}
    payloads = Counter(bytes(r.payload).decode() for r in rows if r.type == "response")
    assert payloads == {"same": 1, "": 1, "long\r\n\r\n" * 900: 2, "ü": 1}


def test_each_record_is_a_gzip_member_and_long_pages_are_cut(spark, tmp_path):
    rng = random.Random(4)
    pages = [(i, "u", "".join(rng.choices("abc <>\n", k=size))) for i, size in enumerate([0, 10, 16_000, 40_000, 200_000])]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    content = b"".join(p.read_bytes() for p in (tmp_path / "w").glob("part-*"))
    records = [list(warc.parse_records(member)) for member in warc.gzip_members(content, step=1000)]
    assert {len(r) for r in records} == {1}
    assert Counter(h["warc-type"] for ((h, _),) in records) == {"response": 5, "continuation": 2 + 12}
    assert b"".join(warc.gzip_members(content)) == gzip.decompress(content)
    read = {bytes(r.payload).decode() for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert read == {html for _, _, html in pages}


def test_a_record_of_any_length_ends_with_a_zero_byte():
    for size in (0, 1000, (1 << 24) - 4, 1 << 24):
        member = warc.gzip_member(bytes(size))
        assert member[-1] == 0 and b"".join(warc.gzip_members(member)) == bytes(size) + b"\r\n\r\n"


def test_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0


def test_co_training_separates_held_out_documents(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["the", "of", "house", "tree", f"w{rng.randrange(99)}"]) for _ in range(80)) for _ in range(60)]
    bad = [" ".join(f"#{rng.randrange(999)}$" for _ in range(80)) for _ in range(60)]
    docs = frame(spark, [t for pair in zip(good, bad) for t in pair] + [None])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(0, 60)], "doc_id long, quality int")
    rows = classifier.quality_scores(docs, labels).collect()
    assert len(rows) == 121
    assert all(r.kept == (r.doc_id % 2 == 0) for r in rows if 60 <= r.doc_id < 120)
    assert {r.score for r in classifier.quality_scores(docs, labels.where("quality = 1")).collect()} == {1.0}


def test_co_training_learns_from_every_unlabelled_document(spark):
    """Spark's sums over all rows give the fit that one array of all rows gives."""
    rng = np.random.default_rng(3)
    truth = rng.integers(0, 2, 900)
    views = [np.float32(truth[:, None] * 2.0 - 1 + rng.normal(size=(900, k))) for k in (3, 2)]
    pool = spark.createDataFrame([(a.tobytes(), b.tobytes()) for a, b in zip(views[0][60:], views[1][60:])], "content binary, metadata binary")
    labelled, y = [v[:60].astype(float) for v in views], truth[:60].astype(float)
    got = classifier.co_train(labelled, y, pool.repartition(5), rounds=1, sure=0.9)

    first = [classifier.fit_logistic(x, y) for x in labelled]
    for view, x in enumerate(views):
        odds = classifier.log_odds(views[1 - view][60:].astype(float), first[1 - view])

        def slopes(models, x=x, odds=odds, view=view):
            total = classifier.slopes(labelled[view], y, models[0])
            for label, given in ((0, odds <= -np.log(9)), (1, odds >= np.log(9))):
                part = classifier.slopes(x[60:][given].astype(float), label, models[0])
                total = [t + p * (y == label).sum() / given.sum() for t, p in zip(total, part)]
            return [total]

        assert np.allclose(got[view], classifier.newton([x.shape[1] + 1], slopes)[0], atol=1e-3)


def test_an_empty_table_has_no_scores(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, quality int")
    assert classifier.quality_scores(frame(spark, ["x"]).where("doc_id < 0"), labels).count() == 0


def test_packing_in_order_follows_the_stored_files(spark, tmp_path):
    """Documents of later files come in later sequences, and a rising source grows towards the end."""
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 200))) for _ in range(600)]
    docs = frame(spark, texts, sources=["a", "b", "c"])  # weights fall for a and rise for c
    path = str(tmp_path / "mixed")
    mixing.mix_documents(docs).write.option("maxRecordsPerFile", 150).parquet(path)
    source = {i: "abc"[i % 3] for i in range(len(texts))}
    packed = packing.pack_documents(spark.read.parquet(path), 256, in_order=True).orderBy("sequence_id", "offset").collect()
    tenth = len(packed) // 10
    share = [Counter(source[r.doc_id] for r in part)["c"] / tenth for part in (packed[:tenth], packed[-tenth:])]
    assert share[1] > share[0]
    ends = defaultdict(int)
    for row in packed:
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 256 and sorted(ends) == list(range(len(ends)))


def test_packing_in_order_moves_no_tokens(spark, tmp_path):
    """Long files are packed in stretches that follow each other, and no plan shuffles the ids."""
    rng = random.Random(4)
    texts = [None, *(" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 200))) for _ in range(400))]
    path = str(tmp_path / "documents")
    frame(spark, texts).orderBy("doc_id").coalesce(1).write.option("maxRecordsPerFile", 250).parquet(path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")  # as if the corpus were large
    try:
        packed = packing.pack_documents(spark.read.parquet(path), 256, with_ids=True, in_order=True)
        assert "Exchange hashpartitioning" not in packed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    whole = {(r.doc_id, r.start): r.ids for r in packing.pack_documents(spark.read.parquet(path), 256, with_ids=True).collect()}
    rows = packing.pack_in_order(spark.read.parquet(path), 256, with_ids=True, room=9000).orderBy("sequence_id", "offset").collect()
    assert {(r.doc_id, r.start): r.ids for r in rows} == whole and len(rows) == len(whole)
    ends, places = defaultdict(int), defaultdict(list)
    for row in rows:
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
        places[row.sequence_id].append(row.doc_id)
    assert max(ends.values()) <= 256 and sorted(ends) == list(range(len(ends)))
    assert max(max(ids) - min(ids) for ids in places.values()) < 150  # a stretch holds fewer documents than a file


def test_a_source_without_words_takes_no_part(spark):
    rows = mixing.mixing_report(frame(spark, ["a b c d", None, "e f", " "], sources=["x", "empty"])).collect()
    assert {r.doc_id: (r.size, r.taken > 0) for r in rows} == {0: (4, True), 1: (0, False), 2: (2, True), 3: (0, False)}
    assert mixing.mix_documents(frame(spark, ["", None])).count() == 0


def test_columns_may_have_any_name(spark):
    docs = frame(spark, ["a b c d e f g", "a b c d e f g", None]).withColumns({n: F.lit(n) for n in ("_row", "_sha", "_words", "file", "at", "doc")})
    for operator in (exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates, mixing.mix_documents, quality.drop_low_quality):
        result = operator(docs)
        assert result.columns == docs.columns
        assert all(r["_row"] == "_row" and r["file"] == "file" for r in result.collect())
