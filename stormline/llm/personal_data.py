"""Personal data: fixed patterns, and a skip-chain random field that adds what they miss.

Patterns find e-mail and network addresses, payment cards and phone numbers.
The field then labels every word that holds a digit or an @; other words
count as observed and carry no label.  Neighbouring words are linked, and so
is each word with the first one that it repeats or that ends the same way, however
far away.  Messages passed around these links make the labels of a document
agree: the number that follows "+1 (017)" once is recognised where it stands
alone.  A document in which no pattern matched is labelled too, from the
shapes of its words and their neighbours.

Potentials are piecewise estimates from pattern labels over all documents:
label frequencies by word shape, by neighbour and by skip link.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.common import read_documents, write_once
from stormline.session import ship_package

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", *KINDS]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_TRIM = ".,;:!?\"'"

#: Messages have settled when none changes by more than this; loops that never do stop after MOST_ROUNDS.
SETTLED = 1e-3
MOST_ROUNDS = 500
#: Least probability at which the field adds a span.
CONFIDENCE = 0.9


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address has one @, so each @ is tried once, from left to right."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", at + 1)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern matches, ordered by kind and start."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15]
    return found


def shape(word: str) -> int:
    """A small number for what a word looks like: digits, dots, and which marks it has."""
    digits = min(sum(c.isdigit() for c in word), 20)
    marks = [c in word for c in "@+-()="]
    marks.append(any(c.isalpha() for c in word))
    return (digits * 5 + min(word.count("."), 4)) * 128 + sum(1 << i for i, m in enumerate(marks) if m)


def _tokens(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[int], ...]:
    """Start, end, shape, pattern label, previous neighbour and first similar word of every labelled word."""
    starts, ends, shapes, labels, chain, skip = [], [], [], [], [], []
    seen: dict[str, int] = {}
    by_start = sorted((start, end, kind) for kind, start, end in spans)
    at, reach = 0, []
    for m in _TOKEN.finditer(text):
        word = m[0].strip(_TRIM)
        if not word:
            continue
        start = m.start() + m[0].index(word)
        end = start + len(word)
        while at < len(by_start) and by_start[at][0] < end:
            reach.append(by_start[at])
            at += 1
        reach = [span for span in reach if span[1] > start]
        i = len(starts)
        chain.append(i - 1 if i and start - ends[-1] <= 2 else -1)
        # Repeats share the last seven digits, or the whole word when it has fewer.
        digits = _DIGITS.sub("", word)
        key = digits[-7:] if len(digits) >= 7 else word
        skip.append(seen.get(key, -1))
        seen.setdefault(key, i)
        starts.append(start)
        ends.append(end)
        shapes.append(shape(word))
        labels.append(reach[0][2] + 1 if reach else 0)
    return starts, ends, shapes, labels, chain, skip


FIELDS = ["starts", "ends", "shapes", "labels", "chain", "skip"]


def _scan(batches):
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            found, tokens = [], []
            for text in batch["text"].to_pylist():
                spans = pattern_spans(text or "")
                found.append([x for span in spans for x in span])
                tokens.append(_tokens(text or "", spans))
            columns = [pa.array([t[i] for t in tokens], pa.list_(pa.int32())) for i in range(len(FIELDS))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int32())), *columns], names=["doc_id", "found", *FIELDS])


def potentials(scanned: DataFrame) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Log potentials by shape, along the chain and along skip links, counted over all documents.

    The counts have at most one row per shape and label, a number fixed by
    ``shape``.
    """
    words = scanned.select("labels", F.posexplode(F.arrays_zip("shapes", "labels", "chain", "skip")).alias("i", "w"))
    label = F.col("w.labels")
    unary: dict[int, np.ndarray] = {}
    for row in words.groupBy(F.col("w.shapes").alias("s"), label.alias("l")).count().collect():
        unary.setdefault(row.s, np.full(len(LABELS), 0.1))[row.l] += row["count"]
    links = []
    for name in ("chain", "skip"):
        joint = np.full((len(LABELS), len(LABELS)), 0.5)
        pairs = words.where(F.col(f"w.{name}") >= 0).select(F.get("labels", F.col(f"w.{name}")).alias("a"), label.alias("b"))
        for row in pairs.groupBy("a", "b").count().collect():
            joint[row.a, row.b] += row["count"]
        # How much more often two labels meet than they would by chance.
        links.append(np.log(joint / joint.sum()) - np.log(np.outer(joint.sum(1), joint.sum(0)) / joint.sum() ** 2))
    return {s: np.log(n / n.sum()) for s, n in unary.items()}, links[0], links[1]


def beliefs(local: np.ndarray, edges: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
    """Label probabilities after loopy belief propagation; ``edges`` hold (node, node, log potential)."""
    total = local.copy()
    if edges:
        a, b = (np.array([e[i] for e in edges]) for i in (0, 1))
        forward = np.stack([e[2] for e in edges])
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        link = np.concatenate((forward, forward.transpose(0, 2, 1)))
        back = np.concatenate((np.arange(len(a)) + len(a), np.arange(len(a))))
        messages = np.zeros((len(source), local.shape[1]))
        for _ in range(MOST_ROUNDS):
            sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + link, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
            change = np.abs(sent - messages).max()
            messages = (messages + sent) / 2  # damped, so that loops settle
            total = local.copy()
            np.add.at(total, target, messages)
            if change < SETTLED:
                break
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def added_spans(row: dict, unary: dict[int, np.ndarray], chain: np.ndarray, skip: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans of words that the field labels and no pattern covers."""
    labels = np.array(row["labels"])
    if not len(labels):
        return []
    local = np.stack([unary[s] for s in row["shapes"]])
    known = np.flatnonzero(labels)
    local[known] = -1e9  # however many repeats disagree
    local[known, labels[known]] = 0.0
    edges = [(j, i, chain) for i, j in enumerate(row["chain"]) if j >= 0] + [(j, i, skip) for i, j in enumerate(row["skip"]) if j >= 0]
    chance = beliefs(local, edges)
    best = chance.argmax(axis=1)
    new = np.flatnonzero((labels == 0) & (best > 0) & (chance.max(axis=1) >= CONFIDENCE))
    return [(int(best[i]) - 1, row["starts"][i], row["ends"][i]) for i in new]


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _label(batches, model):
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            rows = whole.slice(at, 1000).to_pylist()
            base = [list(zip(*[iter(row["found"])] * 3)) for row in rows]
            spans = [sorted({*b, *added_spans(row, *model)}) for b, row in zip(base, rows, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["doc_id"] for row in rows], pa.int64()),
                    *(pa.array([sum(s[0] == kind for s in b) for b in base], pa.int64()) for kind in range(len(KINDS))),
                    pa.array([hashlib.sha256(_joined(b).encode()).hexdigest() for b in base]),
                    pa.array(map(_joined, spans), pa.string()),
                ],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document; one row per input row.

    Reads ``doc_id`` and ``text``; other columns are ignored and a null text is
    empty.  ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count pattern
    matches, ``base_sha256`` is a digest of them, and ``spans`` lists them with
    what the field adds as ``kind:start:end`` in code points, end exclusive.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, found array<int>, " + ", ".join(f"{name} array<int>" for name in FIELDS)
    scanned = write_once(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan, schema), "personal-data")
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return scanned.mapInArrow(partial(_label, model=potentials(scanned)), f"doc_id long, {counts}, base_sha256 string, spans string")


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_documents(spark, tables_dir))
