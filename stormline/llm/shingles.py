"""Word shingles as 64-bit hashes, and their MinHash signatures, for whole Arrow batches.

All work is done on the UTF-8 bytes of a column at once.  A word's hash is a
polynomial over its bytes, read off running sums, so no Python object is made
per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Most bytes of text hashed at a time; one longer text is cut between words.
SEGMENT = 1 << 21

_RANDOM = np.random.default_rng(20)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUE = _RANDOM.integers(1, np.iinfo(np.uint64).max, 256, np.uint64)
_FOLDED = _VALUE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for base in (_BASE, inverse):
            factors = np.full(n + 1, base, np.uint64)
            factors[0] = 1
            _POWERS.append(np.cumprod(factors, dtype=np.uint64))
        del _POWERS[:-2]
    return _POWERS[0], _POWERS[1]


def _hash_segment(data: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_IS_SPACE[data]
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _VALUE)[data] * power[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in UTF-8 bytes; ``fold`` takes A-Z as lower case."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        s, h = _hash_segment(data[at:end], fold)
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every text of a column; a null text has none."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return (data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def column_words(column: pa.Array, fold: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start offsets and hashes of the words of every text, hashing short texts together."""
    group: list[np.ndarray] = []
    size = 0
    gap = np.array([32], np.uint8)

    def flush() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts, hashes = word_hashes(np.concatenate([x for t in group for x in (t, gap)]), fold)
        begins = np.cumsum([0, *(len(t) + 1 for t in group)])
        cuts = np.searchsorted(starts, begins)
        for i, begin in enumerate(begins[:-1]):
            yield starts[cuts[i] : cuts[i + 1]] - begin, hashes[cuts[i] : cuts[i + 1]]

    for text in texts(column):
        group.append(text)
        size += len(text) + 1
        if size > SEGMENT // 4:
            yield from flush()
            group, size = [], 0
    if group:
        yield from flush()


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words, in text order; empty when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, width):
        total *= _BASE
        total += words[i : i + n]
    return mix(total)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles; fewer words than ``width`` make one shingle, no words none."""
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return rng.integers(0, 1 << 32, count, np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, count, np.uint32)


def signature(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of every hash function over a set that is not empty."""
    factor, shift = functions
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factor), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 1024):  # small enough for the processor's cache
        block = factor[:, None] * values[None, start : start + 1024]
        block += shift[:, None]
        np.minimum(lowest, block.min(axis=1), out=lowest)
    return lowest
