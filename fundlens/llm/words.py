"""Words and shingles of many texts at once, as 64-bit hashes in numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Those six are single bytes in UTF-8, so
texts are cut at byte level without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90),
                 np.arange(256) + 32, np.arange(256)).astype(np.uint8)
STEP = U64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the output."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODE = mix((np.arange(256, dtype=U64) + U64(1)) * STEP)
_powers = np.ones(1, U64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.full(max(n, 1024, 2 * len(_powers)), STEP, U64)
        _powers[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
    return _powers


class Texts(NamedTuple):
    """The UTF-8 bytes of several texts; text ``i`` is ``data[at[i]:at[i + 1]]``."""

    data: np.ndarray
    at: np.ndarray


def utf8(column: pa.Array) -> Texts:
    """The bytes of a string column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(at):
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0])


def runs(texts: pa.Array, max_bytes: int = 1_000_000) -> Iterator[slice]:
    """Cut a column into runs of rows whose texts hold about ``max_bytes``.

    Bounds the working memory; a longer text makes up a run of its own.
    """
    at, first = utf8(texts).at, 0
    while first < len(texts):
        last = int(np.searchsorted(at, at[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield slice(first, last)
        first = last


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts by the size of the texts in ``column``."""
    for run in runs(batch.column(column)):
        yield batch.slice(run.start, run.stop - run.start)


class Spans(NamedTuple):
    """Runs of bytes; those of text ``i`` are numbered ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _spans(inside: np.ndarray, at: np.ndarray) -> Spans:
    """Maximal runs of True that don't cross from one text into the next."""
    if not len(inside):
        return Spans(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64))
    edge = np.zeros(len(inside) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Spans(start, end, np.searchsorted(start, at))


def words(texts: Texts) -> Spans:
    return _spans(~IS_SPACE[texts.data], texts.at)


def lines(texts: Texts) -> Spans:
    """Lines that hold anything, without their line feed."""
    return _spans(texts.data != 10, texts.at)


def span_hashes(data: np.ndarray, spans: Spans) -> np.ndarray:
    """One hash for each span: a polynomial over its bytes, then mixed."""
    length = spans.end - spans.start
    if not len(length):
        return np.zeros(0, U64)
    begins = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(begins, length)
    codes = BYTE_CODE[data[place + np.repeat(spans.start, length)]]
    terms = codes * _power_table(int(length.max()))[place]
    return mix(np.add.reduceat(terms, begins) + length.astype(U64))


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word windows that lie in one text, and their first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    rolled = hashes[:count].copy()
    for k in range(1, n):
        rolled *= STEP
        rolled += hashes[k:count + k]
    crosses = np.zeros(len(hashes) + 1, bool)
    for k in range(1, n):
        late = first[1:-1] - k
        crosses[late[late >= 0]] = True
    whole = np.flatnonzero(~crosses[:count])
    return mix(rolled[whole]), whole


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``n``-word shingles, sorted, and where each set starts.

    A to Z are lower-cased first.  A text with fewer than ``n`` words has its
    whole word sequence as its one shingle; without words its set is empty.
    """
    texts = utf8(column)
    texts = Texts(LOWER[texts.data], texts.at)
    found = words(texts)
    hashes = span_hashes(texts.data, found)
    rolled, place = windows(hashes, found.first, n)
    cut = np.searchsorted(place, found.first)
    sets = []
    for i in range(len(column)):
        a, b = found.first[i], found.first[i + 1]
        if b - a >= n:
            sets.append(np.unique(rolled[cut[i]:cut[i + 1]]))
        else:
            short = np.full(int(b > a), b - a, U64)
            for h in hashes[a:b]:
                short = mix(short * STEP + h)
            sets.append(short)
    at = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, U64), at
