"""Removing passages that occurred before, over the suffixes of a whole corpus.

Suffixes are put into buckets by their first bytes, and a bucket is refined by
the bucket numbers that the same suffixes have further on: numbers of n bytes at
two places give those of up to 2n bytes, and these serve the next step.  Sorting
all suffixes would move many times the corpus.  So each document picks the
suffixes whose half-length bucket has the least number nearby, which equal
passages pick alike, and only these are sorted.  One pick stands for a run of
passages (at most half the length); whole runs that are equal are settled at once,
and only where runs of one bucket differ are their passages sorted one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.tables import keep, read
from fundlens.llm.words import BYTE_CODE, STEP, U64, Texts, mix, slices, utf8

#: What is known of a run before sorting: nothing (3 or more), or one of these.
REPEATED, MIXED = 1, 2
PICKS = "bucket long, rest long, doc_id long, span long"
CUT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
#: A span is a number made of a stamp of the text, the start (31 bits) and the number of passages (16 bits).
START, STAMP = 16, 47


def buckets(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket numbers of the ``length`` bytes that begin at each place."""
    numbers, n = BYTE_CODE[data], 1
    while n < length and len(numbers):
        numbers, n = refined(numbers, min(n, length - n)), n + min(n, length - n)
    return numbers


def refined(numbers: np.ndarray, further: int) -> np.ndarray:
    """Numbers for longer beginnings, from those at each place and ``further`` on."""
    count = max(len(numbers) - further, 0)
    return mix(numbers[:count] * STEP + numbers[further:further + count])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    n = 1
    while n < width:
        step = min(n, width - n)
        values, n = np.minimum(values[:len(values) - step], values[step:]), n + step
    return values


def _stamps(texts: Texts) -> np.ndarray:
    """A number for each text, which tells apart texts that share an id."""
    return np.array([zlib.crc32(texts.data[a:b]) & 0xFFFF for a, b in zip(texts.at[:-1], texts.at[1:])], np.int64)


def _runs(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages that share a pick: bucket, number of the whole run, first passage, passages."""
    half = (length + 1) // 2
    inside = np.zeros(len(texts.data) + 1, bool)
    for a, b in zip(texts.at[:-1], texts.at[1:]):
        inside[a:max(b - length + 1, a)] = True
    if not inside.any():
        return (np.zeros(0, U64),) * 2 + (np.zeros(0, np.int64),) * 2
    numbers = buckets(texts.data, half)
    # The place in the low bits makes the first of equal numbers the least.
    low = U64((1 << len(numbers).bit_length()) - 1)
    picks = (_least((numbers & ~low) | np.arange(len(numbers), dtype=U64), length - half + 1) & low).astype(np.int64)
    inside = inside[:len(picks)]
    new = np.concatenate(([True], picks[1:] != picks[:-1]))
    begin = np.flatnonzero(inside & (new | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (np.concatenate((new[1:], [True])) | ~np.concatenate((inside[1:], [False]))))
    whole = [mix(numbers[at] * STEP + numbers[at + length - half]) for at in (begin, end)]
    return numbers[picks[begin]], mix(whole[0] * STEP + whole[1] + (end - begin).astype(U64)), begin, end - begin + 1


def _settled(bucket: np.ndarray, rest: np.ndarray, doc: np.ndarray, span: np.ndarray) -> pa.RecordBatch:
    """Rows to sort, with those that these rows decide taken out of their bucket.

    Later ones of equal runs are repeated for certain.  Of the differing runs in
    a bucket two remain, to tell others that the bucket is mixed.  So a frequent
    passage puts few rows into its bucket.  Each of the others gets its own.
    """
    rest = np.maximum(rest & U64((1 << 63) - 1), U64(3)).astype(np.int64)
    bucket = bucket.view(np.int64)
    order = np.lexsort((span, doc, rest, bucket))
    bucket, rest, doc, span = bucket[order], rest[order], doc[order], span[order]
    if len(order):
        new_bucket = np.concatenate(([True], bucket[1:] != bucket[:-1]))
        new_rest = new_bucket | np.concatenate(([True], rest[1:] != rest[:-1]))
        first = np.maximum.accumulate(np.where(new_rest, np.arange(len(order)), 0))
        kind = np.cumsum(new_rest)
        nth = kind - kind[np.maximum.accumulate(np.where(new_bucket, np.arange(len(order)), 0))]
        repeated = (doc != doc[first]) | (span != span[first])
        decided = np.where(repeated, REPEATED, np.where(nth > 1, MIXED, 0))
        own = mix(doc.view(U64) * STEP + span.view(U64)).view(np.int64)
        bucket, rest = np.where(decided > 0, own, bucket), np.where(decided > 0, decided, rest)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (bucket, rest, doc, span)],
                                      ["bucket", "rest", "doc_id", "span"])


def _pick(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = utf8(part.column("text"))
                bucket, rest, begin, count = _runs(texts, length)
                row = np.searchsorted(texts.at, begin, side="right") - 1
                doc = part.column("doc_id").to_numpy()[row]
                span = _stamps(texts)[row] << STAMP | (begin - texts.at[row]) << START | count
                yield _settled(bucket, rest, doc, span)
    return run


def _spell_out(length: int):
    """The passages of given runs, one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = utf8(part.column("text"))
                row, start, count = _own_spans(part.column("spans"), _stamps(texts))
                size = count + length - 1
                at = np.cumsum(size) - size
                place = np.arange(int(size.sum())) - np.repeat(at, size) + np.repeat(texts.at[row] + start, size)
                numbers = buckets(texts.data[place], length)
                offset = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
                numbers = numbers[np.repeat(at, count) + offset] if len(offset) else np.zeros(0, U64)
                row = np.repeat(row, count)
                span = _stamps(texts)[row] << STAMP | (np.repeat(start, count) + offset) << START | 1
                yield _settled(numbers, np.zeros(len(span), U64), part.column("doc_id").to_numpy()[row], span)
    return run


def _own_spans(column: pa.Array, stamps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and passages of the spans that belong to each row's text."""
    spans = column.flatten().to_numpy()
    lengths = np.array([len(s.values) if s.is_valid else 0 for s in column], np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    own = spans >> STAMP == stamps[row]
    spans = spans[own]
    return row[own], spans >> START & 0x7FFFFFFF, spans & 0xFFFF


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = utf8(part.column("text"))
                row, start, count = _own_spans(part.column("spans"), _stamps(texts))
                change = np.zeros(len(texts.data) + 1, np.int64)
                np.add.at(change, texts.at[row] + start, 1)
                np.add.at(change, texts.at[row] + start + count + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed, kept = [], []
                for a, b in zip(texts.at[:-1], texts.at[1:]):
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[a:b], [False]))))
                    removed.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                    kept.append(texts.data[a:b][~gone[a:b]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(texts.at)),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])
    return run


def _compare(picks: DataFrame) -> DataFrame:
    """Sort the rows of each bucket; those repeated, and those of mixed buckets to look at closer."""
    in_bucket = Window.partitionBy("bucket").orderBy("rest", "doc_id", "span")
    all_of_it = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    alike = Window.partitionBy("bucket", "rest").orderBy("doc_id", "span")
    me = F.struct("doc_id", "span")
    mixed = F.min("rest").over(all_of_it) < F.max("rest").over(all_of_it)
    return (picks.withColumn("mixed", mixed | (F.col("rest") == MIXED))
            .withColumn("repeated", (F.first(me).over(alike) != me) | (F.col("rest") == REPEATED))
            .where("mixed or repeated").select("doc_id", "span", "repeated"))


def _with_spans(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    spans = found.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return docs.join(spans, "doc_id", how).select("doc_id", "text", "spans")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte that lies in a passage of ``length`` bytes that occurred before.

    Texts are taken as UTF-8 bytes.  A passage occurred before if the same bytes
    start in a document with a smaller ``doc_id``, or earlier in the same one; they
    may overlap.  Passages are judged on the texts as given, not on what is left.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``length`` may
    be 4 to 60,000.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_bytes`` of the whole
    text, the ``removed`` runs (``start`` and ``end`` in bytes, as long as possible), and
    the bytes ``kept``, which may begin or end inside a character.

    A null text counts as empty.  Rows without an id come after all others.  Rows
    with one id and one text are one document, and get the same result; rows
    with one id and other texts follow each other in a fixed order.
    """
    last = F.lit((1 << 63) - 1)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), F.col("text").cast("string"))
    found = keep(_compare(docs.mapInArrow(_pick(length), PICKS)), "repeated-runs")
    mixed = _with_spans(docs, found.where("not repeated"), "inner")
    single = _compare(mixed.mapInArrow(_spell_out(length), PICKS)).where("repeated")
    cut = _with_spans(docs, found.where("repeated").union(single), "left").mapInArrow(_cut(length), CUT)
    return cut.withColumn("doc_id", F.nullif("doc_id", last))


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages of 100 bytes take from each document, with a checksum of the rest."""
    return remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
