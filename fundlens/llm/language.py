"""Language identification with string kernels.

A text is the set of its byte n-grams of every length up to three (a blended
spectrum; presence, not counts), and two texts are as alike as the cosine of
their sets.  A bounded sample of labelled texts trains the classifier: some
of them are Nyström landmarks, which turn the kernel into plain features, and
kernel ridge regression learns one language against the others.  Scoring a
batch of texts is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.tables import read
from fundlens.llm.words import runs, utf8

#: Hash buckets for n-grams.
BUCKETS = 1 << 14
LONGEST = 3
UNKNOWN = "und"
#: Rows learnt from each language that has them, however many languages there are.
LEAST_OF_EACH = 30
#: Bytes of text whose n-gram table is held at once.
SLICE_BYTES = 500_000


def spectrum(column: pa.Array) -> np.ndarray:
    """Which n-grams each lower-cased text holds, as a (text, bucket) table of 0 and 1."""
    data, at = utf8(pc.utf8_lower(column.cast(pa.string())))
    present = np.zeros(len(column) * BUCKETS, np.uint8)
    text = np.repeat(np.arange(len(column), dtype=np.int64) * BUCKETS, np.diff(at))
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST + 1):
        if len(data) < n:
            break
        gram = gram[:len(data) - n + 1] * np.uint32(257) + data[n - 1:] + np.uint32(1)
        bucket = (gram * np.uint32(2654435761)) >> np.uint32(32 - 14)
        whole = text[:len(gram)] == text[n - 1:]
        present[(text[:len(gram)] + bucket)[whole]] = 1
    return present.reshape(len(column), BUCKETS)


def _unit(present: np.ndarray) -> np.ndarray:
    rows = present.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


class LanguageModel(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # packed bits, one row for each landmark
    weights: np.ndarray  # (landmark, language)

    def scores(self, present: np.ndarray) -> np.ndarray:
        marks = _unit(np.unpackbits(self.landmarks, axis=1))
        return np.clip(_unit(present) @ marks.T @ self.weights, 0, 1)


def _bitmaps(text: Column) -> Column:
    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            packed = [np.packbits(spectrum(texts[part]), axis=1) for part in runs(texts, SLICE_BYTES)]
            yield pa.array([row.tobytes() for rows in packed for row in rows], pa.binary())
    return run(text.cast("string"))


def most_of_each(counts: list[int], sample: int) -> int:
    """How many rows of each language make up ``sample`` rows, when small ones give all they have."""
    left, most = sample, 0
    for i, count in enumerate(sorted(counts)):
        most = max(left // (len(counts) - i), LEAST_OF_EACH)
        if count > most:
            break
        left -= count
    return most


def fit(labelled: DataFrame, sample: int = 3000, landmarks: int = 256, ridge: float = 0.1) -> LanguageModel | None:
    """Train on about ``sample`` rows of ``doc_id``, ``text`` and ``lang``.

    Every language gives about as many rows, or all if it has fewer, chosen by a
    hash of id and text.  Only their n-gram bitmaps, 2 KB each, reach the driver,
    and equal ones of a language once.  Rows without a language or text teach nothing;
    None if there are no others.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    most = most_of_each([*counts.values()], sample)
    large = {name: most / n for name, n in counts.items() if n > most}
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) / float(1 << 63)
    if large:
        share = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
        labelled = labelled.where(drawn < F.coalesce(F.try_element_at(share, F.col("lang")), F.lit(2.0)))
    rows = labelled.select("lang", _bitmaps(F.col("text")).alias("bits")).distinct().collect()
    if not rows:
        return None
    rows.sort()  # independent of the order in which tasks end
    languages = sorted({r.lang for r in rows})
    target = np.array([[r.lang == name for name in languages] for r in rows], np.float64)
    bits = np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1)
    # Landmarks are dealt over the languages in turn, so that rare ones have some too.
    turn = np.empty(len(rows))
    for column in target.T:
        turn[column > 0] = np.arange(int(column.sum()))
    marks = bits[np.argsort(turn, kind="stable")[:landmarks]]

    base = _unit(np.unpackbits(marks, axis=1)).astype(np.float64)
    near = np.vstack([_unit(np.unpackbits(bits[i:i + 500], axis=1)) @ base.T for i in range(0, len(bits), 500)])
    values, vectors = np.linalg.eigh(base @ base.T)
    sound = values > 1e-8 * values.max()
    to_features = vectors[:, sound] / np.sqrt(values[sound])
    features = near @ to_features
    weight = (1 / target.sum(axis=0) @ target.T)[:, None]  # each language counts as much
    weight *= len(rows) / weight.sum()
    solved = np.linalg.solve(features.T @ (weight * features) + ridge * np.eye(features.shape[1]),
                             features.T @ (weight * target))
    return LanguageModel(languages, marks, (to_features @ solved).astype(np.float32))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """The language of a text column, as a struct of ``lang_pred`` and ``score``."""
    def name(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if model and letters.any():
            scores = model.scores(spectrum(texts))
            names[letters] = np.array(model.languages, object)[scores.argmax(axis=1)[letters]]
            score[letters] = scores.max(axis=1)[letters]
        return names, score

    @F.arrow_udf("lang_pred string, score double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            named = [name(texts[part]) for part in runs(texts, SLICE_BYTES)] or [name(texts)]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([n for n, _ in named]), pa.string()),
                 pa.array(np.concatenate([s for _, s in named]))], ["lang_pred", "score"])
    return run(text.cast("string"))


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every whole text, and a score from 0 to 1.

    ``docs`` needs ``doc_id`` and ``text``; nothing else is looked at.  Returns a
    row for every row of ``docs``, repeated ones too.  A text that is null or
    has no letter is ``und`` with score 0, as is every text without a model.
    """
    return docs.select("doc_id", language_of(F.col("text"), model).alias("named")).select("doc_id", "named.*")


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, never learnt from, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
