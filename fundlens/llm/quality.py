"""Quality of a text by how much of it repeats itself.

Words and lines are hashed in numpy, a slice of texts at a time.  Rolling
over several window lengths shows which words lie in passages that the same
text holds twice or more, however they are laid out.  A short window over
characters finds marks that recur between or behind words, as in menus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.tables import read
from fundlens.llm.words import (IS_SPACE, STEP, Spans, U64, lines, mix, runs, span_hashes, utf8,
                                windows, words)

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
#: For each window length in words, the largest share of a text's word
#: characters that may lie in windows found twice or more.  Ordinary prose often
#: repeats two to four words, so those limits only meet texts made of little else.
#: Longer windows lie within repeated shorter ones, so their limits are lower.
MOST_REPEATED = {2: 0.80, 3: 0.70, 4: 0.65, 5: 0.24, 8: 0.22, 12: 0.20}
#: The largest share of word characters in lines equal to an earlier line.
MOST_IN_REPEATED_LINES = 0.25
#: Characters in a window of marks: punctuation, symbols and the space around them in a line.
MARK_WINDOW = 3
#: The largest share of a text's characters that may lie in such windows found twice or more.
#: Prose stays far below it.
MOST_IN_REPEATED_MARKS = 0.20
IS_MARK = np.array([b < 128 and not chr(b).isalnum() and b not in (10, 13) for b in range(256)])
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, again


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the values between each two places in ``first``."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[first[1:]] - total[first[:-1]]


def _mark_chars(texts) -> np.ndarray:
    """Characters of each text in windows of marks that it holds more than once."""
    data, n = texts.data, MARK_WINDOW
    covered = np.zeros(len(data), bool)
    if len(data) >= n:
        marks = np.lib.stride_tricks.sliding_window_view(IS_MARK[data], n).all(axis=1)
        place = np.flatnonzero(marks)
        owner = np.searchsorted(texts.at, place, side="right") - 1
        seen = np.stack([data[place + k] for k in range(n)])
        # White space alone is layout, and a window must not reach into the next text.
        inside = ~IS_SPACE[seen].all(axis=0) & (place + n <= texts.at[owner + 1])
        place, owner, seen = place[inside], owner[inside].astype(U64), seen[:, inside].astype(U64)
        key = owner
        for row in seen:
            key = key * U64(256) + row
        shared, _ = _repeated(key)
        for k in range(n):
            covered[place[shared] + k] = True
    return _sums(covered, texts.at)


def measure(column: pa.Array, lengths: list[int]) -> dict[str, np.ndarray]:
    """Counts for each text; ``chars_N`` are word characters in repeated N-word windows."""
    texts = utf8(column)
    found = words(texts)
    starts_char = (texts.data & 0xC0) != 0x80
    chars = np.concatenate(([0], np.cumsum(starts_char)))
    size = chars[found.end] - chars[found.start]
    owner = np.repeat(np.arange(len(column)), np.diff(found.first)).astype(U64)
    hashes = span_hashes(texts.data, found)
    out = {"n_words": np.diff(found.first), "word_chars": _sums(size, found.first),
           "n_symbols": _sums(SYMBOLS[texts.data], texts.at)}

    rows = lines(texts)
    in_words = np.concatenate(([0], np.cumsum(starts_char & ~IS_SPACE[texts.data])))
    row_chars = in_words[rows.end] - in_words[rows.start]
    row_owner = np.repeat(np.arange(len(column)), np.diff(rows.first)).astype(U64)
    _, again = _repeated(mix(span_hashes(texts.data, Spans(*rows)) + row_owner * STEP))
    again &= row_chars > 0
    out |= {"n_dup_lines": _sums(again, rows.first), "line_chars": _sums(row_chars * again, rows.first)}

    out |= {"chars": _sums(starts_char, texts.at), "mark_chars": _mark_chars(texts)}
    for n in lengths:
        rolled, place = windows(hashes, found.first, n)
        shared, _ = _repeated(mix(rolled + owner[place] * STEP))
        edge = np.zeros(len(hashes) + 1, np.int64)
        edge[place[shared]] += 1
        edge[place[shared] + n] -= 1
        covered = np.cumsum(edge[:-1]) > 0
        out[f"words_{n}"] = _sums(covered, found.first)
        out[f"chars_{n}"] = _sums(size * covered, found.first)
    return out


def judge(text: Column, limits: dict[int, float] | None = None,
          line_limit: float = MOST_IN_REPEATED_LINES, mark_limit: float = MOST_IN_REPEATED_MARKS) -> Column:
    """The measures and verdict of a text column, as a struct of ``VERDICT``'s fields."""
    limits = limits or MOST_REPEATED

    def verdicts(texts: pa.Array) -> pa.Array:
        m = measure(texts, sorted({5, *limits}))
        m["n_repeat_words"] = m["words_5"]
        failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        kept = ~failed & (m["line_chars"] <= line_limit * m["word_chars"])
        kept &= m["mark_chars"] <= mark_limit * m["chars"]
        for n, share in limits.items():
            kept &= m[f"chars_{n}"] <= share * m["word_chars"]
        return pa.StructArray.from_arrays(
            [*(pa.array(m[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(kept)],
            [*COUNTS, "base_failed", "kept"])

    @F.arrow_udf(VERDICT)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [verdicts(texts[part]) for part in runs(texts)]
            yield pa.concat_arrays(parts) if parts else verdicts(texts)
    return run(text.cast("string"))


def repetition_quality(docs: DataFrame, limits: dict[int, float] | None = None,
                       line_limit: float = MOST_IN_REPEATED_LINES,
                       mark_limit: float = MOST_IN_REPEATED_MARKS) -> DataFrame:
    """Measure every whole text's repetition and judge it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row for every row of ``docs``, repeated ones too: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in 5-word windows found twice or more),
    ``base_failed`` (under ten words, or over a fifth of them repeated) and
    ``kept``: not failed, and no window length, line or marks over its limit.  A null or
    empty text has zero counts and fails.
    """
    judged = docs.select("doc_id", judge(F.col("text"), limits, line_limit, mark_limit).alias("judged"))
    return judged.select("doc_id", "judged.*")


def repetition_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and a verdict for every document."""
    return repetition_quality(read(spark, tables_dir, "documents"))
