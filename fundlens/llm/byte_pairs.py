"""Byte-pair encoding without merging: longest matches that may stand together.

An Aho-Corasick automaton finds the longest token that starts at each byte.
Tokens are laid end to end from the left.  Two neighbours are right if merging
their joined text gives back just these two; if not, a shorter token is
tried, and if none is left, the last one is taken back.  Each position is
given up at most once, so the time is linear in the text, and the result is
exactly that of applying the merges in order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.tables import read
from fundlens.llm.tokens import KEPT_CHUNKS, byte_alphabet, default_folder, encode_ids
from fundlens.llm.words import slices

#: How byte-level vocabularies cut a text before merging.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+" \
        r"|\p{White_Space}+(?=\p{White_Space}|\Z)|\p{White_Space}+"
BORDER = "Ā"  # no byte: ends every match


class BytePairs:
    """A byte-level vocabulary, read from a tokenizers file.

    The ids of merged tokens must follow the order of the merges.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet, vocab = byte_alphabet(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text = {i: bytes(alphabet[c] for c in t) for t, i in vocab.items() if t not in special}
        self.text |= {i: t.encode() for t, i in special.items()}
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        self.joined = {(vocab[a], vocab[b]): vocab[a + b] for a, b in pairs}
        self.parts = {whole: pair for pair, whole in self.joined.items()}
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes in the order of their ids, and where each begins."""
        tokens = [self.text.get(i, b"") for i in range(max(self.text) + 1)]
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


class Encoder:
    def __init__(self, pairs: BytePairs):
        self.pairs, self.pieces = pairs, regex.compile(PIECE)
        self.found = ahocorasick.Automaton()
        ids = {t.decode("latin-1"): i for i, t in pairs.text.items() if i not in pairs.special.values()}
        for token, i in ids.items():
            self.found.add_word(token, i)
        self.found.make_automaton()
        self.length = np.zeros(max(pairs.text) + 1, np.int64)
        self.shorter = [-1] * len(self.length)  # the longest token that begins this one
        for token, i in ids.items():
            self.length[i] = len(token)
            self.shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), -1)
        self.lengths = self.length.tolist()
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens.

        Undoes the two tokens' merges, latest first, and looks at each step
        for a merge across the border that would have come earlier.
        """
        joined, parts, limit = self.pairs.joined, self.pairs.parts, len(self.lengths)
        while True:
            if joined.get((left, right), limit) < limit:
                return False
            if left in parts and left > right:
                limit, left = left, parts[left][1]
            elif right in parts:
                limit, right = right + 1, parts[right][0]
            else:
                return True

    def _tokens(self, longest: list[int], at: int, end: int) -> list[int]:
        lengths, shorter, neighbours = self.lengths, self.shorter, self.neighbours
        tokens: list[int] = []
        given_up: set[int] = set()
        token = longest[at]
        while at < end:
            after, fits = at + lengths[token], True
            if tokens:
                pair = (tokens[-1], token)
                fits = neighbours.get(pair)
                if fits is None:
                    fits = neighbours[pair] = self._compatible(*pair)
            if fits and after not in given_up:
                tokens.append(token)
                at = after
                token = longest[at]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                given_up.add(at)
                token = tokens.pop()
                at -= lengths[token]
        return tokens

    def _learn(self, new: list[str]) -> None:
        if len(self.known) > KEPT_CHUNKS:
            self.known.clear()
        if len(self.neighbours) > 2 * KEPT_CHUNKS:
            self.neighbours.clear()
        raw = [p.encode().decode("latin-1") for p in new]
        text = BORDER.join(raw) + BORDER
        hits = np.fromiter(self.found.iter(text), np.dtype([("last", np.int64), ("token", np.int64)]))
        longest = np.full(len(text) + 1, -1)
        longest[hits["last"] + 1 - self.length[hits["token"]]] = hits["token"]  # longer ones end later
        longest, at = longest.tolist(), 0
        for piece, chars in zip(new, raw):
            self.known[piece] = encode_ids(self._tokens(longest, at, at + len(chars)))
            at += len(chars) + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        special, split = self.pairs.special, []
        for text in texts:
            if any(s in text for s in special):
                split.append([p for part in self.pairs.split_special.split(text)
                              for p in ([part] if part in special else self.pieces.findall(part))])
            else:
                split.append(self.pieces.findall(text))
        distinct = set().union(*split).difference(special)
        if len(self.known) <= KEPT_CHUNKS:
            distinct.difference_update(self.known)
        self._learn(list(distinct))
        self.known |= {s: encode_ids([i]) for s, i in special.items()}
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(BytePairs(path))
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(encoder.encode(texts), pa.binary())], ["doc_id", "ids"])
    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, at = BytePairs(path).offsets()
        for batch in batches:
            texts = []
            for row in batch.column("ids"):
                ids = np.frombuffer(row.as_py() or b"", "<u4")
                length = at[ids + 1] - at[ids]
                begins = np.cumsum(length) - length
                place = np.repeat(at[ids] - begins, length) + np.arange(int(length.sum()))
                texts.append(data[place].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
    return run


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text, as little-endian 32-bit integers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id`` and ``ids`` for every row, repeated ones too.  A null or empty
    text has no ids.  A special token's name in a text becomes its id.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _encode(tokenizer), "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The texts of rows of ``doc_id`` and ``ids``; null ids give an empty text.

    Token texts lie end to end in one table and are taken out by their
    offsets.  Bytes that are no UTF-8 (ids cut from a text) become U+FFFD.
    """
    return encoded.select("doc_id", "ids").mapInArrow(_decode(tokenizer), "doc_id long, ids binary, text string")


def encode_and_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    path = os.path.join(default_folder(), "byte_bpe_50k.json")
    both = decode_documents(encode_documents(read(spark, tables_dir, "documents"), path), path)
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
