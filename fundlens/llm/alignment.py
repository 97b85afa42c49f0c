"""How the tokens of two vocabularies correspond over a whole corpus.

Both encoders cut at a single space between two other characters, so a text is
cut there and each distinct part is encoded and aligned once.  Texts are handled
in blocks; a block numbers its parts and its linked id pairs.  Most links join a
token with the one of the same bytes.  These are counted in a vector as long as
the vocabulary, once for each task; only the other pairs are shuffled to add up
their documents, once for each block.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.byte_pairs import PIECE, BytePairs
from fundlens.llm.tables import keep, read
from fundlens.llm.tokens import default_folder
from fundlens.llm.words import runs

#: Bytes of text in a block, about; a longer text makes up a block of its own.
BLOCK_BYTES = 500_000
#: Blocks that one partition can number.
PARTITION_STRIDE = 1 << 32
BORDER = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
#: A space at either end of a text or beside other white space.
UNEVEN = re.compile(r" (?:(?<=\A )|(?<=\s )|(?=\s|\Z))")
#: Parts kept at most; then only those of the present block stay, which changes no result.
KEPT_PARTS = 60_000
#: Texts that a worker gets at once; they hold several blocks.
BATCH_TEXTS = 2_500
BLOCKS = ("block long, doc_id array<long>, figures array<long>, groups array<string>, sizes array<int>, "
          "packed array<binary>, pairs array<long>, docs array<int>")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups string")


class Vocabularies:
    """A byte-level vocabulary (A) and a piece vocabulary (B), both as bytes."""

    def __init__(self, byte_path: str, piece_path: str):
        pairs = BytePairs(byte_path)
        special = set(pairs.special.values())
        ranks = {t: i for i, t in pairs.text.items() if i not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=PIECE.replace(r"\Z", r"\z"), mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = [pairs.text.get(i, b"") for i in range(max(pairs.text) + 1)]
        names = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(n[1:-1], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode()
                        for i, n in enumerate(names)]
        # Of two ids with the same bytes, a piece goes before a lone byte.
        ids = {self.b_bytes[i]: i for i in sorted(range(len(names)), key=self.b.is_byte, reverse=True)}
        self.same = np.array([ids.get(t, -1) for t in self.a_bytes])

    @property
    def same_pairs(self) -> np.ndarray:
        """For each id of A, the pair with the id of B that has its bytes, or -1."""
        return np.where(self.same < 0, -1, np.arange(len(self.same)) * len(self.b_bytes) + self.same)


class Aligner:
    """Aligned parts of texts; each distinct part is worked out once and kept."""

    def __init__(self, vocabularies: Vocabularies):
        self.words = vocabularies
        self.bytes = [(np.frombuffer(b"".join(t), np.uint8), np.array([len(x) for x in t]))
                      for t in (vocabularies.a_bytes, vocabularies.b_bytes)]
        self.size = max(len(vocabularies.a_bytes), len(vocabularies.b_bytes))
        self.names = [f"{i}{mark}" for mark in ",|;\n" for i in range(self.size)]
        #: groups, numbers of tokens of A and B and of groups, and the linked pairs as 64-bit numbers
        self.known: dict[str, tuple[str, int, int, int, bytes] | None] = {}

    def _joined(self, side: int, ids: np.ndarray) -> np.ndarray:
        data, length = self.bytes[side]
        return data[_places(np.cumsum(length) - length, length, ids)]

    def learn(self, parts: list[str]) -> None:
        """Align parts, each taken with the space before it."""
        if not parts:
            return
        # Parts without white space at their ends can stand side by side; others are encoded alone.
        alone = [p for p in parts if p != p.strip()]
        if alone:
            parts = [p for p in parts if p == p.strip()] + alone
        together = " ".join(parts[:len(parts) - len(alone)])
        b_ids = self.words.b.encode(parts, num_threads=1)
        a_ids = map(self.words.a.encode_ordinary, map(" ".__add__, [together, *alone] if together else alone))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        text = np.frombuffer((" " + " ".join(parts)).encode(), np.uint8)
        if not all(np.array_equal(self._joined(side, ids), text) for side, ids in enumerate((a, b))):
            if len(parts) == 1:
                self.known[parts[0]] = None
            else:
                self.learn(parts[:len(parts) // 2])
                self.learn(parts[len(parts) // 2:])
            return
        a_end, b_end = (np.cumsum(self.bytes[side][1][ids]) for side, ids in enumerate((a, b)))
        # Between two neighbouring ends of either side lies one link.
        is_end = np.zeros(len(text) + 1, bool)
        is_end[a_end] = is_end[b_end] = True
        ends = np.flatnonzero(is_end)
        i, j = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        pairs = (a[i] * len(self.words.b_bytes) + b[j]).tobytes()
        closed = np.flatnonzero((a_end[i] == ends) & (b_end[j] == ends))
        n_b = list(map(len, b_ids))
        last_a = np.searchsorted(a_end, b_end[np.cumsum(n_b) - 1])  # each part's last token of A
        n_a = np.diff(last_a, prepend=-1).tolist()
        last = np.searchsorted(i[closed], last_a)  # and its last group
        # Groups in order, in each first A and then B; a mark after each token tells what follows.
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[i[closed]], b_mark[j[closed]] = 1, 2
        b_mark[j[closed[last]]] = 3
        group = np.concatenate((2 * np.searchsorted(i[closed], np.arange(len(a))),
                                2 * np.searchsorted(j[closed], np.arange(len(b))) + 1))
        tokens = np.concatenate((a_mark * self.size + a, b_mark * self.size + b))[np.argsort(group, kind="stable")]
        groups = "".join(map(self.names.__getitem__, tokens.tolist())).split("\n")
        cuts = [0, *(8 * closed[last] + 8).tolist()]
        self.known.update(zip(parts, zip(groups, n_a, n_b, np.diff(last, prepend=-1).tolist(),
                                         map(pairs.__getitem__, map(slice, cuts[:-1], cuts[1:])))))

    def block(self, texts: list[str | None], digest: bool) -> tuple[dict, np.ndarray]:
        """The parts and links of texts as numbers, and each pair's count of documents."""
        split = [[] if not t else BORDER.split(t) if UNEVEN.search(t) else t.split(" ") for t in texts]
        number = {part: k for k, part in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        if len(self.known) > KEPT_PARTS:
            self.known = {part: self.known[part] for part in number if part in self.known}
        self.learn([part for part in number if part not in self.known])
        found = [self.known[part] for part in number]
        if None in found:
            split = [[] if any(self.known[part] is None for part in s) else s for s in split]
            found = [f or ("", 0, 0, 0, b"") for f in found]
        parts = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
        n_parts = np.array(list(map(len, split)), np.int64)
        names, *sizes, linked = zip(*found) if found else ((),) * 5
        n_links = np.array(list(map(len, linked)), np.int64) // 8
        pairs, links = np.unique(np.frombuffer(b"".join(linked), np.int64), return_inverse=True)
        # Each document counts once for a pair.
        owner, part = np.divmod(_distinct(np.repeat(np.arange(len(texts)), n_parts) * len(found) + parts),
                                max(len(found), 1))
        held = links[_places(np.cumsum(n_links) - n_links, n_links, part)]
        held = _distinct(np.repeat(owner, n_links[part]) * len(pairs) + held)
        docs = np.bincount(held % max(len(pairs), 1), minlength=len(pairs))
        named, end = list(map(names.__getitem__, parts.tolist())), np.cumsum(n_parts)
        groups = [";".join(named[i:j]) for i, j in zip((end - n_parts).tolist(), end.tolist())]
        if digest:
            groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
        figures = [_sums(np.array(x, np.int64)[parts], n_parts) for x in (*sizes, n_links)]
        numbers = [x.astype(np.int32) for x in (n_parts, parts, n_links, links)]
        return {"figures": np.stack(figures, axis=1).reshape(-1), "groups": groups, "sizes": list(map(len, numbers)),
                "packed": [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in numbers], "pairs": pairs}, docs


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; sorting numbers is faster here than hashing them."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of runs of values, one run after another."""
    total, end = np.concatenate(([0], np.cumsum(values))), np.cumsum(lengths)
    return total[end] - total[end - lengths]


def _places(begin: np.ndarray, length: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The places ``begin`` to ``begin + length`` of each chosen run, one run after another."""
    size = length[chosen]
    return np.repeat(begin[chosen] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def _blocks(byte_path: str, piece_path: str, digest: bool):
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64()))] + [
        (name, pa.list_({"groups": pa.string(), "packed": pa.binary(), "pairs": pa.int64(),
                         "figures": pa.int64()}.get(name, pa.int32())))
        for name in ("figures", "groups", "sizes", "packed", "pairs", "docs")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabularies(byte_path, piece_path)
        aligner, same_pairs = Aligner(words), words.same_pairs
        same_docs = np.zeros(len(same_pairs), np.int64)
        number = TaskContext.get().partitionId() * PARTITION_STRIDE
        for batch in batches:
            for part in runs(batch.column("text"), BLOCK_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                block, docs = aligner.block(rows.column("text").to_pylist(), digest)
                a = block["pairs"] // len(words.b_bytes)
                alike = same_pairs[a] == block["pairs"]
                same_docs[a[alike]] += docs[alike]
                values = {"doc_id": rows.column("doc_id"), **block, "docs": np.where(alike, 0, docs)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), *(_one_list(values[f.name], f.type) for f in list(schema)[1:])],
                    schema=schema)
                number += 1
        used = np.flatnonzero(same_docs)
        last = {"pairs": same_pairs[used], "docs": same_docs[used]}
        yield pa.RecordBatch.from_arrays([pa.array([None], f.type) if f.name not in last else
                                          _one_list(last[f.name], f.type) for f in schema], schema=schema)
    return run


def _one_list(values, kind: pa.ListType) -> pa.Array:
    flat = values if isinstance(values, pa.Array) else pa.array(values, kind.value_type)
    return pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)


def _scores(n_b: int, same: dict[int, int], best: dict[int, int]):
    """Sum up each document's links by the corpus-wide counts of their pairs."""
    top = np.zeros(max(best, default=0) + 1, np.int64)
    top[list(best)] = list(best.values())

    def run(block: pa.Table) -> pa.Table:
        doc_id, groups, answers, sizes, packed, *numbers = (block.column(c).chunk(0)[0].values for c in (
            "doc_id", "groups", "answers", "sizes", "packed", "figures", "pairs"))
        figures, pairs = (x.to_numpy(zero_copy_only=False) for x in numbers)
        n_parts, parts, n_links, links = (
            np.frombuffer(pa.decompress(x, 4 * n, "zstd"), np.int32).astype(np.int64)
            for x, n in zip(packed.to_pylist(), sizes.to_pylist()))
        count = np.fromiter(map(same.get, pairs.tolist(), repeat(0)), np.int64)
        if answers is not None:
            place, found = (answers.field(k).to_numpy() for k in (0, 1))
            count[place] = found
        is_best = count == top[np.minimum(pairs // n_b, len(top) - 1)]
        scores = [_sums(_sums(x[links], n_links)[parts], n_parts) for x in (is_best, count)]
        return pa.table([doc_id, *map(pa.array, figures.reshape(-1, 4).T), *map(pa.array, scores), groups],
                        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    return run


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, digest: bool = False) -> DataFrame:
    """Align the tokens that two vocabularies give each whole text.

    ``byte_path`` names a byte-level tokenizers file (A), ``piece_path`` a
    sentencepiece model with byte fallback (B).  A encodes the text with a space
    before it, which B adds itself; special tokens' names are plain text.  ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored.

    Returns one row for each row of ``docs``: the numbers of tokens (``n_a``,
    ``n_b``), of ``n_groups`` between bytes where tokens of both end, and of
    ``n_links`` (pairs of tokens that share bytes); ``count_sum``, over the links, of
    the number of documents that hold the link's pair of ids; ``n_best``, the links
    whose number is the highest of any pair with that id of A; and ``groups``, as
    ``a1,a2|b1;a3|b2``.  These are long; with ``digest`` only their SHA-256 is kept.

    A null or empty text has no tokens, nor has one whose bytes do not come back
    from its tokens (one that holds U+2581): zeros and empty ``groups``.  Repeated
    rows count as documents of their own.

    The driver gets one number for each id of A at most, twice.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    conf, setting = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(setting)
    conf.set(setting, BATCH_TEXTS)
    try:
        blocks = keep(docs.mapInArrow(_blocks(byte_path, piece_path, digest), BLOCKS), "aligned-blocks")
    finally:
        conf.set(setting, before)
    n_b = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "held")).select(
        "block", "place", "held.pairs", "held.docs")
    same = {r[0]: r[1] for r in held.where("block is null").groupBy("pairs").agg(F.sum("docs")).collect()}
    asked = held.where("block is not null and docs > 0")
    counts = keep(asked.groupBy("pairs").agg(F.sum("docs").alias("count")), "pair-counts")
    best = {r[0]: r[1] for r in counts.groupBy(F.expr(f"pairs div {n_b}")).agg(F.max("count")).collect()}
    for pair, count in same.items():
        best[pair // n_b] = max(count, best.get(pair // n_b, 0))
    answers = asked.join(counts, "pairs").groupBy("block").agg(
        F.collect_list(F.struct("place", "count")).alias("answers"))
    # Each block is a group of its own, so a task holds one at a time, however many it gets.
    return (blocks.where("block is not null").drop("docs").join(answers, "block", "left")
            .groupBy("block").applyInArrow(_scores(n_b, same, best), ALIGNED))


def align_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment figures of every document, with a checksum of its groups."""
    folder = default_folder()
    aligned = align_documents(read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                              os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
