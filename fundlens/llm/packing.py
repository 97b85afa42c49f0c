"""Packing documents into training sequences of bounded length.

Each partition keeps a fixed number of open windows.  A document goes into
the window that it fills best; when none has room, the fullest window takes
as much as it can hold and is emitted.  At the end the windows left open are
merged.  No document leaves its partition, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.tables import read
from fundlens.llm.tokens import WordEncoder, default_folder, encode_ids
from fundlens.llm.words import slices

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
#: Sequences that one partition can number.
PARTITION_STRIDE = 1 << 36


class Piece(NamedTuple):
    """Ids ``start`` to ``start + length`` of one document."""

    doc: int | None
    start: int
    length: int
    ids: bytes
    total: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (self._replace(length=n, ids=self.ids[:4 * n]),
                self._replace(start=self.start + n, length=self.length - n, ids=self.ids[4 * n:]))


class Packer:
    """Places pieces into open windows; yields each window once it is closed."""

    def __init__(self, capacity: int, windows: int, least_cut: int):
        self.capacity, self.windows, self.least_cut = capacity, windows, least_cut
        self.open: list[tuple[int, list[Piece]]] = []  # room left, pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if not piece.length:
            return
        fitting = [i for i, (room, _) in enumerate(self.open) if room >= piece.length]
        if fitting:
            best = min(fitting, key=lambda i: self.open[i][0])
            room, held = self.open.pop(best)
        elif len(self.open) < self.windows:
            room, held = self.capacity, []
        else:
            fullest = min(range(len(self.open)), key=lambda i: self.open[i][0])
            room, held = self.open.pop(fullest)
            if room >= self.least_cut:
                head, piece = piece.cut(room)
                held.append(head)
            yield held
            room, held = self.capacity, []
        held.append(piece)
        if room == piece.length:
            yield held
        else:
            self.open.append((room - piece.length, held))

    def finish(self) -> Iterator[list[Piece]]:
        """Merge what is left: full windows, then ones as long as a power of two."""
        left = [p for _, held in sorted(self.open, key=lambda w: w[0]) for p in held]
        self.open, tokens = [], sum(p.length for p in left)
        while tokens:
            size = min(self.capacity, 1 << (tokens.bit_length() - 1))
            room, held = size, []
            while room:
                piece = left.pop(0)
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    left.insert(0, rest)
                held.append(piece)
                room -= piece.length
            tokens -= size
            yield held


def _packer(path: str, end_id: int, capacity: int, windows: int, least_cut: int):
    def rows(sequences: list[list[Piece]], first: int) -> pa.RecordBatch:
        flat = [p for held in sequences for p in held]
        offsets = [o for held in sequences for o in np.cumsum([0, *(p.length for p in held[:-1])])]
        numbers = [first + k for k, held in enumerate(sequences) for _ in held]
        columns = [pa.array(c, t) for c, t in zip(
            zip(*flat) if flat else [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(path), Packer(capacity, windows, least_cut)
        number, end = TaskContext.get().partitionId() * PARTITION_STRIDE, encode_ids([end_id])
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                closed: list[list[Piece]] = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    closed += packer.add(Piece(doc, 0, len(ids) // 4, ids, len(ids) // 4))
                yield rows(closed, number)
                number += len(closed)
        yield rows(list(packer.finish()), number)
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048,
                   windows: int = 32, least_cut: int = 32) -> DataFrame:
    """Pack every document's tokens, followed by ``end_id``, into sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row for each piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens`` (tokens of the
    whole document), ``sequence_id`` and ``offset`` in that sequence.  A sequence
    is filled without gaps up to ``capacity``, short of ``least_cut`` tokens at
    most; the last few of a partition are as long as a power of two instead.

    A null or empty text is packed as its end token alone.  Repeated rows are
    packed as often as they occur, and a null ``doc_id`` stays null.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _packer(tokenizer, end_id, capacity, windows, least_cut), PIECES)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read(spark, tables_dir, "documents"),
                            os.path.join(default_folder(), "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
