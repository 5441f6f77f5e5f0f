"""Packing tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How the tokenizer cuts a text before merging bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


def load_encoder(path: str):
    """The byte-level BPE encoder whose ranks stand in the file at ``path``."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


class OpenBins:
    """A bounded number of open sequences, found by their free space.

    Bit ``f`` of ``free`` is set while a sequence with ``f`` free places is
    open, so the best fit for a piece is the lowest set bit from its length up.
    When more than ``most`` are open, the fullest closes.
    """

    def __init__(self, length: int, most: int, first_id: int):
        self.length, self.most, self.next_id = length, most, first_id
        self.free, self.by_free, self.count = 0, [[] for _ in range(length + 1)], 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        sequence = bins.pop()
        if not bins:
            self.free &= ~(1 << free)
        self.count -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into the best-fitting sequence; return that sequence and the piece's offset."""
        if fitting := self.free >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        if rest := free - size:
            self.by_free[rest].append(sequence)
            self.free |= 1 << rest
            self.count += 1
            if self.count > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.length - free


def pack(docs: DataFrame, ranks_path: str, length: int = 1024, end_id: int = 2, open_bins: int = 1024, with_ids: bool = False) -> DataFrame:
    """Tokenise every document and pack the pieces into sequences of ``length`` tokens.

    A document is its token ids and then ``end_id``; a null text counts as
    empty.  Only documents longer than a sequence are cut: all pieces but the
    first are full.  Each task packs its own documents online with at most
    ``open_bins`` open sequences; the pieces of an Arrow batch are offered
    longest first, which leaves fewer gaps.  Memory does not grow with the
    documents of a task.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` and, with ``with_ids``, the token ``ids``.  Pieces of
    a sequence stand without gaps from offset 0.  Repeated rows are packed one
    by one; an empty table gives an empty result.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_path)
        bins = OpenBins(length, open_bins, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                pieces = []
                for row, text in enumerate(part["text"].to_pylist()):
                    ids = np.array(encoder.encode(text or "", allowed_special="all") + [end_id], dtype="<u4")
                    cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                    pieces += [(row, i, a, ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                pieces.sort(key=lambda p: -len(p[3]))
                placed = [bins.place(len(p[3])) for p in pieces]
                columns = [part["doc_id"].take(pa.array([p[0] for p in pieces], "int32")),
                           pa.array([p[1] for p in pieces], "int32"), pa.array([p[2] for p in pieces], "int64"),
                           pa.array([len(p[3]) for p in pieces], "int64"), pa.array([zlib.crc32(p[3].tobytes()) for p in pieces], "int64"),
                           pa.array([s for s, _ in placed], "int64"), pa.array([o for _, o in placed], "int64")]
                if with_ids:
                    ends = np.cumsum([0] + [len(p[3]) for p in pieces]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate([p[3] for p in pieces]).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(packed, schema)
