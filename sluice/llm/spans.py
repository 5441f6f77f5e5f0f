"""Words of whole Arrow columns of text, as places in one buffer of bytes."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are looked at together; a longer text is looked at on its own.
PORTION = 8 << 20
#: Bytes of a span that one block of a checksum covers.
REACH = 128


def portions(texts: pa.Array, size: int = PORTION) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about ``size`` bytes; yields each run's first row and the run.

    A null text counts as empty.  Each text gets a line break at its end, so that words of two texts never meet.
    """
    texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[:len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1)
        yield start, texts[start:stop]
        start = stop


@dataclass
class Words:
    """Words of several texts: ``data`` holds their bytes, each followed by one blank.

    ``starts`` and ``ends`` are their places there, ``rows`` their texts and
    ``pieces`` numbers that differ where something stands between two words
    that parts them, or where a new text starts.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    pieces: np.ndarray

    def array(self) -> pa.Array:
        """The words as an Arrow column."""
        kept = np.ones(len(self.data), dtype=bool)
        kept[self.ends] = False
        offsets = np.r_[0, np.cumsum(self.ends - self.starts)].astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(offsets), pa.py_buffer(self.data[kept]))


def words_of(texts: pa.Array, blanks: bytes, parting: bytes = b"") -> Words:
    """Words between bytes of ``blanks`` and ``parting``, with A-Z in lower case; the latter also end a piece.

    ``texts`` comes from :func:`portions`.  Both sets are ASCII, so that no
    character is cut in two, and one of them holds the line break.
    """
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    table = bytearray(range(256)).lower()
    for byte in blanks:
        table[byte] = 32
    for byte in parting:
        table[byte] = 10
    data = np.frombuffer(texts.buffers()[2].slice(bounds[0], bounds[-1] - bounds[0]).to_pybytes().translate(table), dtype=np.uint8)
    apart = (data == 32) | (data == 10)
    ending = apart.copy()
    ending[0] = False
    ending[1:] &= ~apart[:-1]
    stops = np.flatnonzero(ending)
    # Numbers of the texts or pieces that end after so many words, one for each word.
    numbered = lambda before: np.repeat(np.arange(len(before) + 1), np.diff(before, prepend=0, append=len(stops)))
    rows = numbered(np.searchsorted(stops, bounds[1:-1] - bounds[0]))
    pieces = numbered(np.searchsorted(stops, np.flatnonzero(data == 10), side="right")) if parting else rows
    # The first blank behind a word stays, all others go.
    data = data[~apart | ending]
    ends = np.flatnonzero((data == 32) | (data == 10))
    return Words(data, np.r_[0, ends[:-1] + 1][:len(ends)], ends, rows, pieces)


def contributions() -> np.ndarray:
    """What a byte with so many bytes after it adds to a CRC-32, by distance and byte."""
    rows = np.empty((REACH, 256), dtype=np.uint32)
    for distance in range(REACH):
        rest = bytes(distance)
        blank = zlib.crc32(b"\0" + rest)
        rows[distance] = [zlib.crc32(bytes([byte]) + rest) ^ blank for byte in range(256)]
    return rows


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """CRC-32 of many spans of ``data`` (none empty), with ``table`` from :func:`contributions`.

    A CRC is the exclusive or of what each byte adds at its distance from the
    end and of a constant for the length.  Spans longer than the table are cut
    into blocks from their end.  The sum of the blocks so far stands for four
    bytes at the start of the next one.
    """
    lengths = ends - starts
    if not len(lengths):
        return np.zeros(0, dtype=np.uint32)
    blocks = (lengths + REACH - 1) // REACH
    owner = np.repeat(np.arange(len(lengths)), blocks)
    first = np.cumsum(blocks) - blocks
    at = np.arange(len(owner)) - first[owner]
    tail = ends[owner] - (blocks[owner] - 1 - at) * REACH
    head = np.maximum(tail - REACH, starts[owner])
    sizes = tail - head
    flat = np.cumsum(sizes) - sizes
    distance = np.repeat(flat + sizes, sizes) - np.arange(sizes.sum()) - 1
    place = np.repeat(tail, sizes) - distance - 1
    added = np.bitwise_xor.reduceat(table[distance, data[place]], flat)
    state, more = added[first], np.flatnonzero(blocks > 1)
    step = 1
    while len(more):
        old = state[more]
        state[more] = added[first[more] + step]
        for j in range(4):
            state[more] ^= table[REACH - 1 - j, old >> np.uint32(8 * j) & np.uint32(255)]
        step += 1
        more = more[blocks[more] > step]
    sizes, which = np.unique(lengths, return_inverse=True)
    constants = np.array([zlib.crc32(bytes(n)) for n in sizes.tolist()], dtype=np.uint32)
    return state ^ constants[which]
