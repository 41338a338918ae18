"""Texts as byte arrays: words, lines and their hashes, computed for many documents at once.

Spark hands a task its rows as Arrow batches. Here a batch's texts stay laid
end to end as UTF-8 bytes, and numpy finds the words, lines and shingles of all
of them together, so no Python code runs per word. Work is cut into blocks of
whole documents, which bounds the memory of a task whatever the batch holds.

Words are maximal runs of bytes other than space and the controls 0x09-0x0D.
Hashes have 64 bits. Keys that must stay within a document carry its number in
the top 10 bits and 54 bits of the hash below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_ROWS = 1000          # documents in a block: their number fits the 10 key bits
HASH_BITS = 54
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0..n modulo 2 ** 64; kept for blocks of the usual size."""
    have = _powers.get(base)
    if have is not None and len(have) > n:
        return have
    p = np.full(max(n, 1 << 21) + 1, base, np.uint64)
    p[0] = 1
    np.multiply.accumulate(p, out=p)
    if n <= 1 << 22:
        _powers[base] = p
    return p


@dataclass
class Block:
    """Documents ``first`` to ``first + len(self)`` of a batch; ``ends`` are relative to ``data``."""

    first: int
    data: np.ndarray      # uint8
    offsets: np.ndarray   # int64, one more than documents

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each document are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def doc_of(self, at: np.ndarray) -> np.ndarray:
        """The document that holds each byte position."""
        return np.searchsorted(self.offsets, at, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document number of every word."""
        inside = ~SPACE[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
        after = np.concatenate((inside[1:], [False])) & ~edge[1:]
        start = np.flatnonzero(inside & ~before)
        end = np.flatnonzero(inside & ~after) + 1
        return start, end, self.doc_of(start)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end (without the line feed) and document number of every line, in order."""
        feed = np.flatnonzero(self.data == 10)
        of, docs = self.doc_of(feed), np.arange(len(self))
        start, first = np.concatenate((self.offsets[:-1], feed + 1)), np.concatenate((docs, of))
        end, last = np.concatenate((feed, self.offsets[1:])), np.concatenate((of, docs))
        order = np.lexsort((start, first))
        return start[order], end[np.lexsort((end, last))], first[order]


def blocks(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents; a null text counts as empty.

    A block holds at most ``max_bytes``, or a single longer document.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, index, data = texts.buffers()
    off = np.frombuffer(index, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(off, off[lo] + max_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), lo + MAX_ROWS, len(texts))
        yield Block(lo, data[off[lo]:off[hi]], off[lo:hi + 1] - off[lo])
        lo = hi


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, equal for equal spans wherever they lie."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n)[:n], out=total[1:])
    return mix((total[end] - total[start]) * _power(_INVERSE, n)[start] + (end - start).astype(np.uint64))


def shingles(words: np.ndarray, doc: np.ndarray, k: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of k words inside one document, and the window's first word."""
    if len(words) < k:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(doc[k - 1:] == doc[:len(doc) - k + 1])
    h = np.zeros(len(at), np.uint64)
    for i in range(k):
        h = mix(h * np.uint64(_BASE) + words[at + i])
    return h, at


def in_doc(h: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Keys that sort by document, then hash."""
    return (doc.astype(np.uint64) << np.uint64(HASH_BITS)) | (h >> np.uint64(64 - HASH_BITS))


def repeated(keys: np.ndarray) -> np.ndarray:
    """The distinct keys found more than once, and one entry for each repetition beyond the first."""
    s = np.sort(keys)
    return s[1:][s[1:] == s[:-1]]
