"""Benchmark decontamination by the q-gram lemma over diagonal bands.

Benchmark items are cut into overlapping segments, close enough that any 80 characters
of an item hold a whole one: a passage of that length is found wherever it begins. Two strings of which one has
``n`` characters and which are at most ``e`` edits apart share at least
``n + 1 - q * (e + 1)`` q-grams, and all of these lie within ``e`` diagonals of each
other. So the shared q-grams of a document and the segments are counted in
overlapping bands of diagonals; only regions that reach the bound are aligned, and
only within their band. Texts are compared in lower case (A-Z) with every white
space character read as a space.

The benchmark is a query set: it is handled in blocks of a fixed size, each of which
is broadcast and held against all documents, without a shuffle.

Null and empty texts match nothing. Items shorter than ``Q`` characters are matched
nowhere, and null items are skipped. Repeated items give a row each unless their ids
are equal too; repeated documents give their own rows. An empty benchmark or an empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm import textarrays as T

Q = 10                  # characters in a q-gram
SEGMENT = 70            # characters of an item that are searched for as one
STRIDE = 11             # so any PASSAGE characters hold a whole segment
PASSAGE = SEGMENT + STRIDE - 1
EDITS_PER_100 = 5       # edits allowed for each 100 characters of a passage
BLOCK_CHARS = 2_000_000  # of the benchmark in one broadcast
_TABLE_BITS = 22


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number for each character, folded for comparison, and the character's first byte."""
    fold = T.LOWER[data]
    fold = np.where(T.SPACE[data], np.uint8(32), fold)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    code = fold[lead].astype(np.uint32)
    if len(lead) < len(data):
        padded = np.concatenate((data, np.full(3, 32, np.uint8))).astype(np.uint32)
        for i, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
            wide = np.flatnonzero(code & 0xFF >= least)
            code[wide] |= padded[lead[wide] + i] << np.uint32(8 * i)
    return code, lead


def _qgrams(code: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the Q characters from each position on."""
    h = code * np.uint32(0x9E3779B1)
    h ^= h >> np.uint32(15)
    width, out, done = 1, None, 0
    while True:  # hashes of 1, 2, 4, ... characters, joined by the binary digits of Q
        if Q & width:
            out = h if out is None else out[:len(h) - done] * np.uint32(0x85EBCA6B) + h[done:done + len(out)][:len(h) - done]
            done += width
        if done == Q:
            return (out ^ (out >> np.uint32(13)))[:max(len(code) - Q + 1, 0)]
        h = h[:max(len(h) - width, 0)] * np.uint32((0x01000193 ** width) & 0xFFFFFFFF | 1) + h[width:]
        width *= 2


class Segments:
    """The q-grams of a block of benchmark items, sorted by hash."""

    def __init__(self, texts: list[str | None]):
        self.codes, self.item, passage = [], [], []
        for i, text in enumerate(texts):
            code = _characters(np.frombuffer((text or "").encode(), np.uint8))[0]
            if len(code) < Q:
                continue
            last = max(len(code) - SEGMENT, 0)
            for at in sorted({*range(0, last, STRIDE), last}):
                self.codes.append(code[at:at + SEGMENT])
                self.item.append(i)
                passage.append(min(len(code), PASSAGE))
        self.length = np.array([len(c) for c in self.codes], np.int64)
        self.edits = np.array(passage, np.int64) * EDITS_PER_100 // 100
        self.least = np.maximum(self.length + 1 - Q * (self.edits + 1), 1)
        grams = [_qgrams(c) for c in self.codes]
        h = np.concatenate(grams) if grams else np.zeros(0, np.uint32)
        order = np.argsort(h, kind="stable")
        self.segment = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order].astype(np.int32)
        self.offset = np.concatenate([np.arange(len(g)) for g in grams])[order].astype(np.int32) if grams else order
        self.hashes, self.first, self.count = np.unique(h[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.hashes >> np.uint32(32 - _TABLE_BITS)] = True


def edit_distances(text: np.ndarray, start: np.ndarray, segments: list[np.ndarray], edits: np.ndarray) -> np.ndarray:
    """Fewest edits between each segment and any stretch of its region, or more than ``edits`` allow.

    Region k begins at ``start[k]``, ``2 * edits`` characters before the segment's
    expected place. All regions advance together, a segment character at a time.
    """
    band = 4 * int(edits.max(initial=0)) + 1
    length = np.array([len(s) for s in segments])
    pattern = np.zeros((len(segments), int(length.max(initial=0))), np.uint32)
    for i, s in enumerate(segments):
        pattern[i, :len(s)] = s
    col = np.arange(band)
    cost = np.zeros((len(segments), band), np.int64)  # a match may begin anywhere in the band
    best = np.full(len(segments), 1 << 30)
    for i in range(pattern.shape[1] + 1):
        ended = length == i
        best[ended] = cost[ended].min(1)
        if i == pattern.shape[1]:
            return best
        at = start[:, None] + i + col
        inside = (at >= 0) & (at < len(text))
        same = inside & (text[np.clip(at, 0, len(text) - 1)] == pattern[:, i:i + 1])
        skip = np.concatenate((cost[:, 1:], np.full((len(cost), 1), 1 << 30)), 1) + 1
        cost = np.minimum(cost + ~same, skip)
        cost = np.minimum.accumulate(cost - col, 1) + col


def find(b: T.Block, s: Segments) -> tuple[np.ndarray, ...]:
    """Document, segment, first character in the document and edits of every match in a block."""
    code, lead = _characters(b.data)
    none = (np.zeros(0, np.int64),) * 4
    if len(code) < Q or not len(s.hashes):
        return none
    begins = np.searchsorted(lead, b.offsets)
    h = _qgrams(code)
    p = np.flatnonzero(s.seen[h >> np.uint32(32 - _TABLE_BITS)])
    k = np.minimum(np.searchsorted(s.hashes, h[p]), len(s.hashes) - 1)
    ok = s.hashes[k] == h[p]
    p, k = p[ok], k[ok]
    doc = np.searchsorted(begins, p, side="right") - 1
    ok = p + Q <= begins[doc + 1]
    p, k, doc = p[ok], k[ok], doc[ok]
    found = []
    ends = np.cumsum(s.count[k])
    span = len(code) + 2 * SEGMENT      # more than there are bands
    hi = 0
    while hi < len(p):  # stretches bound the memory; each overlaps the one before by more than a match is long
        lo = int(np.searchsorted(p, p[hi] - 2 * SEGMENT)) if hi else 0
        hi = max(int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + 4_000_000, side="right")),
                 int(np.searchsorted(p, p[lo] + 4 * SEGMENT)))
        n = s.count[k[lo:hi]]
        each = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(s.first[k[lo:hi]], n)
        seg = s.segment[each]
        diagonal = np.repeat(p[lo:hi], n) - s.offset[each] + SEGMENT
        width = 2 * (s.edits[seg] + 1)  # bands overlap by half, so one of them holds any match whole
        band = diagonal // (width // 2)
        key = (np.repeat(doc[lo:hi], n) * len(s.codes) + seg) * span + band + 1
        key, count = np.unique(np.concatenate((key, key - 1)), return_counts=True)
        found.append(key[count >= s.least[(key // span) % len(s.codes)]])
    key = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    if not len(key):
        return none
    doc, seg, band = (key // span) // len(s.codes), (key // span) % len(s.codes), key % span - 1
    start = band * (s.edits[seg] + 1) - SEGMENT
    result = []
    for lo in range(0, len(doc), 4096):
        d, g, at = doc[lo:lo + 4096], seg[lo:lo + 4096], start[lo:lo + 4096]
        edits = edit_distances(code, at - s.edits[g], [s.codes[i] for i in g], s.edits[g])
        ok = edits <= s.edits[g]
        result.append(np.stack((d, g, np.maximum(at - begins[d], 0), edits))[:, ok])
    return tuple(np.concatenate(result, 1))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """A row for each document and benchmark item that share a segment.

    ``n_segments`` counts the item's segments found, ``edits`` is the fewest edits of
    any of them and ``first_char`` is about where the first one lies in the document.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = (benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
             .where(F.col("text").isNotNull()))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(size // BLOCK_CHARS) + 1
    kind, item_kind = slim.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"id {kind}, item {item_kind}, n_segments long, edits long, first_char long"
    spark = docs.sparkSession
    out = None
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast((Segments(block["text"].to_pylist()), block["item"].combine_chunks()))

        def run(batches, shared=shared):
            segments, names = shared.value
            of = np.array(segments.item, np.int64)
            for batch in batches:
                for b in T.blocks(batch.column(1)):
                    doc, seg, at, edits = find(b, segments)
                    if not len(doc):
                        continue
                    pair = doc * (len(names) + 1) + of[seg]
                    order = np.lexsort((seg, pair))
                    pair, seg, at, edits = pair[order], seg[order], at[order], edits[order]
                    first = np.flatnonzero(np.diff(pair, prepend=-1))
                    new = np.diff(pair, prepend=-1).astype(bool) | np.diff(seg, prepend=-1).astype(bool)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(pair[first] // (len(names) + 1) + b.first)),
                         names.take(pa.array(pair[first] % (len(names) + 1))),
                         pa.array(np.add.reduceat(new.astype(np.int64), first)),
                         pa.array(np.minimum.reduceat(edits, first)), pa.array(np.minimum.reduceat(at, first))],
                        ["id", "item", "n_segments", "edits", "first_char"])

        rows = slim.mapInArrow(run, schema)
        out = rows if out is None else out.unionByName(rows)
    return out.withColumnsRenamed({"id": id_col, "item": item_col})
