"""Locality-sensitive fingerprints: digests that stay alike when a text is edited.

Every position of a text gives a triplet of bytes: its own and those 5 and 11 further on (zero beyond
the end). The triplets are hashed into 256 buckets and counted. The digest keeps, for each bucket, in which
quartile of the text's own counts it lies, and a logarithmic length. The gaps make triplets span words, so
they depend on what a text says more than on its language.

``likeness`` turns the distance between two digests into a number from 0 (no more alike than digests with
shuffled buckets would be) to 1 (equal).

Null texts count as empty. Equal texts have equal digests. Counts add up over pieces of a text, so a text of
any length needs the memory of one piece only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skylane.llm import textarrays as T

BUCKETS = 256
GAPS = (5, 11)
PIECE = 1 << 20        # bytes looked at together
FREE_STEPS = 2         # quarter octaves by which lengths may differ at no cost
STEP_COST = 1 / 16


def bucket_counts(block: T.Block) -> np.ndarray:
    """How many triplets of each document fall in each bucket."""
    counts = np.zeros(len(block) * BUCKETS, np.int64)
    for lo in range(0, len(block.data), PIECE):
        at = np.arange(lo, min(lo + PIECE, len(block.data)))
        doc = block.doc_of(at)
        end = block.offsets[doc + 1]
        h = block.data[at].astype(np.uint64)
        for gap in GAPS:
            later = at + gap
            inside = later < end
            h = h << np.uint64(8)
            h[inside] |= block.data[later[inside]]
        first = int(doc[0])
        keys = (doc - first) * BUCKETS + (T.mix(h) % np.uint64(BUCKETS)).astype(np.int64)
        found = np.bincount(keys)
        counts[first * BUCKETS:first * BUCKETS + len(found)] += found
    return counts.reshape(-1, BUCKETS)


def digests(block: T.Block) -> np.ndarray:
    """One row of bytes for each document: the length in quarter octaves, then four quartiles to a byte."""
    counts = bucket_counts(block)
    ranked = np.sort(counts, axis=1)
    quartile = sum((counts > ranked[:, BUCKETS * i // 4 - 1, None]).astype(np.uint8) for i in (1, 2, 3))
    packed = (quartile.reshape(len(block), -1, 4) << np.array([6, 4, 2, 0], np.uint8)).sum(axis=2, dtype=np.uint8)
    length = np.rint(4 * np.log2(1 + np.diff(block.offsets))).astype(np.uint8)
    return np.concatenate((length[:, None], packed), axis=1)


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of digests, row by row: 0 for equal ones, 1 or more for unrelated ones."""
    shifts = np.array([6, 4, 2, 0], np.uint8)
    qa, qb = ((x[:, 1:, None] >> shifts & 3).reshape(-1, BUCKETS).astype(np.int8) for x in (a, b))
    moved = np.abs(qa - qb).mean(axis=1)
    share_a, share_b = (np.stack([(q == i).mean(axis=1) for i in range(4)], axis=1) for q in (qa, qb))
    steps = np.abs(np.subtract.outer(np.arange(4), np.arange(4)))
    by_chance = np.einsum("ni,ij,nj->n", share_a, steps, share_b)
    apart = np.abs(a[:, 0].astype(int) - b[:, 0])
    return moved / np.where(by_chance > 0, by_chance, 1) + np.maximum(apart - FREE_STEPS, 0) * STEP_COST


def fingerprint(text: str | Column) -> Column:
    """The digest of a text column, in hexadecimal."""
    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes().hex() for block in T.blocks(texts) for row in digests(block)], pa.string())

    return run(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if either is null."""
    @F.arrow_udf("double")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        known = np.array([x.is_valid and y.is_valid for x, y in zip(left, right)], bool)
        rows = [np.frombuffer(bytes.fromhex("".join(x.as_py() for x, k in zip(side, known) if k)), np.uint8)
                .reshape(-1, 1 + BUCKETS // 4) for side in (left, right)]
        out = np.full(len(known), np.nan)
        out[known] = np.maximum(0, 1 - difference(*rows))
        return pa.array(out, pa.float64(), mask=~known)

    return run(a, b)
