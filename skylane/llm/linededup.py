"""Line deduplication by pairwise alignment.

Documents overlap when they share a run: consecutive lines, just enough of them to reach
``MIN_WORDS`` words. A run's first document is paired with each later one that has it, so
every line of a shared passage that long has a partner to be found in. Each pair is aligned
with patience diff, and aligned blocks of common lines with at least ``MIN_WORDS`` words are
deleted from the later document. A passage so stays in its first document only, however many
share it, and pairs grow with the documents, not with the square of a group.

"First" and "later" go by id. Null and empty texts have no lines to share. A text
that loses all its lines becomes empty. Repeated rows are repeated texts if their ids
differ; ids must be unique. All other columns pass through, but for one named ``removed_lines``, which is replaced. An empty table stays empty.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm import textarrays as T
from skylane.session import checkpointed

MIN_WORDS = 30


def line_hashes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` with the hash and the number of words of each line, as two arrays."""
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            for b in T.blocks(batch.column(1)):
                start, end, doc = b.lines()
                words = b.words()[0]
                n = np.searchsorted(words, end) - np.searchsorted(words, start)
                edge = pa.array(np.searchsorted(doc, np.arange(len(b) + 1)).astype(np.int32))
                h = T.span_hashes(b.data, start, end).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(b.first, len(b)), pa.ListArray.from_arrays(edge, pa.array(h)),
                     pa.ListArray.from_arrays(edge, pa.array(n.astype(np.int32)))], ["id", "lines", "words"])

    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {kind}, lines array<long>, words array<int>")


def runs(lines: np.ndarray, words: np.ndarray, edge: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, end and hash of each shortest run with ``min_words`` words.

    ``edge`` tells where each document's lines begin. One run starts at every line and one
    ends there, if the document is long enough: together they cover each line of a longer passage.
    """
    before = np.concatenate(([0], np.cumsum(words, dtype=np.int64)))
    doc = np.repeat(np.arange(len(edge) - 1), np.diff(edge))
    at = np.flatnonzero(words > 0)
    stop = np.searchsorted(before, before[at] + min_words)
    start = np.searchsorted(before, before[at + 1] - min_words, side="right") - 1
    down, up = stop <= edge[doc[at] + 1], start >= edge[doc[at]]
    spans = np.unique(np.concatenate((np.stack((at[down], stop[down]), 1), np.stack((start[up], at[up] + 1), 1))), axis=0)
    return spans[:, 0], spans[:, 1], T.span_hashes(lines.view(np.uint64), spans[:, 0], spans[:, 1]).view(np.int64)


def overlapping(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Pairs (``first``, ``later``): the first document with a run of ``min_words`` words, and each later one."""
    def run(batches):
        for batch in batches:
            hashes, words = batch.column(1), batch.column(2)
            edge = hashes.offsets.to_numpy().astype(np.int64)
            start, _, key = runs(hashes.flatten().to_numpy(), words.flatten().to_numpy(), edge - edge[0], min_words)
            doc = np.searchsorted(edge - edge[0], start, side="right") - 1
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), pa.array(key)], ["id", "run"])

    kind = lines.schema["id"].dataType.simpleString()
    rows = lines.select("id", "lines", "words").mapInArrow(run, f"id {kind}, run long")
    heads = (rows.groupBy("run").agg(F.min("id").alias("head"), F.max("id").alias("last"))
             .where("head <> last").select("run", "head"))
    return (rows.join(heads, "run").where("head < id")
            .select(F.col("head").alias("first"), F.col("id").alias("later")).distinct())


def _anchors(a: list, b: list, a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """Lines found once in each range, in the longest order that both ranges share."""
    once: dict = {}
    for i in range(a0, a1):
        once[a[i]] = -1 if a[i] in once else i
    seen: dict = {}
    for j in range(b0, b1):
        seen[b[j]] = -1 if b[j] in seen else j
    pairs = [(once[x], j) for x, j in seen.items() if j >= 0 and once.get(x, -1) >= 0]
    tops: list[int] = []      # patience sorting: the smallest last card of each pile
    piles: list[int] = []
    back = []
    for k, (i, _) in enumerate(pairs):
        at = bisect_left(tops, i)
        back.append(piles[at - 1] if at else -1)
        tops[at:at + 1], piles[at:at + 1] = [i], [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def patience(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned equal lines (index in a, index in b) of a patience diff."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        rest = None
        for i, j in _anchors(a, b, a0, a1, b0, b1):
            # Grow backwards into repeated lines; what lies between two anchors is aligned on its own.
            i0, j0 = i, j
            while i0 > a0 and j0 > b0 and a[i0 - 1] == b[j0 - 1]:
                i0, j0 = i0 - 1, j0 - 1
            if i < a0 or j < b0:
                continue
            if i0 > a0 and j0 > b0:
                todo.append((a0, i0, b0, j0))
            while i0 < a1 and j0 < b1 and a[i0] == b[j0]:
                out.append((i0, j0))
                i0, j0 = i0 + 1, j0 + 1
            a0, b0 = i0, j0
            rest = (a0, a1, b0, b1)
        if rest:
            todo.append(rest)
    return sorted(out)


def common_blocks(a: list, b: list, words: list[int], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Ranges of b's lines that stand in a too, with ``min_words`` words or more.

    An alignment keeps the order of both and needs lines to hold on to, so passages that moved or
    stand more than once can be missing from it. What it leaves of b is searched for runs of a.
    """
    out, start, last = [], 0, (-2, -2)
    for i, j in [*patience(a, b), (-9, -9)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if last[1] >= 0 and sum(words[start:last[1] + 1]) >= min_words:
                out.append((start, last[1] + 1))
            start = j
        last = (i, j)
    if sum(words) - sum(sum(words[lo:hi]) for lo, hi in out) >= min_words:
        known = dict(zip(b, words))   # lines that b lacks match nothing, whatever their length
        mine = runs(np.array(b, np.int64), np.array(words), np.array([0, len(b)]), min_words)
        theirs = runs(np.array(a, np.int64), np.array([known.get(x, 0) for x in a]), np.array([0, len(a)]), min_words)
        found = np.isin(mine[2], theirs[2])
        out += [(lo, hi) for lo, hi in zip(mine[0][found].tolist(), mine[1][found].tolist())
                if not any(x <= lo and hi <= y for x, y in out)]
    return out


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the text cleaned, and ``removed_lines``, how many lines it lost."""
    lines = checkpointed(line_hashes(docs, id_col, text_col))
    kind = lines.schema["id"].dataType.simpleString()
    pairs = (overlapping(lines, min_words)
             .join(lines.select(F.col("id").alias("later"), F.col("lines").alias("b"), "words"), "later")
             .join(lines.select(F.col("id").alias("first"), F.col("lines").alias("a")), "first")
             .select("later", "a", "b", "words"))

    def align(batches):
        for batch in batches:
            ids, found = [], []
            for k in range(batch.num_rows):
                a, b, words = (batch.column(c)[k].values.to_pylist() for c in (1, 2, 3))
                for lo, hi in common_blocks(a, b, words, min_words):
                    ids.append(k)
                    found.append((lo, hi))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())), pa.array([f[0] for f in found], pa.int32()),
                 pa.array([f[1] for f in found], pa.int32())], ["later", "lo", "hi"])

    cuts = (pairs.mapInArrow(align, f"later {kind}, lo int, hi int").distinct()
            .groupBy("later").agg(F.collect_list(F.struct("lo", "hi")).alias("_cuts")))
    # Rows travel as one column, so that no name of theirs can clash with the cuts'.
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(
        cuts, F.col(f"doc.`{id_col}`") == F.col("later"), "left")
    text = F.col(f"doc.`{text_col}`")
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.exists("_cuts", lambda c: (i >= c["lo"]) & (i < c["hi"])))
    cleaned = joined.withColumn("kept", F.when(F.col("_cuts").isNotNull(), kept))
    lines_before = F.size(F.split(text, "\n", -1))
    columns = [F.coalesce(F.array_join("kept", "\n"), text).alias(c) if c == text_col else F.col(f"doc.`{c}`")
               for c in docs.columns if c != "removed_lines"]
    removed = F.when(F.col("kept").isNotNull(), lines_before - F.size("kept")).otherwise(0)
    return cleaned.select(*columns, removed.cast("int").alias("removed_lines"))
