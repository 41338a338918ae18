"""Exact Jaccard join of word n-gram sets, with the relations between sets used to skip work.

Two documents link when their sets of shingles share enough of their union: by default
90 % of three-word shingles. The join runs in four steps, none of which forms all pairs of a group:

1. Equal sets become one set.
2. Linked sets share a shingle within their prefixes, the first tenth or so of each set
   in one common order. The order puts rare shingles first: a set with enough
   shingles of its own has no list to appear in. Frequencies are exact for a fixed
   part of the hash space, which fills almost every prefix; the rest comes last.
   Each set has a short sketch, which bounds from below how much two sets differ.
   Sets that meet in a list but differ too much aren't brought together, so texts
   that only share a phrase don't chain into groups that grow with the corpus.
3. Sets that may link, directly or through others, form a group. Large groups are cut
   into blocks by size, and blocks whose sizes rule out a link are never compared.
4. Inside a unit, a set's overlaps with all others are derived from those of the most
   similar set already answered: only shingles in which the two differ are looked
   up. Links that join nothing new are dropped, so a unit of n sets gives under n rows.

A-Z are lower-cased. A text of one or two words is one shingle. Null, empty and blank
texts have no shingles and link with nothing. Repeated rows with an id of their own
link as equal texts. Other columns are never read. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm import textarrays as T
from skylane.operators.components import connected_components
from skylane.session import checkpointed

PERCENT = 90
WORDS = 3
UNIT = 512   # sets in a block of a large group
LIST = 4096  # sets in a block of a long list, where only sketches are compared
PILE = 20000  # entries of short lists that are compared in one go


def set_of(b: T.Block, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of a block's documents, end to end, and where each document's begin."""
    data = T.LOWER[b.data]
    start, end, doc = b.words()
    hashes = T.span_hashes(data, start, end)
    h, at = T.shingles(hashes, doc, words)
    keys = [T.in_doc(h, doc[at])]
    n = np.bincount(doc, minlength=len(b))
    first = np.cumsum(n) - n
    for k in range(1, words):
        short = np.flatnonzero(n == k)
        h = np.full(len(short), k, np.uint64)
        for i in range(k):
            h = T.mix(h * np.uint64(31) + hashes[first[short] + i])
        keys.append(T.in_doc(h, short))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=keys[:1] ^ np.uint64(1)) != 0] if len(keys) else keys
    edges = np.searchsorted(keys, np.arange(len(b) + 1, dtype=np.uint64) << np.uint64(T.HASH_BITS))
    return (keys & np.uint64((1 << T.HASH_BITS) - 1)).astype(np.int64), edges


def prefix_length(n: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Two sets that link share one of the first so many shingles of each."""
    return n - (percent * n + 99) // 100 + 1


def counted_below(percent: int) -> int:
    """Shingles with smaller hashes have their frequency counted: half as many again as a prefix has."""
    return 3 * (100 - percent) * (1 << T.HASH_BITS) // 200


def sketches(tokens: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sketch of each set as 64-bit words, end to end, and where each set's begins.

    Every shingle flips one bit, so two sets differ in at least as many shingles as their sketches do in bits. A sketch
    has at least one bit for each shingle, and a power of two words: a longer one folds to the length of a shorter one.
    """
    n = np.diff(edge)
    words = np.where(n > 0, 1 << np.ceil(np.log2(np.maximum(n, 64) / 64)).astype(np.int64), 0)
    begin = np.concatenate(([0], np.cumsum(words)))
    bit = np.repeat(begin[:-1] * 64, n) + (tokens & np.repeat(words * 64 - 1, n))
    flipped = np.bincount(bit, minlength=begin[-1] * 64) & 1
    return np.packbits(flipped.astype(np.uint8), bitorder="little").view(np.uint64), begin


def signatures(docs: DataFrame, id_col: str, text_col: str, percent: int, words: int) -> DataFrame:
    """Per document: the set's size, a 128-bit signature, a sketch, and the part of it that prefixes are made from.

    ``low`` holds the shingles with small hashes, and as many more as the prefix needs;
    ``spare`` is the prefix length less the number of counted shingles.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    limit = counted_below(percent)

    def run(batches):
        for batch in batches:
            for b in T.blocks(batch.column(1)):
                tokens, edge = set_of(b, words)
                n = np.diff(edge)
                mixed = T.mix(tokens.astype(np.uint64))
                total = np.concatenate(([np.uint64(0)], np.cumsum(mixed)))
                squares = np.concatenate(([np.uint64(0)], np.cumsum(T.mix(mixed ^ np.uint64(words)))))
                counted = np.concatenate(([0], np.cumsum(tokens < limit)))
                counted = counted[edge[1:]] - counted[edge[:-1]]
                prefix = np.where(n > 0, prefix_length(n, percent), 0)
                take = np.maximum(counted, prefix)
                ends = np.concatenate(([0], np.cumsum(take)))
                low = tokens[np.repeat(edge[:-1] - ends[:-1], take) + np.arange(ends[-1])]
                sketch, begin = sketches(tokens, edge)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(b.first, len(b)), pa.array(n),
                     pa.array((total[edge[1:]] - total[edge[:-1]]).view(np.int64)),
                     pa.array((squares[edge[1:]] - squares[edge[:-1]]).view(np.int64)),
                     pa.array((prefix - counted).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(low)),
                     pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(sketch.view(np.int64)))],
                    ["id", "n", "s1", "s2", "spare", "low", "sketch"])

    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {kind}, n long, s1 long, s2 long, spare int, low array<long>, sketch array<long>")


def alike(lists: np.ndarray, n: np.ndarray, sketch: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs in the same list that may link by their sizes and sketches, enough to connect whatever such pairs connect.

    ``lists`` is sorted; ``sketch`` has one row of words for each entry.
    """
    label, pairs = np.arange(len(n)), [np.zeros((2, 0), np.int64)]
    longest = int(np.unique(lists, return_counts=True)[1].max(initial=0))
    for apart in range(1, longest):
        a = np.flatnonzero((lists[apart:] == lists[:-apart]) & (label[apart:] != label[:-apart]))
        b = a + apart
        near = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
        a, b = a[near], b[near]
        differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
        may = (100 + percent) * differ <= (100 - percent) * (n[a] + n[b])
        a, b = a[may], b[may]
        pairs.append(np.stack((a, b)))
        while (label[a] != label[b]).any():
            np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
            while (label[label] != label).any():
                label = label[label]
    a, b = np.concatenate(pairs, axis=1)
    return a, b


def candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a list of their prefixes and may be similar enough: all such sets are connected."""
    limit = counted_below(percent)
    rows = sets.select("id", "spare", F.explode("low").alias("token"))
    counts = rows.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    shared = (rows.join(counts, "token").groupBy("id", "spare")
              .agg(F.sort_array(F.collect_list(F.when(F.col("token") < limit, F.struct("df", "token")))).alias("counted"),
                   F.collect_list(F.when(F.col("token") >= limit, F.struct("df", "token"))).alias("others")))
    # Shingles that no other set has come first; those in ``counted`` get what is left of the prefix.
    left = F.greatest(F.col("spare") + F.size("counted"), F.lit(0))
    posted = checkpointed(shared.select("id", F.explode(F.concat(F.slice("counted", F.lit(1), left), "others")).alias("p"))
                          .select("id", F.col("p.token").alias("token")))
    sizes = posted.groupBy("token").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # A long list is cut into blocks, and its entries go to every pair of blocks that has theirs.
    blocks = F.ceil(F.col("size") / LIST).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    pair = F.transform(F.sequence(F.lit(0), blocks - 1), lambda p: F.xxhash64("token", F.least(p, mine), F.greatest(p, mine)))
    piles = posted.count() // PILE + 1
    entries = (posted.join(sizes, "token").select("id", F.explode(pair).alias("list")).join(sets.select("id", "n", "sketch"), "id")
               .withColumn("pile", F.pmod("list", F.lit(piles))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("list").combine_chunks()
        ids, lists, n = table["id"].combine_chunks(), table["list"].to_numpy(), table["n"].to_numpy()
        column = table["sketch"].combine_chunks()
        begin, words = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
        length = np.diff(begin)
        found = []
        for short in np.unique(length):
            # Longer sketches are folded if their sets are small enough to link with one of this length.
            at, rows = [], []
            for long in np.unique(length[length >= short]):
                some = np.flatnonzero((length == long) & ((long == short) | (percent * n <= 6400 * short)))
                whole = words[begin[some][:, None] + np.arange(long)]
                at.append(some)
                rows.append(np.bitwise_xor.reduce(whole.reshape(len(some), long // short, short), axis=1))
            at, rows = np.concatenate(at), np.concatenate(rows)
            order = np.argsort(at)
            at = at[order]
            found += [at[side] for side in alike(lists[at], n[at], rows[order], percent)]
        a, b = (np.concatenate(found[side::2]) for side in (0, 1))
        return pa.table({"id": ids.take(pa.array(a)), "head": ids.take(pa.array(b))})

    kind = sets.schema["id"].dataType.simpleString()
    return (entries.select("pile", "list", "id", "n", "sketch").groupBy("pile")
            .applyInArrow(compare, f"id {kind}, head {kind}").distinct())


def _units(members: DataFrame, percent: int) -> DataFrame:
    """Give each set the units in which it is compared; ``members`` has id, n and component.

    A group of at most ``UNIT`` sets is one unit. In a larger one, sets whose sizes are
    within a factor of percent / 100 share a class, classes are cut into blocks, and a
    unit is a pair of blocks of the same or neighbouring classes.
    """
    size_class = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / percent))).cast("int")
    total = members.groupBy("component").agg(F.count(F.lit(1)).alias("total"))
    m = members.join(total, "component").withColumn("class", F.when(F.col("total") > UNIT, size_class).otherwise(0))
    parts = (m.groupBy("component", "class").agg(F.ceil(F.count(F.lit(1)) / UNIT).cast("int").alias("parts")))
    around = parts.select("component", F.col("class").alias("of"), "parts")
    near = (parts.select("component", "class", F.col("parts").alias("own"),
                         F.explode(F.array(F.col("class") - 1, F.col("class"), F.col("class") + 1)).alias("of"))
            .join(around, ["component", "of"])
            .groupBy("component", "class", "own").agg(F.collect_list(F.struct("of", "parts")).alias("near")))
    mine = F.struct(F.col("class").alias("c"), F.pmod(F.xxhash64("id"), F.col("own")).cast("int").alias("p"))
    other = F.flatten(F.transform("near", lambda x: F.transform(
        F.sequence(F.lit(0), x["parts"] - 1), lambda p: F.struct(x["of"].alias("c"), p.cast("int").alias("p")))))
    return (m.join(near, ["component", "class"]).select("id", "component", mine.alias("mine"), F.explode(other).alias("other"))
            .select("id", "component", F.least("mine", "other").alias("lo"), F.greatest("mine", "other").alias("hi")))


def links_within(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs of linked sets that connect whatever links connect: a forest, not all pairs."""
    count = len(sets)
    size = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(count), size)
    _, rank = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(rank, kind="stable")
    lists, first = owner[order], np.searchsorted(rank[order], np.arange(rank.max(initial=-1) + 2))
    begin = np.cumsum(size) - size
    own = [rank[b:b + n] for b, n in zip(begin, size)]

    def tally(tokens: np.ndarray) -> np.ndarray:
        n = first[tokens + 1] - first[tokens]
        at = np.repeat(first[tokens] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(lists[at], minlength=count)

    label, waiting, forest = np.arange(count), np.ones(count, bool), []
    now, overlap = 0, tally(own[0])
    while True:
        waiting[now] = False
        linked = np.flatnonzero(100 * overlap >= percent * (size + size[now] - overlap))
        for new in np.setdiff1d(label[linked], label[now:now + 1]):
            forest.append((now, int(linked[label[linked] == new][0])))
            label[label == new] = label[now]
        if not waiting.any() or (label == label[0]).all():
            return forest
        # Next comes the set most like this one: its overlaps differ only where the two sets do.
        after = int(np.argmax(np.where(waiting, 2 * overlap - size, -(1 << 60))))
        if size[now] - overlap[after] < overlap[after]:
            overlap = (overlap + tally(np.setdiff1d(own[after], own[now], assume_unique=True))
                       - tally(np.setdiff1d(own[now], own[after], assume_unique=True)))
        else:
            overlap = tally(own[after])
        now = after


def _verified(docs: DataFrame, members: DataFrame, id_col: str, text_col: str, percent: int, words: int) -> DataFrame:
    """True links, enough of them to connect every component."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def whole(batches):
        for batch in batches:
            for b in T.blocks(batch.column(1)):
                tokens, edge = set_of(b, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(b.first, len(b)),
                     pa.ListArray.from_arrays(pa.array(edge.astype(np.int32)), pa.array(tokens))], ["id", "tokens"])

    def compare(table: pa.Table) -> pa.Table:
        ids, col = table["id"].combine_chunks(), table["tokens"].combine_chunks()
        offsets, values = col.offsets.to_numpy(), col.values.to_numpy()
        pairs = links_within([values[lo:hi] for lo, hi in zip(offsets[:-1], offsets[1:])], percent)
        return pa.table({"a": ids.take(pa.array([p[0] for p in pairs], pa.int64())),
                         "b": ids.take(pa.array([p[1] for p in pairs], pa.int64()))})

    sets = texts.join(members.select("id"), "id").mapInArrow(whole, f"id {kind}, tokens array<long>")
    return (sets.join(_units(members, percent), "id").groupBy("component", "lo", "hi")
            .applyInArrow(compare, f"a {kind}, b {kind}"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                   words: int = WORDS) -> DataFrame:
    """``n_shingles`` and ``component_id``, the smallest id that links reach, for every document."""
    sets = checkpointed(signatures(docs, id_col, text_col, percent, words))
    distinct = checkpointed(sets.where("n > 0").groupBy("n", "s1", "s2")
                            .agg(F.min("id").alias("id"), F.any_value("spare").alias("spare"), F.any_value("low").alias("low"),
                                 F.any_value("sketch").alias("sketch")))
    near = connected_components(candidates(distinct, percent), "id", "head")
    members = checkpointed(near.join(distinct.select("id", "n"), "id"))
    linked = connected_components(_verified(docs, members, id_col, text_col, percent, words))
    heads = (distinct.join(linked, "id", "left")
             .select("n", "s1", "s2", F.coalesce("component", "id").alias("component_id")))
    return (sets.select("id", "n", "s1", "s2").join(heads, ["n", "s1", "s2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
