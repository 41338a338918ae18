"""The trie of what conversations have in common from their first turn on.

Conversations that begin alike can share the tokens, and the model's cache, of their common start. A node of
the trie is a distinct sequence of first turns; its totals tell what sharing saves below it.

The trie is built by halving, not turn by turn. Sequences are cut at half depth and each cut prefix gets a name;
the upper trie and all lower forests are then cut in the same way, side by side, so n turns need log2(n)
steps. A name is the combined 128-bit hash of the prefix's turns. Totals go back up the same way: the total of each
lower half is grafted onto the upper half it hangs from. A sequence of more than 1,024 turns is first cut into
stretches of that length, which are named as a sequence of their own.

Null roles and texts count as empty; turns are ordered as ``turns.numbered`` says. Rows without a ``conv_id`` are
dropped, other columns are ignored, and repeated rows are turns of their own. Texts of any length are hashed once
and not carried further. Without conversations there is no trie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.llm.digests import ordered_sha256
from skylane.llm.turns import numbered
from skylane.session import checkpointed

STRETCH = 1024     # turns named together; a power of two
IDS = 4096         # conversation ids written out together


def _halves(half: int) -> tuple[Window, Column]:
    """Blocks of 2 * half positions, and whether a row is in the lower half of its block."""
    block = F.floor(F.col("pos") / (2 * half))
    return Window.partitionBy("conv_id", "stretch", block), F.col("pos").bitwiseAND(half) != 0


def _above(rows: DataFrame, depth: int) -> DataFrame:
    """Add ``up_a`` and ``up_b``, the name of the prefix before each row: the combined hashes of earlier rows."""
    rows = rows.withColumn("stretch", F.floor(F.col("pos") / STRETCH))
    if depth > STRETCH:
        heads = rows.groupBy("conv_id", F.col("stretch").alias("pos")).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
        heads = _above(heads, depth // STRETCH + 1).select("conv_id", F.col("pos").alias("stretch"), "up_a", "up_b")
        rows = rows.join(heads, ["conv_id", "stretch"])
    else:
        rows = rows.withColumns({"up_a": F.lit(0).cast("long"), "up_b": F.lit(0).cast("long")})
    half = STRETCH // 2
    while half:
        if half < depth:
            block, lower = _halves(half)
            cut = {f"cut_{c}": F.bit_xor(F.when(~lower, F.col(c))).over(block) for c in "ab"}
            rows = rows.select("*", *[c.alias(n) for n, c in cut.items()])
            rows = rows.withColumns({f"up_{c}": F.when(lower, F.col(f"up_{c}").bitwiseXOR(F.col(f"cut_{c}")))
                                     .otherwise(F.col(f"up_{c}")) for c in "ab"}).drop(*cut)
        half //= 2
    return rows


def _grafted(rows: DataFrame, depth: int, values: list[str]) -> DataFrame:
    """Add to each row's values those of all later rows of its conversation."""
    rows = rows.withColumn("stretch", F.floor(F.col("pos") / STRETCH))
    half = 1
    while half < min(depth, STRETCH):
        block, lower = _halves(half)
        top = F.col("pos") % (2 * half) == half        # holds the lower half's total by now
        rows = rows.select("*", *[F.sum(F.when(top, F.col(v))).over(block).alias(f"more_{v}") for v in values])
        rows = rows.withColumns({v: F.when(lower | F.col(f"more_{v}").isNull(), F.col(v)).otherwise(
            F.col(v) + F.col(f"more_{v}")) for v in values}).drop(*[f"more_{v}" for v in values])
        half *= 2
    if depth > STRETCH:
        heads = rows.where(F.col("pos") % STRETCH == 0).select("conv_id", F.col("stretch").alias("pos"), *values,
                                                               *[F.col(v).alias(f"own_{v}") for v in values])
        below = _grafted(heads, depth // STRETCH + 1, values).select(
            "conv_id", F.col("pos").alias("stretch"), *[(F.col(v) - F.col(f"own_{v}")).alias(f"more_{v}") for v in values])
        rows = rows.join(below, ["conv_id", "stretch"]).withColumns({v: F.col(v) + F.col(f"more_{v}") for v in values})
    return rows


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: each distinct sequence of a conversation's first ``depth`` turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further ``conv_id`` that have no turns.
    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so and ``parent_conv_id`` that of the node
    above. ``n_leaves`` counts nodes without children in the subtree, and ``saved_tokens`` sums over the subtree the
    bytes of each node's last text times the conversations that needn't store it again. ``ends_sha256`` is a digest of
    the ids, in order and joined by commas, of the conversations that end here.
    """
    ids = turns.select("conv_id").where("conv_id IS NOT NULL")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = numbered(clean).select(
        "conv_id", "pos", F.xxhash64("pos", "role", "text").alias("a"), F.xxhash64("text", "role", "pos", F.lit("b")).alias("b"),
        F.octet_length("text").cast("long").alias("size"))
    start = ids.distinct().select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("pos", "a", "b", "size")])
    rows = checkpointed(hashed.unionByName(start))
    depth = (rows.agg(F.max("pos")).first()[0] or 0) + 1

    name = lambda a, b: F.concat_ws(":", F.hex(a), F.hex(b))
    rows = checkpointed(_above(rows, depth).select(
        "conv_id", "pos", "size", name("up_a", "up_b").alias("parent"),
        name(F.col("up_a").bitwiseXOR(F.col("a")), F.col("up_b").bitwiseXOR(F.col("b"))).alias("node")))
    nodes = (rows.groupBy("node").agg(F.min(F.struct("conv_id", "pos", "size", "parent")).alias("first"), F.count("*").alias("n_convs"))
             .select("node", "first.*", "n_convs"))
    children = nodes.where("pos > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = checkpointed(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    # A node's own share stands in the row of its first conversation, whose earlier rows are the nodes above.
    own = nodes.select("conv_id", "pos", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    values = ["n_leaves", "saved_tokens"]
    shares = rows.select("conv_id", "pos", "node").join(own, ["conv_id", "pos"], "left").fillna(0, values)
    totals = _grafted(shares, depth, values).groupBy("node").agg(*[F.sum(v).alias(v) for v in values])

    last = rows.groupBy("conv_id").agg(F.max(F.struct("pos", "node")).alias("end"))
    spans = last.groupBy("end.node", F.floor(F.col("conv_id") / IDS).alias("span")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ordered_sha256(spans, "node", ["span"], "ids", ",").withColumnRenamed("sha256", "ends_sha256")

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(ends, "node", "left")
            .withColumn("parent", F.when(F.col("pos") > 0, F.col("parent"))).join(above, "parent", "left")
            .select("conv_id", F.col("pos").alias("depth"), "parent_conv_id", "n_convs", "n_children", *values,
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
