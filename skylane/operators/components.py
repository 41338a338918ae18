"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.session import checkpointed


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id -> component``, the smallest id that links reach, for every id in ``edges``.

    Each round gives every id the smallest label among its own and its
    neighbours', then replaces the label by the label's own label. The second
    step doubles the distance a label travels, so long chains need few rounds.
    Rounds end when nothing changes; there is no other limit. All groupings are
    minima, which tasks reduce before the shuffle, so a hub with many links is
    never gathered in one place. Null ids are ignored.
    """
    links = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = checkpointed(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpointed(links.groupBy("a").agg(F.min("b").alias("m"))
                          .select(F.col("a").alias("id"), F.least("a", "m").alias("label")))
    while True:
        offers = (links.join(labels, links.a == labels.id).select(F.col("b").alias("id"), "label")
                  .unionByName(labels).groupBy("id").agg(F.min("label").alias("label")))
        jump = labels.select(F.col("id").alias("at"), F.col("label").alias("further"))
        new = checkpointed(offers.join(jump, offers.label == jump["at"], "left")
                           .select("id", F.least("label", "further").alias("label")))
        settled = new.join(labels, ["id", "label"], "left_anti").isEmpty()
        labels = new
        if settled:
            return labels.select("id", F.col("label").alias("component"))
