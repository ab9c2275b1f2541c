"""Connected components of large, sparse graphs, as iterated DataFrame joins.

Every round is checkpointed into the session's ``spark.checkpoint.dir`` to cut
the lineage, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.session import checkpoint_root


def connect(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b) that is linked to another,
    where ``component`` is the smallest id that links reach.

    Alternates two steps until the links no longer change: every node links
    its larger neighbours to the smallest node around it, then its smaller
    neighbours and itself.  In the end all nodes link to their component's
    smallest.  A node's neighbours never come together in one group: they pass
    through partial minimums and joins.
    """
    if checkpoint_root(links.sparkSession) is None:
        raise ValueError("connected components need spark.checkpoint.dir, a folder that all executors share")

    def star(pairs: DataFrame) -> DataFrame:
        """Neighbours b of each a, and a itself, linked to the smallest of them."""
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        return pairs.join(lowest, "a")

    def downwards(pairs: DataFrame) -> DataFrame:
        return (pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .filter("a <> b").distinct())

    edges, before = downwards(links).checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = downwards(star(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        linked = star(edges).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = downwards(linked).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def connected_components(edges: DataFrame, member: str, item: str) -> DataFrame:
    """(member, label) where members (for example drivers) are linked through
    shared items (for example taxis) and label is the smallest member id of the
    component."""
    used = edges.select(F.col(member).alias("a"), F.col(item).alias("item")).distinct()
    first = used.groupBy("item").agg(F.min("a").alias("b"))
    found = connect(used.join(first, "item").select("a", "b"))
    members = used.select(F.col("a").alias("id")).distinct().join(found, "id", "left")
    return members.select(F.col("id").alias(member), F.coalesce("component", "id").alias("label"))
