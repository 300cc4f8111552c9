"""Connected components of a graph held as a table of links, and lineage cuts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.session import checkpoint_root


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows as written under the session's shared checkpoint folder, computed once.

    Later steps survive the loss of any executor without repeating earlier ones.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        return rows.checkpoint()
    finally:
        rows.unpersist()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component: ``node``, ``root``.

    ``links`` has two BIGINT columns. Each round hangs all neighbours of a node on
    its smallest neighbour, first those above the node, then those below. Rounds
    stop when nothing changes, after about the logarithm of the longest chain.
    Minima are combined before the shuffle, and joins on a node of many links are
    split by adaptive execution. Links from a node to itself and null ends are
    ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    tree = checkpointed(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct())
    state = None
    while True:
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return tree.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                tree.select("low", "low").distinct()
            )
        state = now
        both = tree.union(tree.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        above = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = above.groupBy("high").agg(F.min("low").alias("least"))
        below = above.join(least, "high").select(
            F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("link")
        )
        tree = checkpointed(
            below.select(F.col("link.high").alias("high"), F.col("link.least").alias("low")).where("high > low").distinct()
        )
