"""Merging feed values into decoded observations by key, newer information winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank of each origin when two values carry the same time stamp: the reading wins.
ORIGIN_RANK = {"payload": 0, "reading": 1}


def upsert_observations(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source`` (latest readings) into ``target`` (decoded observations) by key.

    Target rows are stamped with their payload's ``fetched_at`` (a repeated key
    keeps its greatest value); source rows with their ``vintage``. For each
    ``(entity, indicator, year)`` the later stamp wins, and on equal stamps the
    reading. One keyed ``max`` over ``(stamp, origin rank, value)`` does the
    whole merge, updating and inserting, without a join.
    """
    t = target.select(
        "entity", "indicator", "year", F.col("fetched_at").alias("as_of"),
        F.lit(ORIGIN_RANK["payload"]).alias("rank"), "value",
    )
    s = source.select(
        "entity", "indicator", "year", F.col("vintage").alias("as_of"),
        F.lit(ORIGIN_RANK["reading"]).alias("rank"), "value",
    )
    best = F.max(F.struct("as_of", "rank", "value")).alias("_best")
    merged = t.unionByName(s).groupBy("entity", "indicator", "year").agg(best)
    origin = F.when(F.col("_best.rank") == ORIGIN_RANK["reading"], "reading").otherwise("payload")
    return merged.select(
        "entity",
        "indicator",
        "year",
        F.col("_best.value").alias("value"),
        F.col("_best.as_of").alias("as_of"),
        origin.alias("origin"),
    )
