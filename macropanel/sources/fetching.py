"""Fetching with retries that survives a stop.

Every attempt lands in a table before the next ones are sent, and that table alone says
what is still to do. A run that stops, at any point, is simply started again: requests
with an answer are never sent again, and at most one batch of attempts is repeated.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.sources import payloads as P
from macropanel.sources import warehouse as WH

ATTEMPTS_TABLE = "fetch_attempts"
MAX_ATTEMPTS = 3
KEYS = ["entity", "code"]


def is_answered(http_status: Column) -> Column:
    """Whether an attempt got an answer that another one would not change: any status below 500."""
    return F.coalesce(http_status < 500, F.lit(False))


def landed_attempts(spark: SparkSession, warehouse: str) -> DataFrame:
    """All landed attempts in the layout of raw payloads, with the ``run_id`` of their batch."""
    return WH.read_all(spark, warehouse, ATTEMPTS_TABLE, C.PAYLOADS_SCHEMA)


def request_outcomes(manifest: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per request: its last attempt, the number of attempts and whether it was answered.

    A request is in a batch at most once, and batches sort by time, so the clocks of
    executors play no part in which attempt was the last.
    """
    last = F.max(F.struct("run_id", "http_status", "body", "error")).alias("last")
    seen = attempts.groupBy(*KEYS).agg(last, F.count(F.lit(1)).cast("int").alias("n_attempts"))
    return manifest.select(*KEYS).join(seen, KEYS, "left").select(
        *KEYS,
        "last.http_status",
        "last.body",
        "last.error",
        F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
        is_answered(F.col("last.http_status")).alias("answered"),
    )


def open_requests(manifest: DataFrame, attempts: DataFrame, max_attempts: int) -> DataFrame:
    """Manifest rows without an answer that may still be tried, with the number of attempts made."""
    tried = attempts.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("n_attempts"), F.bool_or(is_answered(F.col("http_status"))).alias("answered")
    )
    pending = manifest.join(tried, KEYS, "left").where(~F.coalesce("answered", F.lit(False))).drop("answered")
    return pending.withColumn("n_attempts", F.coalesce("n_attempts", F.lit(0))).where(F.col("n_attempts") < max_attempts)


def fetch_with_retries(
    spark: SparkSession,
    manifest: DataFrame,
    warehouse: str,
    transport_factory: Callable[[], P.Transport] = P.http_transport,
    max_attempts: int = MAX_ATTEMPTS,
    batch_requests: int = 100_000,
    wait_seconds: float = 5.0,
    partitions: int | None = None,
) -> Iterator[int]:
    """Send all open requests in batches until each is answered or was tried ``max_attempts`` times.

    Yields after each batch has landed, with the number of requests it held at most; a
    caller may stop there. Each round sends one attempt per open request, and before
    every further round it waits, twice as long each time. Transports see
    ``n_attempts``, the attempts made before. ``warehouse`` should be a folder of its own.
    """
    wait = wait_seconds
    while True:
        before = landed_attempts(spark, warehouse)
        pending = open_requests(manifest, before, max_attempts)
        count, retries = pending.agg(F.count(F.lit(1)), F.max("n_attempts")).first()
        if not count:
            return
        if retries:
            time.sleep(wait)
            wait *= 2
        batches = -(-count // batch_requests)
        for batch in range(batches):
            requests = pending.where(F.pmod(F.xxhash64(*KEYS), F.lit(batches)) == batch)
            fetched = P.fetch_payloads(requests, transport_factory, partitions)
            WH.publish(spark, warehouse, {ATTEMPTS_TABLE: fetched})
            yield min(count, batch_requests)
