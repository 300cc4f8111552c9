"""Alerts for series that have been silent for too long, raised while the feed is read.

Time is cut into stretches as long as the longest allowed silence. Within one stretch no
silence can be too long, so all that a series needs to remember is the first and last
arrival of each stretch: a streaming aggregate that copies, order and batching can't
change. A silence lies between the last arrival of one stretch and the first of the
series' next one, or the latest arrival of the whole feed.

After each batch the silences are compared with the alerts that earlier batches left,
and only differences are written: alerts raised, ended by a new reading, or withdrawn
because a late reading shows that the series wasn't silent. A batch that is repeated
after a restart sees the same earlier alerts and replaces its own.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from macropanel.session import job_folder
from macropanel.sources import readings as R
from macropanel.sources.registry import catalog_entries
from macropanel.sources.tables import read_table, table_path
from macropanel.streaming.changelog import batch_writer, current_rows
from macropanel.streaming.readings import read_feed

MAX_SILENCE = timedelta(days=365)

STRETCH_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("stretch", T.LongType()),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("last_at", T.TimestampType()),
    ]
)
STRETCH_KEYS = ["entity", "indicator", "stretch"]

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("silent_since", T.TimestampType()),
        T.StructField("alert_at", T.TimestampType()),
        T.StructField("resumed_at", T.TimestampType()),
        T.StructField("withdrawn", T.BooleanType()),
    ]
)
ALERT_KEYS = ["entity", "indicator", "silent_since"]


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def arrival_stretches(usable: DataFrame, max_silence: timedelta = MAX_SILENCE) -> DataFrame:
    """First and last arrival of each series in every stretch of ``max_silence``."""
    stretch = F.floor(F.unix_micros("received_at") / F.lit(_micros(max_silence)))
    return usable.groupBy("entity", "indicator", stretch.alias("stretch")).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )


def silences(stretches: DataFrame, max_silence: timedelta = MAX_SILENCE) -> DataFrame:
    """Every silence of more than ``max_silence``; ``resumed_at`` is null while it lasts."""
    following = Window.partitionBy("entity", "indicator").orderBy("stretch")
    latest = stretches.agg(F.max("last_at").alias("latest"))
    gaps = stretches.withColumn("resumed_at", F.lead("first_at").over(following)).join(F.broadcast(latest))
    length = F.unix_micros(F.coalesce("resumed_at", "latest")) - F.unix_micros("last_at")
    return gaps.where(length > _micros(max_silence)).select(
        "entity",
        "indicator",
        F.col("last_at").alias("silent_since"),
        F.timestamp_micros(F.unix_micros("last_at") + _micros(max_silence)).alias("alert_at"),
        "resumed_at",
    )


def alert_changes(standing: DataFrame, now: DataFrame) -> DataFrame:
    """What turns the ``standing`` alerts into those of ``now``: raised, ended or withdrawn ones."""
    before = standing.select(*ALERT_KEYS, "alert_at", "resumed_at", F.lit(True).alias("stood")).alias("before")
    after = now.select("*", F.lit(True).alias("stands")).alias("after")
    both = before.join(after, ALERT_KEYS, "full")
    same = F.col("stood").isNotNull() & F.col("stands").isNotNull()
    same &= F.col("before.resumed_at").eqNullSafe(F.col("after.resumed_at"))
    return both.where(~same).select(
        *ALERT_KEYS,
        F.coalesce("after.alert_at", "before.alert_at").alias("alert_at"),
        F.col("after.resumed_at").alias("resumed_at"),
        F.col("stands").isNull().alias("withdrawn"),
    )


def standing_alerts(spark: SparkSession, sink: str, before_batch: int | None = None) -> DataFrame:
    """The alerts that stand, or stood before a batch."""
    rows = current_rows(spark, f"{sink}/alerts", ALERT_SCHEMA, ALERT_KEYS, before_batch=before_batch)
    return rows.where(~F.col("withdrawn")).drop("withdrawn")


def start_silence_alerts(
    feed: DataFrame,
    catalog: list[tuple[str, str]],
    economies: DataFrame,
    sink: str,
    checkpoint: str,
    max_silence: timedelta = MAX_SILENCE,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``feed`` and write alerts to ``<sink>/alerts`` after every batch.

    Readings count that have a known code, a value and a year of the analysis window, of
    registered entities. ``sink`` and ``checkpoint`` belong to one value of ``max_silence``.
    """
    write_stretches = batch_writer(f"{sink}/stretches")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_stretches(batch, batch_id)
        spark = batch.sparkSession
        stretches = R.registered_only(current_rows(spark, f"{sink}/stretches", STRETCH_SCHEMA, STRETCH_KEYS), economies)
        changes = alert_changes(standing_alerts(spark, sink, batch_id), silences(stretches, max_silence))
        batch_writer(f"{sink}/alerts")(changes, batch_id)

    writer = arrival_stretches(R.usable_readings(feed, catalog), max_silence).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", f"{checkpoint}/silence").foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def overdue_series_alerts_job(spark: SparkSession, tables_dir: str, max_silence: timedelta = MAX_SILENCE) -> DataFrame:
    """Watch the readings feed until caught up; return one alert per silence that was too long."""
    base = job_folder(spark, f"overdue_series_alerts/{_micros(max_silence)}", tables_dir, under="checkpoint")
    sink, checkpoint = f"{base}/tables", f"{base}/checkpoint"
    feed = read_feed(spark, table_path(tables_dir, "indicator_readings"))
    catalog = catalog_entries(read_table(spark, tables_dir, "indicator_catalog"))
    economies = read_table(spark, tables_dir, "economies")
    start_silence_alerts(feed, catalog, economies, sink, checkpoint, max_silence).awaitTermination()
    return standing_alerts(spark, sink)
