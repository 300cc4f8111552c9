"""Streaming jobs over the readings feed.

The feed is read as a file stream with a declared schema. Redelivered copies
are dropped by a stateful ``dropDuplicates`` on ``reading_id``; no watermark is
set, because no reading may be dropped for arriving late. State and progress
live in the checkpoint, so a stopped query resumes where it left off. Checks
against the registry run per micro-batch on reduced data (changed keys, or the
batch's unknown entities), never as a join of every reading with the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from macropanel import catalog as C
from macropanel.session import job_folder
from macropanel.sources import readings as R
from macropanel.sources.registry import catalog_entries
from macropanel.sources.tables import read_table, table_path
from macropanel.streaming.changelog import batch_writer, current_rows, stream_reader

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("vintage", T.TimestampType()),
        T.StructField("n_vintages", T.LongType()),
    ]
)
LATEST_KEYS = ["entity", "indicator", "year"]

#: Tasks that check the readings of one entity in a micro-batch, where Spark doesn't split skewed joins.
ENTITY_SPREAD = 32

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("n_with_value", T.LongType()),
    ]
)
DAILY_KEYS = ["day", "source"]


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / R.DAY_MICROS).cast("int"))


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings feed at ``path`` as a stream with the declared schema."""
    return stream_reader(spark, C.READINGS_SCHEMA, path, max_files_per_trigger)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_latest_readings(
    feed: DataFrame,
    catalog: list[tuple[str, str]],
    economies: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the current-value and quarantine queries over ``feed``.

    The current-value query keeps, per (entity, indicator, year), the latest
    reading passing the row-level rules and its count of vintages, and upserts
    the keys that changed into ``<sink>/latest``. The quarantine query writes
    invalid readings of each de-duplicated micro-batch to ``<sink>/quarantine``,
    with the reason that applies once their entity is registered. Whether it is
    registered is decided when the tables are read, so an entity may be registered
    after its readings. Both write idempotently per batch.
    """
    once = feed.dropDuplicates(["reading_id"])
    latest = (
        R.usable_readings(once, catalog)
        .groupBy(*LATEST_KEYS)
        .agg(
            F.max(F.struct("vintage", "received_at", "reading_id", "value")).alias("_best"),
            F.count(F.lit(1)).alias("n_vintages"),
        )
        .select(*LATEST_KEYS, F.col("_best.value").alias("value"), F.col("_best.vintage").alias("vintage"), "n_vintages")
    )
    q_latest = _trigger(
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/latest")
        .foreachBatch(batch_writer(f"{sink}/latest")),
        available_now,
    ).start()

    def invalid(batch: DataFrame) -> DataFrame:
        classified = R.classify_readings(batch, catalog, economies, spread=ENTITY_SPREAD)
        other = R.row_reason(F.col("indicator"), F.col("value"), F.col("year"))
        return classified.where(F.col("reason").isNotNull()).select(
            "reading_id", "entity", "code", "year", "reason", other.alias("other_reason")
        )

    checked = feed.select("reading_id", "entity", "code", "year", "value").dropDuplicates(["reading_id"])
    q_bad = _trigger(
        checked.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .foreachBatch(batch_writer(f"{sink}/quarantine", invalid)),
        available_now,
    ).start()
    return [q_latest, q_bad]


def current_latest(spark: SparkSession, sink: str, economies: DataFrame) -> DataFrame:
    """The current values of entities that ``economies`` registers by now."""
    return R.registered_only(current_rows(spark, f"{sink}/latest", LATEST_SCHEMA, LATEST_KEYS), economies).select(
        *LATEST_SCHEMA.fieldNames()
    )


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("other_reason", T.StringType()),
    ]
)


def quarantined(spark: SparkSession, sink: str, economies: DataFrame) -> DataFrame:
    """Readings that are invalid by now, one row per reading with its reason."""
    rows = current_rows(spark, f"{sink}/quarantine", QUARANTINE_SCHEMA, ["reading_id"])
    known = R.registered_entities(economies).withColumn("_known", F.lit(True))
    registered = (F.col("reason") == C.READING_REASONS[1]) & F.coalesce(F.col("_known"), F.lit(False))
    reason = F.when(registered, F.col("other_reason")).otherwise(F.col("reason"))
    return (
        rows.join(known, "entity", "left")
        .select("reading_id", "entity", "code", "year", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def start_daily_counts(
    feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count readings per UTC day of arrival and source, as a tumbling one-day window.

    Each reading counts once, on the day it was first received; copies never
    count again. Readings stored out of order still land in their own day.
    """
    once = feed.dropDuplicates(["reading_id"])
    has_value = F.col("value").isNotNull() & ~F.isnan("value")
    counts = (
        once.groupBy(F.window("received_at", "1 day").alias("w"), "source")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.count_if(has_value).alias("n_with_value"))
        .select(utc_day(F.col("w.start")).alias("day"), "source", "n_readings", "n_with_value")
    )
    return _trigger(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/daily")
        .foreachBatch(batch_writer(f"{sink}/daily")),
        available_now,
    ).start()


def current_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    return current_rows(spark, f"{sink}/daily", DAILY_SCHEMA, DAILY_KEYS)


def readings_stream_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the current-value stream over the feed until caught up; return the current values."""
    base = job_folder(spark, "readings_stream_latest", tables_dir, under="checkpoint")
    sink, checkpoint = f"{base}/tables", f"{base}/checkpoint"
    feed = read_feed(spark, table_path(tables_dir, "indicator_readings"))
    catalog = catalog_entries(read_table(spark, tables_dir, "indicator_catalog"))
    economies = read_table(spark, tables_dir, "economies")
    for query in start_latest_readings(feed, catalog, economies, sink, checkpoint):
        query.awaitTermination()
    return current_latest(spark, sink, read_table(spark, tables_dir, "economies"))


def arrival_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily arrival count stream until caught up; return the counts."""
    base = job_folder(spark, "arrival_daily_counts", tables_dir, under="checkpoint")
    sink, checkpoint = f"{base}/tables", f"{base}/checkpoint"
    feed = read_feed(spark, table_path(tables_dir, "indicator_readings"))
    start_daily_counts(feed, sink, checkpoint).awaitTermination()
    return current_daily_counts(spark, sink)
