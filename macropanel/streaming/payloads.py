"""Streaming decode of landed service payloads.

Each micro-batch decodes its responses one by one and writes their status and
records to an idempotent changelog; nothing is kept in streaming state. Readers
take the latest fetch of each ``(entity, code)`` (greatest ``fetched_at``, then
``payload_id``), so responses may land in any order, and a later failed or empty
fetch removes the rows of an earlier good one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from macropanel import catalog as C
from macropanel.session import job_folder
from macropanel.sources import payloads as P
from macropanel.sources.registry import catalog_entries, code_to_indicator
from macropanel.sources.tables import read_table, table_path
from macropanel.streaming.changelog import batch_writer, current_rows, stream_reader

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_records", T.LongType()),
        T.StructField(
            "records",
            T.ArrayType(T.StructType([T.StructField("year", T.IntegerType()), T.StructField("value", T.DoubleType())])),
        ),
    ]
)
SERIES_KEYS = ["entity", "code"]
SERIES_ORDER = ("fetched_at", "payload_id")


def start_payload_ingest(
    spark: SparkSession,
    source_path: str,
    catalog: list[tuple[str, str]],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start decoding the payload stream at ``source_path`` into ``<sink>/series``."""
    landed = stream_reader(spark, C.PAYLOADS_SCHEMA, source_path, max_files_per_trigger)

    def decode(batch: DataFrame) -> DataFrame:
        status = P.with_status(P.catalog_payloads(batch, catalog))
        records = F.transform(
            "_records",
            lambda r: F.struct(r["date"].cast("int").alias("year"), r["value"].cast("double").alias("value")),
        )
        return status.select(
            "entity",
            "code",
            "fetched_at",
            "payload_id",
            "status",
            "n_records",
            F.when(F.col("status") == C.STATUS_OK, records).alias("records"),
        )

    writer = (
        landed.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/series")
        .foreachBatch(batch_writer(f"{sink}/series", decode))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_series(spark: SparkSession, sink: str) -> DataFrame:
    """Latest status and records of every series seen so far."""
    return current_rows(spark, f"{sink}/series", SERIES_SCHEMA, SERIES_KEYS, SERIES_ORDER)


def current_observations(spark: SparkSession, sink: str, catalog: list[tuple[str, str]]) -> DataFrame:
    """Current decoded observations: the records of each series' latest ok fetch."""
    series = current_series(spark, sink).where(F.col("status") == C.STATUS_OK)
    rows = series.select("entity", "code", F.explode("records").alias("r"))
    return rows.select(
        "entity",
        "code",
        code_to_indicator(catalog)[F.col("code")].alias("indicator"),
        F.col("r.year").alias("year"),
        F.col("r.value").alias("value"),
    )


def payload_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the payload stream until caught up; return the current observations."""
    base = job_folder(spark, "payload_stream_ingest", tables_dir, under="checkpoint")
    sink, checkpoint = f"{base}/tables", f"{base}/checkpoint"
    catalog = catalog_entries(read_table(spark, tables_dir, "indicator_catalog"))
    start_payload_ingest(spark, table_path(tables_dir, "api_payloads"), catalog, sink, checkpoint).awaitTermination()
    return current_observations(spark, sink, catalog)
