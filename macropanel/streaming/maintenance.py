"""Compaction of what the continuous loads have stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.session import job_folder
from macropanel.sources.registry import catalog_entries
from macropanel.sources.tables import read_table
from macropanel.streaming import payloads as SP
from macropanel.streaming import readings as SR
from macropanel.streaming.changelog import compact, superseded_rows

REPORT_SCHEMA = "store string, n_rows bigint, n_superseded bigint"


def compact_stores(
    spark: SparkSession, readings_sink: str, payloads_sink: str, economies: DataFrame, catalog: list[tuple[str, str]]
) -> DataFrame:
    """Compact the stores of both loads; per store, the rows of its current values and the superseded rows left.

    Run it between batches. Stopped halfway or run again, it changes no current value.
    """
    latest = f"{readings_sink}/latest", SR.LATEST_SCHEMA, SR.LATEST_KEYS
    quarantine = f"{readings_sink}/quarantine", SR.QUARANTINE_SCHEMA, ["reading_id"]
    series = f"{payloads_sink}/series", SP.SERIES_SCHEMA, SP.SERIES_KEYS
    compact(spark, *latest)
    compact(spark, *quarantine)
    compact(spark, *series, SP.SERIES_ORDER)
    report = [
        (
            "readings",
            SR.current_latest(spark, readings_sink, economies).count(),
            superseded_rows(spark, *latest) + superseded_rows(spark, *quarantine),
        ),
        ("payloads", SP.current_observations(spark, payloads_sink, catalog).count(), superseded_rows(spark, *series)),
    ]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def stream_store_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact what the two continuous loads over a folder of tables have stored; one row per store."""
    sinks = [
        f"{job_folder(spark, job, tables_dir, under='checkpoint')}/tables"
        for job in ("readings_stream_latest", "payload_stream_ingest")
    ]
    catalog = catalog_entries(read_table(spark, tables_dir, "indicator_catalog"))
    return compact_stores(spark, *sinks, read_table(spark, tables_dir, "economies"), catalog)
