"""Refresh pipelines: build the fact table, check it, and publish the warehouse tables.

The rows checked are the rows written: the fact table is first written to a
staging folder, every check reads that staged copy, and the published tables
are derived from it. The staged copy also cuts the lineage, so a lost executor
never makes the checks and the writes see different rows. Publishing commits
all tables of a run at once (see ``macropanel.sources.warehouse``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macropanel import catalog as C
from macropanel.operators import quality as Q
from macropanel.operators.transform import analysis_window, clean_measures, gap_fill, transform_panel
from macropanel.plans import analyses as A
from macropanel.sources import warehouse as WH

STAGING = "_staging"
WAREHOUSE_TABLES = (C.FACT_TABLE, C.SUMMARY_TABLE, C.CHANGES_TABLE)

GATE_SCHEMA = T.StructType(
    [
        T.StructField("verdict", T.BooleanType()),
        T.StructField("written", T.BooleanType()),
        T.StructField("fact_rows", T.LongType()),
    ]
)


@dataclass
class LoadResult:
    """Outcome of a gated load: the verdict, the checked rows and the quality report."""

    verdict: bool
    written: bool
    fact_rows: int
    rows: DataFrame
    report: DataFrame
    run_id: str

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.verdict, self.written, self.fact_rows)], GATE_SCHEMA)


def stage(spark: SparkSession, fact: DataFrame, warehouse: str, run_id: str) -> DataFrame:
    """Write the fact rows (with ``row_seq``) to this run's staging folder and read them back."""
    return spark.read.parquet(WH.write_version(fact, warehouse, STAGING, run_id))


def derived_tables(staged: DataFrame) -> dict[str, DataFrame]:
    """The three warehouse tables, all derived from the same staged fact rows."""
    return {
        C.FACT_TABLE: staged.select(*C.FACT_COLUMNS),
        C.SUMMARY_TABLE: staged.select(*C.SUMMARY_COLUMNS),
        C.CHANGES_TABLE: A.yearly_changes(staged).select(*C.CHANGES_COLUMNS),
    }


def gated_load(spark: SparkSession, fact: DataFrame, warehouse: str, run_id: str | None = None) -> LoadResult:
    """Publish the fact table and its two derived tables only when every check passes.

    ``fact`` must carry ``row_seq`` (``transform_panel(..., with_sequence=True)``).
    On failure nothing is published and the previous tables stay current; the
    staged rows are kept under the staging folder for inspection.
    """
    run_id = run_id or WH.new_run_id()
    staged = stage(spark, fact, warehouse, run_id)
    report = Q.quality_report(staged)
    counts = Q.totals(staged)
    ok = all(counts[c] == 0 for c in Q.CHECK_COLUMNS)
    n = counts["n_rows"]
    rows = staged.select(*C.FACT_COLUMNS)
    if ok:
        WH.publish(spark, warehouse, derived_tables(staged), run_id)
        rows = spark.read.schema(C.FACT_SCHEMA).parquet(WH.table_version_path(warehouse, C.FACT_TABLE, run_id))
        WH.remove_own_output(spark, f"{warehouse}/{STAGING}/run_id={run_id}")
    return LoadResult(ok, ok, n, rows, report, run_id)


def load_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per complete load that can still be read: its run time, rows, entities and whether it is current."""
    runs = WH.complete_loads(spark, warehouse, list(WAREHOUSE_TABLES))
    schema = "run_time timestamp, n_rows bigint, n_entities bigint, is_current boolean"
    if not runs:
        return spark.createDataFrame([], schema)
    paths = [WH.table_version_path(warehouse, C.FACT_TABLE, run_id) for run_id in runs]
    with_run = T.StructType([*C.FACT_SCHEMA.fields, T.StructField("run_id", T.StringType())])
    rows = spark.read.schema(with_run).option("basePath", f"{warehouse}/{C.FACT_TABLE}").parquet(*paths)
    return rows.groupBy("run_id").agg(
        F.max("loaded_at").alias("run_time"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("entity").alias("n_entities"),
    ).select("run_time", "n_rows", "n_entities", (F.col("run_id") == runs[-1]).alias("is_current"))


def load_fact(spark: SparkSession, fact: DataFrame, warehouse: str) -> DataFrame:
    """Replace the fact table as a whole, without checks. Returns the rows written."""
    run_id = WH.publish(spark, warehouse, {C.FACT_TABLE: fact.select(*C.FACT_COLUMNS)})
    return spark.read.schema(C.FACT_SCHEMA).parquet(WH.table_version_path(warehouse, C.FACT_TABLE, run_id))


def write_summary(spark: SparkSession, fact: DataFrame, warehouse: str) -> DataFrame:
    """Replace the summary table. Returns the rows written."""
    run_id = WH.publish(spark, warehouse, {C.SUMMARY_TABLE: fact.select(*C.SUMMARY_COLUMNS)})
    return spark.read.schema(C.SUMMARY_SCHEMA).parquet(WH.table_version_path(warehouse, C.SUMMARY_TABLE, run_id))


def write_changes(spark: SparkSession, fact: DataFrame, warehouse: str) -> DataFrame:
    """Replace the yearly changes table (``fact`` with ``row_seq``). Returns the rows written."""
    changes = A.yearly_changes(fact).select(*C.CHANGES_COLUMNS)
    run_id = WH.publish(spark, warehouse, {C.CHANGES_TABLE: changes})
    return spark.read.schema(C.CHANGES_SCHEMA).parquet(WH.table_version_path(warehouse, C.CHANGES_TABLE, run_id))


QUARANTINE_RESULT_SCHEMA = "entity string, held boolean, failed_checks array<string>, n_rows bigint"


def quarantine_load(spark: SparkSession, fact: DataFrame, warehouse: str) -> DataFrame:
    """Load entities passing all six checks; hold back every failing entity with its reasons.

    Both tables (loaded facts and quarantined rows) are replaced together.
    Returns one row per entity: ``held``, ``failed_checks`` in report order, ``n_rows``.
    """
    run_id = WH.new_run_id()
    staged = stage(spark, fact, warehouse, run_id)
    counts = Q.checks_by_entity(staged)
    verdicts = counts.select(
        "entity",
        Q.failed_check_names(counts).alias("failed_checks"),
        "n_rows",
    ).withColumn("held", F.size("failed_checks") > 0)
    flagged = staged.join(verdicts.select("entity", "held", "failed_checks"), "entity")
    tables = {
        C.FACT_TABLE: flagged.where(~F.col("held")).select(*C.FACT_COLUMNS),
        C.QUARANTINE_TABLE: flagged.where(F.col("held")).select(*C.FACT_COLUMNS, "failed_checks"),
    }
    WH.publish(spark, warehouse, tables, run_id)
    result_path = f"{warehouse}/quarantine_verdicts/run_id={run_id}"
    verdicts.select("entity", "held", "failed_checks", "n_rows").write.mode("overwrite").parquet(result_path)
    WH.remove_own_output(spark, f"{warehouse}/{STAGING}/run_id={run_id}")
    return spark.read.schema(QUARANTINE_RESULT_SCHEMA).parquet(result_path)


def missing_profile(wide_panel: DataFrame, start: int = C.WINDOW_START, end: int = C.WINDOW_END) -> DataFrame:
    """Missing indicator cells per entity in the window, before and after gap filling.

    An indicator null on all of an entity's rows is absent and not counted.
    """
    raw = clean_measures(analysis_window(wide_panel.select(*C.WIDE_SCHEMA.fieldNames()), start, end))
    filled = gap_fill(raw.select("entity", "year", *C.INDICATORS, *[F.col(c).alias(f"_raw_{c}") for c in C.INDICATORS]))
    per_entity = filled.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(f"_raw_{c}").alias(f"_seen_{c}") for c in C.INDICATORS],
        *[F.count(c).alias(f"_after_{c}") for c in C.INDICATORS],
    )
    n = F.col("n_rows")
    present = {c: F.col(f"_seen_{c}") > 0 for c in C.INDICATORS}
    before = sum(F.when(present[c], n - F.col(f"_seen_{c}")).otherwise(0) for c in C.INDICATORS)
    after = sum(F.when(present[c], n - F.col(f"_after_{c}")).otherwise(0) for c in C.INDICATORS)
    absent = sum(F.when(present[c], 0).otherwise(1) for c in C.INDICATORS)
    return per_entity.select(
        "entity",
        "n_rows",
        before.cast("long").alias("missing_before"),
        after.cast("long").alias("missing_after"),
        absent.cast("int").alias("n_absent"),
    )


def stage_counts(
    panel: DataFrame, fact: DataFrame, status: DataFrame, start: int = C.WINDOW_START, end: int = C.WINDOW_END
) -> DataFrame:
    """Rows per entity at each stage: seeded panel, analysis window, fact rows; source and ok series."""
    panel_counts = panel.groupBy("entity").agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.count_if(F.col("year").between(start, end)).alias("window_rows"),
        F.bool_or("from_fallback").alias("from_fallback"),
    )
    fact_counts = fact.groupBy("entity").agg(F.count(F.lit(1)).alias("fact_rows"))
    ok_counts = status.groupBy("entity").agg(F.count_if(F.col("status") == C.STATUS_OK).cast("int").alias("ok_series"))
    return (
        panel_counts.join(fact_counts, "entity", "left")
        .join(ok_counts, "entity", "left")
        .select(
            "entity",
            "panel_rows",
            "window_rows",
            F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
            "from_fallback",
            F.coalesce("ok_series", F.lit(0)).cast("int").alias("ok_series"),
        )
    )


@dataclass
class RefreshResult:
    """Everything a refresh produces: the load, the per-series status and the stage counts."""

    load: LoadResult
    status: DataFrame
    stages: DataFrame


SERIES_STATUS_TABLE = "series_status"
PANEL_TABLE = "aligned_panel"
STAGE_COUNTS_TABLE = "stage_counts"


def full_refresh(
    spark: SparkSession,
    payloads: DataFrame,
    catalog_entries: list[tuple[str, str]],
    wide_panel: DataFrame,
    debt_lookup: DataFrame,
    economies: DataFrame,
    warehouse: str,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
) -> RefreshResult:
    """Decode landed payloads, align, fall back, transform, check and publish if every check passes.

    The per-series status (with the parsed records) and the aligned panel are published
    first and read back, so the bodies are parsed once and the series aligned once, for
    the facts and the stage counts alike. The stage counts are published as well; the
    three warehouse tables only when every check passes.
    """
    from macropanel.sources import payloads as P

    run_id = WH.new_run_id()
    parsed = P.current_status(payloads, catalog_entries)
    WH.publish(spark, warehouse, {SERIES_STATUS_TABLE: parsed}, run_id)
    status = WH.read_version(spark, warehouse, SERIES_STATUS_TABLE, run_id)
    aligned = P.align_indicators(P.decode_status(status, catalog_entries))
    WH.publish(spark, warehouse, {PANEL_TABLE: P.seed_fallback(aligned, status, wide_panel, economies)}, run_id)
    panel = WH.read_version(spark, warehouse, PANEL_TABLE, run_id)
    fact = transform_panel(panel, debt_lookup, source_label, run_time, with_sequence=True)
    load = gated_load(spark, fact, warehouse, run_id)
    status_table = status.select("entity", "code", "status", "n_records", "http_status", "fetched_at")
    WH.publish(spark, warehouse, {STAGE_COUNTS_TABLE: stage_counts(panel, load.rows, status_table)}, run_id)
    stages = WH.read_version(spark, warehouse, STAGE_COUNTS_TABLE, run_id)
    return RefreshResult(load, status_table, stages)


def service_refresh(
    spark: SparkSession,
    manifest: DataFrame,
    catalog_entries: list[tuple[str, str]],
    wide_panel: DataFrame,
    debt_lookup: DataFrame,
    economies: DataFrame,
    warehouse: str,
    transport_factory: Callable,
    source_label: str = C.DEFAULT_SOURCE_LABEL,
    run_time: datetime = C.DEFAULT_RUN_TIME,
    partitions: int | None = None,
) -> RefreshResult:
    """Request every manifest row once, land all answers, then run :func:`full_refresh` on what was landed."""
    from macropanel.sources import payloads as P

    fetched = P.fetch_payloads(manifest, transport_factory, partitions, fetched_at=run_time)
    landed = P.land_payloads(spark, fetched, warehouse)
    return full_refresh(
        spark, landed, catalog_entries, wide_panel, debt_lookup, economies, warehouse, source_label, run_time
    )
