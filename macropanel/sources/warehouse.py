"""Warehouse tables in Parquet with all-or-nothing publishing.

Each publish writes every table of a run under ``<warehouse>/<table>/run_id=<id>``
and then one commit file under ``<warehouse>/_commits/``. A table's current
version is the newest run whose commit names it, so a run becomes visible only
once all of its tables are written: a stop part-way leaves the previous
version in place, and readers never see a mix of two runs.

Reads use the declared schema of the table; a table that was never committed
reads as an empty, typed DataFrame.

:func:`clean_up` removes expired loads and what stopped loads left. It deletes only
folders that this process wrote and lists all others, for their owner to remove.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
    ]
)

#: Folders that this process wrote, the only ones it may remove.
_own: set[str] = set()


def new_run_id() -> str:
    """A run id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_version_path(warehouse: str, table: str, run_id: str) -> str:
    return f"{warehouse}/{table}/run_id={run_id}"


def _commit_path(warehouse: str, run_id: str) -> str:
    return f"{warehouse}/{COMMITS}/commit-{run_id}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, warehouse: str, table: str, run_id: str) -> str:
    """Write one table version, not yet visible to readers. Returns its path."""
    path = table_version_path(warehouse, table, run_id)
    _own.add(path)
    df.write.mode("overwrite").parquet(path)
    return path


def commit(spark: SparkSession, warehouse: str, run_id: str, rows: dict[str, int | None]) -> None:
    """Make the run's written tables current, all at once, with a single commit file."""
    entries = [(table, run_id, n) for table, n in rows.items()]
    frame = spark.createDataFrame(entries, COMMIT_SCHEMA)
    path = _commit_path(warehouse, run_id)
    _own.add(path)
    frame.coalesce(1).write.mode("overwrite").parquet(path)


def publish(
    spark: SparkSession,
    warehouse: str,
    tables: dict[str, DataFrame],
    run_id: str | None = None,
) -> str:
    """Write every table of ``tables`` as one run and commit them together. Returns the run id.

    A run may publish more than once (each commit names its own tables).
    """
    run_id = run_id or new_run_id()
    for table, df in tables.items():
        write_version(df, warehouse, table, run_id)
    commit(spark, warehouse, run_id, {table: None for table in tables})
    return run_id


def read_version(spark: SparkSession, warehouse: str, table: str, run_id: str) -> DataFrame:
    """One written version of a table, committed or not."""
    return spark.read.parquet(table_version_path(warehouse, table, run_id))


def current_run(spark: SparkSession, warehouse: str, table: str) -> str | None:
    """Run id of the current version of ``table``, or None when it was never committed."""
    try:
        commits = (
            spark.read.schema(COMMIT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(f"{warehouse}/{COMMITS}")
        )
        row = commits.where(F.col("table") == table).agg(F.max("run_id").alias("r")).first()
    except AnalysisException:
        return None
    return row["r"] if row is not None else None


def read_all(spark: SparkSession, warehouse: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of all committed versions of ``table`` with their ``run_id``, for tables that grow by one version per run."""
    with_run = T.StructType([*schema.fields, T.StructField("run_id", T.StringType())])
    runs = complete_loads(spark, warehouse, [table])
    if not runs:
        return spark.createDataFrame([], with_run)
    paths = [table_version_path(warehouse, table, run_id) for run_id in runs]
    return spark.read.schema(with_run).option("basePath", f"{warehouse}/{table}").parquet(*paths)


def read_current(spark: SparkSession, warehouse: str, table: str, schema: T.StructType) -> DataFrame:
    """Current version of ``table`` with its declared schema; empty and typed when absent."""
    run_id = current_run(spark, warehouse, table)
    if run_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_version_path(warehouse, table, run_id))


def _folder(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def note_output(path: str) -> None:
    """Note that this process writes the folder ``path``, so that it may remove it later."""
    _own.add(path)


def own_outputs(folder: str) -> list[str]:
    """Folders directly under ``folder`` that this process wrote and has not removed."""
    return sorted(path for path in _own if path.rsplit("/", 1)[0] == folder)


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote in the current run (never an input or a setting)."""
    if path not in _own:
        raise ValueError(f"not written by this process: {path}")
    fs, hpath = _folder(spark, path)
    fs.delete(hpath, True)
    _own.discard(path)


def complete_loads(spark: SparkSession, warehouse: str, tables: list[str]) -> list[str]:
    """Run ids of the loads that committed all of ``tables``, oldest first."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{warehouse}/{COMMITS}")
    except AnalysisException:
        return []
    named = commits.where(F.col("table").isin(tables)).groupBy("run_id").agg(F.count_distinct("table").alias("n"))
    return sorted(row["run_id"] for row in named.where(F.col("n") == len(tables)).collect())


@dataclass
class CleanUp:
    """Folders that a clean-up removed, and expired ones that other processes wrote."""

    removed: list[str]
    left: list[str]


def clean_up(spark: SparkSession, warehouse: str, tables: list[str], keep: int = 2) -> CleanUp:
    """Keep the newest ``keep`` complete loads of ``tables``; drop older ones and remains of stopped loads.

    The current version of every table stays, whatever load it is from. Run it while no
    load is running, since a load without its commit counts as stopped. Commits go
    first, so a clean-up that stops part-way never leaves a load that looks complete.
    """
    if keep < 1:
        raise ValueError("at least one load must be kept")
    kept = set(complete_loads(spark, warehouse, tables)[-keep:])
    fs, root = _folder(spark, warehouse)
    if not fs.exists(root):
        return CleanUp([], [])
    expired: list[tuple[bool, str, str]] = []
    for folder in sorted(status.getPath().getName() for status in fs.listStatus(root)):
        names = [status.getPath().getName() for status in fs.listStatus(_folder(spark, f"{warehouse}/{folder}")[1])]
        if folder == COMMITS:
            runs = {name: name.removeprefix("commit-").rsplit("-", 1)[0] for name in names if name.startswith("commit-")}
        else:
            runs = {name: name.removeprefix("run_id=") for name in names if name.startswith("run_id=")}
            kept.add(current_run(spark, warehouse, folder) or "")
        expired += [(folder != COMMITS, run_id, f"{warehouse}/{folder}/{name}") for name, run_id in runs.items()]
    paths = [path for _, run_id, path in sorted(expired) if run_id not in kept]
    own = [path for path in paths if path in _own]
    for path in own:
        remove_own_output(spark, path)
    return CleanUp(own, [path for path in paths if path not in own])


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, keyed by column, nulls written out, replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
