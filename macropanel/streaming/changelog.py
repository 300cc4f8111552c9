"""An idempotent upsert sink for streaming aggregates.

A streaming aggregate in update mode emits, per micro-batch, the keys that
changed with their new totals. Each batch is written to its own
``batch_id=<n>`` folder, replacing that folder if the batch is retried after a
restart, so replays never double count. The current table is, per key, the
row of the greatest batch: a keyed ``max`` read over the changelog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macropanel.sources import warehouse as WH


def stream_reader(spark: SparkSession, schema: T.StructType, path: str, max_files_per_trigger: int | None = None):
    """A file stream reader over ``path`` with a declared schema.

    A file stream watches a folder, including files that land in subfolders
    (one per delivery, say). When ``path`` is a single file, the stream watches
    its folder and admits only files of that name.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        WH.note_output(f"{path}/batch_id={batch_id}")
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _snapshots(path: str) -> str:
    return f"{path}__snapshots"


def _log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _latest_per_key(rows: DataFrame, schema: T.StructType, keys: list[str], newest: list[str]) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in [*keys, *newest]]
    best = F.max(F.struct(*newest, *values)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(
        *[c if c in keys else F.col(f"_best.{c}").alias(c) for c in schema.fieldNames()]
    )


def current_rows(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: list[str],
    newest: tuple[str, ...] = ("batch_id",),
    before_batch: int | None = None,
) -> DataFrame:
    """Per key, the row of the changelog at ``path`` greatest in ``newest``; empty if none.

    That is the latest batch's row by default; rows that carry their own order
    name its columns, and may then arrive in any order.

    Reads the latest committed snapshot (see :func:`compact`), if any, and only
    the batches after it; partition pruning on ``batch_id`` skips the rest. With
    ``before_batch`` only batches before that one count, and snapshots of later ones
    must not exist.
    """
    log = _log(spark, path, schema)
    if log is None:
        return spark.createDataFrame([], schema)
    upto = WH.current_run(spark, _snapshots(path), "snapshot")
    if upto is not None:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        snapshot = spark.read.schema(full).parquet(WH.table_version_path(_snapshots(path), "snapshot", upto))
        log = snapshot.unionByName(log.where(F.col("batch_id") > int(upto)))
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    return _latest_per_key(log, schema, keys, list(newest))


def compact(
    spark: SparkSession, path: str, schema: T.StructType, keys: list[str], newest: tuple[str, ...] = ("batch_id",)
) -> int | None:
    """Publish the current rows up to the latest batch as a snapshot; returns that batch id.

    Later reads scan one row per key from the snapshot plus the newer batches. The
    snapshot is committed like a warehouse table, so a stop part-way leaves the previous
    one in use, or the new one beside batches that reads skip from then on. What the
    snapshot replaces is removed afterwards as far as this process wrote it. Run it
    between batches and while nothing reads the store. The streams' own progress isn't touched.
    """
    log = _log(spark, path, schema)
    if log is None:
        return None
    done = WH.current_run(spark, _snapshots(path), "snapshot")
    upto = log.agg(F.max("batch_id").alias("m")).first()["m"]
    if upto is not None and (done is None or upto > int(done)):
        current = current_rows(spark, path, schema, keys, newest).withColumn("batch_id", F.lit(upto).cast("long"))
        done = WH.publish(spark, _snapshots(path), {"snapshot": current}, run_id=f"{upto:020d}")
    if done is None:
        return None
    WH.clean_up(spark, _snapshots(path), ["snapshot"], keep=1)
    for batch in WH.own_outputs(path):
        if int(batch.rsplit("=", 1)[1]) <= int(done):
            WH.remove_own_output(spark, batch)
    return int(done)


def superseded_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> int:
    """Rows stored at ``path`` beyond one per key: those that no read of the current rows gives any more."""
    stored = [rows for rows in (_log(spark, path, schema), _log(spark, f"{_snapshots(path)}/snapshot", schema)) if rows is not None]
    if not stored:
        return 0
    counts = [rows.groupBy(*keys).count() for rows in stored]
    total = counts[0] if len(counts) == 1 else counts[0].unionByName(counts[1])
    per_key = total.groupBy(*keys).agg(F.sum("count").alias("rows"))
    return per_key.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0))).first()[0]
