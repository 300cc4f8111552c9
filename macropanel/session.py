"""Session settings and the shared folders that jobs write to.

Jobs never pick machine-local folders on a cluster. Checkpoints go under the
folder named by ``spark.checkpoint.dir``; warehouse tables under
``macropanel.warehouse.dir`` or, when that is unset, ``spark.sql.warehouse.dir``.
Only a local-mode session with no checkpoint folder gets a fresh one made for it.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "macropanel.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

LOCAL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "macropanel",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the panel jobs (UTC, adaptive execution, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(LOCAL_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``, else the context's checkpoint folder. When
    neither is set and the session runs in local mode, a fresh folder is made
    and set as the context's checkpoint folder (the setting itself cannot change
    at runtime); on a cluster the setting is required, because a folder local to
    the driver would not be shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="macropanel-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for warehouse tables written by the jobs."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def input_key(tables_dir: str) -> str:
    """A short stable name for an input folder, used to keep outputs of different inputs apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, tables_dir: str, under: str = "warehouse") -> str:
    """Folder owned by one job over one input: under the warehouse or the checkpoint root."""
    root = warehouse_root(spark) if under == "warehouse" else checkpoint_root(spark)
    return f"{root}/macropanel/{job}/{input_key(tables_dir)}"
