"""Session helpers: building a session and locating shared work folders.

Jobs that cut lineage, keep streaming checkpoints or save models write
below one shared folder.  It is taken, in order, from the session setting
``spark.signalframe.workDir`` or from Spark's checkpoint folder
(``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``).  On a
cluster one of these must name shared storage; only a local session gets
a private temporary folder when neither is set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.signalframe.workDir"


def build_session(app_name: str = "signalframe", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
    )
    if master and master.startswith("local"):
        builder = builder.config("spark.driver.memory", "8g")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _configured_checkpoint_root(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application sub-folder; keep its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def work_dir(spark: SparkSession) -> str:
    """Root folder for written tables, saved models and stream checkpoints."""
    configured = spark.conf.get(WORK_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    root = _configured_checkpoint_root(spark)
    if root:
        return root + "/signalframe-work"
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return os.path.join(tempfile.gettempdir(), "signalframe-work")


def checkpoint_dir(spark: SparkSession) -> str:
    """Spark's checkpoint folder; a local session gets one when it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = _configured_checkpoint_root(spark)
    sc.setCheckpointDir(root if root else work_dir(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def dataset_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder under the work root private to one input-table folder."""
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    base = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    return "/".join([work_dir(spark), f"{base}-{tag}", *parts])


# Optimizer settings the jobs rely on.  Constraint propagation infers
# predicates from every alias of every filtered expression; with nineteen
# parsed feature columns flowing through joins and unions that inference
# grows combinatorially (minutes of planning for a few thousand rows), while
# the filters it could add are already explicit in these plans.
# Sample tables compress to a few bytes a row, so splits of the default size
# would give a task tens of millions of rows to hold.
JOB_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def apply_job_settings(spark: SparkSession) -> None:
    """Set the session options the jobs need (optimizer effort and UTC dates)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
