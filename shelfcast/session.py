"""Session construction and the shared work folder.

Settings chosen for large inputs: adaptive execution re-plans joins and
shuffle sizes from runtime statistics (broadcasting a side only after it is
measured small, splitting skewed join partitions, coalescing small shuffle
partitions), and all timestamps are handled in UTC.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Feeds are stored in a tenth of the memory that their rows take, or less, so a task that sorts
# the share of a file, or of a shuffle, that Spark deals it by default needs gigabytes.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

WORK_DIR_KEY = "shelfcast.work.dir"


def build_session(app_name: str = "shelfcast", master: str | None = None, **settings: str) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **settings}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def limit_task_sizes(spark: SparkSession) -> None:
    """Deals the session's tasks small shares of the feeds; sizes that the session already sets stay."""
    for key, value in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, for result tables and lineage cuts.

    Uses ``shelfcast.work.dir`` when set, else the cluster's
    ``spark.checkpoint.dir``. A missing setting is an error rather than a
    silent fallback to a machine-local folder.
    """
    base = spark.conf.get(WORK_DIR_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(f"set {WORK_DIR_KEY} or spark.checkpoint.dir to a folder all executors can reach")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/shelfcast/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """The folder that all runs of ``job`` on the feeds under ``base_dir`` share: for published tables and progress that a restart resumes."""
    return f"{shared_dir(spark)}/shelfcast/{job}/feeds-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"
