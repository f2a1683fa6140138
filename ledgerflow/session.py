"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(
    app_name: str = "ledgerflow",
    master: str | None = None,
    partition_bytes: str = "256m",
    initial_shuffle_partitions: int | None = None,
) -> SparkSession:
    """A session configured for these jobs: UTC, adaptive execution, no UI.

    ``partition_bytes`` sizes both scan splits and the partitions adaptive
    execution coalesces shuffles into, so a task's input stays bounded whatever
    the data size.  On a large cluster, set ``initial_shuffle_partitions`` high
    (several per core) and let adaptive execution merge the small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if initial_shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(initial_shuffle_partitions)).config(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial_shuffle_partitions)
        )
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All landed times are UTC; dates of instants are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored layers and checkpoints.

    It is the session's ``spark.checkpoint.dir``, else the context's checkpoint
    folder.  Only a local session without either gets a fresh temporary folder
    (set as the context's checkpoint folder); a cluster session must name a
    folder every executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
        return root.rstrip("/")
    key = sc.applicationId
    if key not in _ROOTS:
        existing = sc.getCheckpointDir()
        if existing:
            _ROOTS[key] = existing.rstrip("/")
        elif not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        else:
            _ROOTS[key] = tempfile.mkdtemp(prefix="ledgerflow-")
            sc.setCheckpointDir(_ROOTS[key] + "/rdd-checkpoints")
            log.info("no checkpoint folder configured; using %s", _ROOTS[key])
    return _ROOTS[key]
