"""Session settings and shared working folders.

Library functions never change session settings.  ``build_session`` is a
convenience for scripts and tests that want the settings the jobs were tuned
with; on a cluster the launcher's own settings win.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution coalesces small
# shuffle partitions, turns joins with a small runtime side into broadcast
# joins and splits skewed join partitions (one client can own a large share
# of the financial records).
TUNED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Broadcast only sides whose size was measured at run time: the static
    # planner's estimate (about 20 bytes per string) is not a bound, while
    # adaptive execution sees the actual shuffle output size.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # Scan splits and post-shuffle partitions of a few hundred MB keep tasks
    # few enough to schedule and small enough to sort without spilling.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerweave",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with ``TUNED_SETTINGS`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in TUNED_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                           cores: int | None = None) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for a job's largest shuffle.

    Enough partitions that each holds about ``partition_bytes`` (adaptive
    execution coalesces smaller stages afterwards), and at least two waves
    of ``cores`` tasks.  For example, 30 TB of shuffled financial records
    gives about 112,000 partitions.
    """
    by_size = -(-int(shuffle_bytes) // int(partition_bytes))
    return max(by_size, 2 * int(cores or 1), 1)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put exports, stream progress and staged tables under it, so that
    every executor sees them.  In local mode, where nothing is shared, an
    unset setting is filled with a fresh temporary folder; on a cluster an
    unset setting is an error, because a machine-local folder would lose
    data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="ledgerweave-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerweave/{purpose}/{uuid.uuid4().hex}"


def saved(frame: DataFrame) -> DataFrame:
    """The frame written to the shared checkpoint folder, so that later steps
    neither recompute it nor depend on the executors that made it."""
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return frame.checkpoint()
