"""Session settings the library relies on.

All times in the payment topics are UTC, so every job pins the session time
zone to UTC before it builds a plan.  Jobs that cut lineage or keep streaming
state write under ``spark.checkpoint.dir``; on a cluster that setting names a
shared folder and must be set by the deployment.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eventide") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, Arrow, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and text times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    Read from ``spark.checkpoint.dir`` (session conf, then the context).  Only
    a local-mode session without that setting gets a fresh folder of its own,
    which its context keeps for later calls.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; a cluster job needs a shared folder for "
            "checkpoints and landed tables")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a plan reads the same intermediate result several times (a
    running scan reads its input for the rows and for the block totals):
    the upstream scan and shuffles run once, later readers start from the
    written copy, and lineage stays short if an executor is lost.  Streams
    are returned unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed in tests."""
    return path[5:] if path.startswith("file:") else path


__all__ = ["build_session", "ensure_utc", "checkpoint_root", "materialize", "run_folder", "local_path",
           "CHECKPOINT_KEY"]
