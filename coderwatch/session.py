"""Session helpers: a local session for tests and scripts, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "coderwatch") -> SparkSession:
    """A local session configured like the cluster: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Streaming checkpoints, histories and staged tables live below it, so every
    executor sees them and a lost executor loses nothing. Raises when the session
    names no such folder: a machine-local fallback would not survive on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint root owned by this library."""
    return "/".join([checkpoint_root(spark), "coderwatch", *parts])
