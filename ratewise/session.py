"""Session settings the jobs rely on.

Rating times are epoch seconds and every year of a rating is read in UTC, so the
jobs pin the session time zone. Written tables live under the shared checkpoint
folder the cluster names in ``spark.checkpoint.dir``; the library never picks a
machine-local folder by itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Bytes of the input files for each shuffle partition.
SHUFFLE_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on: UTC time, adaptive execution, small tasks and freed shuffle files."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # A rating takes about 13 bytes in Parquet and eight times that as a row. Tasks that read
    # Spark's 128 MB of the log would spill when they sort it.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    # A table written in two parts needs two open files, not all rows sorted by part.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")
    free_shuffles(spark)
    return spark


def spread_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Let shuffles start with partitions in proportion to the input, so that each fits in a task's memory.

    Adaptive execution joins small ones. The session's own number is the least.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(max(least, input_bytes // SHUFFLE_BYTES)))


def free_shuffles(spark: SparkSession) -> None:
    """Free the shuffle files of each query once it has ended.

    By itself Spark keeps them until the driver happens to collect garbage, so those of a
    job with many queries add up on the executors' disks.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from the session: first ``spark.checkpoint.dir``, then the folder set
    with ``SparkContext.setCheckpointDir``. Raises if neither is set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is set."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback.rstrip("/")
