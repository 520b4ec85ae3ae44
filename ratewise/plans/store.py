"""Written tables: finished once, then reused.

Each table is a Parquet folder committed by Spark's output committer, which
writes ``_SUCCESS`` only when every task of the job has finished. A table counts
as finished only with that marker, so a rerun after a stop reuses what was done
and redoes what was not. Nothing here deletes or overwrites: a fresh attempt
writes into a new folder beside any unfinished one.

Tables that change over time (upserts) are kept as numbered versions; readers
take the highest finished version and older versions stay as history.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import checkpoint_dir

_VERSION = re.compile(r"^v=(\d+)$")


def _jfs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jfs(spark, path)
    return bool(fs.exists(jpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for those that the caller has made itself in the same run."""
    fs, jpath = _jfs(spark, path)
    fs.delete(jpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _jfs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Bytes of all files under ``paths``."""
    return sum(fs.getContentSummary(jpath).getLength() for fs, jpath in (_jfs(spark, path) for path in paths))


def is_finished(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the input files' names, sizes and modification times.

    Reads file metadata only (the binary content column is never selected) and
    folds it into one row on the executors, so the driver receives the same
    few values for ten files or a hundred thousand. A changed input gets a new
    set of stage tables instead of stale ones.
    """
    meta = spark.read.format("binaryFile").load(paths)
    row = meta.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
        F.max("modificationTime").cast("string").alias("t"),
        F.sum("length").alias("size"),
    ).first()
    text = json.dumps([sorted(paths), row.n, row.h, row.t, row.size])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


class TableStore:
    """Finished-once Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, paths: list[str], namespace: str = "ratewise") -> TableStore:
        """A store under the session's checkpoint folder, keyed by the input files."""
        root = f"{checkpoint_dir(spark)}/{namespace}/{input_fingerprint(spark, paths)}"
        return cls(spark, root)

    def _attempts(self, name: str) -> list[str]:
        base = f"{self.root}/{name}"
        return [f"{base}/{child}" for child in list_children(self.spark, base) if child.startswith("run-")]

    def finished_path(self, name: str) -> str | None:
        for path in self._attempts(name):
            if is_finished(self.spark, path):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.finished_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.finished_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no finished copy under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new finished copy of ``name`` and return it read back from storage."""
        path = f"{self.root}/{name}/run-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def materialize(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """Reuse a finished ``name``, or build, write and reuse it."""
        path = self.finished_path(name)
        if path is not None:
            return self.spark.read.parquet(path)
        return self.write(build(), name, partition_by)

    # Versioned tables -----------------------------------------------------------------
    # Version n of ``name`` is the table ``name/v=n``; history stays readable.

    def latest_version(self, name: str) -> int | None:
        """The highest finished version; the folder is listed once and searched from the top."""
        found = (_VERSION.match(child) for child in list_children(self.spark, f"{self.root}/{name}"))
        for version in sorted((int(m.group(1)) for m in found if m), reverse=True):
            if self.exists(f"{name}/v={version}"):
                return version
        return None

    def write_version(self, df: DataFrame, name: str, version: int) -> DataFrame:
        """Write version ``version`` unless it is already finished; idempotent on replay."""
        return self.materialize(f"{name}/v={version}", lambda: df)
