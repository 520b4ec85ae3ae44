"""Written intermediate tables and size-checked joins shared by the operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.plans.store import delete_folder
from ratewise.session import checkpoint_dir, free_shuffles

#: Rows of (at most) a few numbers each that are copied to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000

#: Rows that a Python worker takes at once. Texts are long, so Spark's 10,000 would need much memory.
BATCH_ROWS = 500

#: Folders of the tables that this run has written.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _then_tidy(batches: Iterator[pa.RecordBatch], function: Callable) -> Iterator[pa.RecordBatch]:
    """Run ``function``, then give freed memory back to the system.

    Spark keeps idle Python workers for later tasks; what their allocators hold on to
    would be missing from the executor's memory.
    """
    yield from function(batches)
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable, schema: str, rows: int | None = BATCH_ROWS) -> DataFrame:
    """``mapInArrow`` over batches of at most ``rows`` rows.

    The size is a setting of the session that Spark reads when the job starts. With None
    it is left alone, and only Spark's own bound on the bytes of a batch holds.
    """
    if rows is not None:
        df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df.mapInArrow(partial(_then_tidy, function=function), schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and read it back.

    Later steps then start from files that survive lost executors, and the shuffle files behind
    them are freed.
    """
    free_shuffles(df.sparkSession)
    path = f"{checkpoint_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _STAGED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` returned in this run and that nothing reads any more."""
    for table in tables:
        delete_folder(table.sparkSession, _STAGED.pop(table))


def join_narrow(wide: DataFrame, narrow: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a written table of a few numbers a row to a wide table.

    Up to ``BROADCAST_ROWS`` rows the wide table stays in place; beyond that Spark
    shuffles both sides by the key.
    """
    if narrow.count() <= BROADCAST_ROWS:
        narrow = F.broadcast(narrow)
    return wide.join(narrow, on, how)
