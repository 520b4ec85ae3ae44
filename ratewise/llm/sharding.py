"""Splitting a corpus into shards of equal size by sampled splitters.

Records are ordered by a key derived from their text, so equal texts lie side by side
and mostly share a shard. Splitters drawn from a size-weighted sample of keys cut the
order into ranges; ranges that turn out too large are subdivided by a sample of their
own. The ranges' exact sizes then tell where in the whole order each range starts, and
a record's place in the order decides its shard. A text with very many copies is no
obstacle: the key's low bits come from the id, so a range can end among the copies.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.splitters import draw_splitters, range_of
from ratewise.llm.tables import staged

#: Bytes of text aimed at in a range, and how many times that a range may hold before it is subdivided.
RANGE_BYTES, OVERFULL = 32 << 20, 2
#: Subdivisions tried; what is left overfull by then is one record or equal keys, and only slower.
ROUNDS = 3
#: Low bits of a key that come from the id.
ID_BITS = 20


def _key(text: Column, id_: Column) -> Column:
    low = F.lit((1 << ID_BITS) - 1)
    return F.xxhash64(text).bitwiseAND(F.lit(-(1 << ID_BITS))).bitwiseOR(F.xxhash64(id_).bitwiseAND(low))


def balanced_ranges(rows: DataFrame, least: int) -> tuple[np.ndarray, dict[int, tuple[int, int]]]:
    """Splitters of ``key``, and the number of rows and the size of each range."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    aim = max(1, min(RANGE_BYTES, total // least))
    splitters = draw_splitters(rows, -(-total // aim) or 1)
    for attempt in range(ROUNDS + 1):
        placed = rows.withColumn("range", range_of(F.col("key"), splitters))
        sums = {r.range: (r.n, r.size) for r in placed.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
        overfull = [r for r, (n, size) in sums.items() if n > 1 and size > OVERFULL * aim]
        if not overfull or attempt == ROUNDS:
            return splitters, sums
        crowded = placed.where(F.col("range").isin(overfull))
        parts = -(-sum(sums[r][1] for r in overfull) // aim)
        splitters = np.union1d(splitters, draw_splitters(crowded, 2 * parts, seed=attempt))


def shard_records(documents: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with ``size``, ``shard`` and ``slot``.

    A record's size is its text's UTF-8 bytes plus 1 (null: 1). Shards differ in size by
    no more than two records or so. Slots number a shard's records without gaps from 0.
    Output partitions hold whole ranges of a shard in slot order. Equal rows take
    neighbouring slots in either order. Null ids and texts are records like others.
    Columns of the input named like the added ones are replaced.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(1).cast("long")
    keyed = documents.withColumns({"size": size, "_key": _key(F.col(text_col), F.col(id_col)), "_tie": F.xxhash64(id_col, text_col)})
    rows = staged(keyed.select(F.col("_key").alias("key"), F.col("_tie").alias("tie"), "size"), "sizes")
    splitters, sums = balanced_ranges(rows, 8 * shards)
    total = sum(size for _, size in sums.values())
    before, at = {}, (0, 0)
    for number in sorted(sums):
        before[number] = at
        at = (at[0] + sums[number][0], at[1] + sums[number][1])
    bases = documents.sparkSession.createDataFrame([(k, *v) for k, v in before.items()], "range int, rows_before long, size_before long")

    def placed(frame: DataFrame, key: str, tie: str) -> DataFrame:
        """Place in the whole order, and the shard that the middle of the record falls into."""
        order = Window.partitionBy("range").orderBy(key, tie, "size")
        frame = frame.withColumn("range", range_of(F.col(key), splitters)).join(F.broadcast(bases), "range")
        middle = F.col("size_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
        return frame.withColumns(
            {
                "place": F.col("rows_before") + F.row_number().over(order) - 1,
                "shard": F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"),
            }
        )

    starts = placed(rows, "key", "tie").groupBy("shard").agg(F.min("place").alias("first")).collect()  # one row a shard
    first = F.element_at(F.create_map(*[F.lit(x) for r in starts for x in (r.shard, r.first)] or [F.lit(0), F.lit(0)]), F.col("shard"))
    sharded = placed(keyed.drop("range", "rows_before", "size_before", "place", "shard", "slot"), "_key", "_tie")
    return sharded.withColumn("slot", (F.col("place") - first).cast("long")).select(
        *[c for c in documents.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot"
    )
