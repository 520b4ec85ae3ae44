"""Exact top-k search by inner product: columnar branch and bound.

Vectors are rounded to whole numbers and kept in blocks that store one dimension after
another. For a query, partial scores are summed up some dimensions at a time. What the
remaining dimensions can still add is bounded by the product of the remaining norms, so
after each step the candidates that can't reach the k best are dropped and the
survivors moved together. Blocks of queries meet blocks of candidates by an equi-join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import map_batches, staged

#: Vectors in a block of candidates and in a block of queries.
CANDIDATES, QUERIES = 4096, 1024
#: Dimensions that are summed up between two prunings.
STEP = 16


def _in_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``rows`` rows, however Spark has cut them; the last may be shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            whole = table.num_rows - table.num_rows % rows
            yield from (table.slice(low, rows) for low in range(0, whole, rows))
            held = table.slice(whole).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _pack(batches: Iterator[pa.RecordBatch], rows: int, scale: float) -> Iterator[pa.RecordBatch]:
    """Blocks of ids and of whole-number components, dimension by dimension; shorter vectors end in zeros."""
    for part in _in_blocks(batches, rows):
        vectors = part.column("vector").combine_chunks()
        sizes = vectors.value_lengths().to_numpy()
        width = int(sizes.max(initial=0))
        matrix = np.zeros((part.num_rows, width), np.int64)
        matrix[np.arange(width) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * scale).astype(np.int64)
        packed = [np.ascontiguousarray(x).tobytes() for x in (part.column("id").to_numpy(), matrix.T)]
        yield pa.RecordBatch.from_arrays([*(pa.array([x], pa.binary()) for x in packed), pa.array([width], pa.int32())], ["ids", "columns", "width"])


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["columns"], np.int64).reshape(row["width"], len(ids))


def block_top(query: np.ndarray, query_id: int, ids: np.ndarray, columns: np.ndarray, exact: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates of a block, ties to the smaller id.

    ``columns`` holds the components as floats, ``exact`` as integers; ``rest[s]`` is each
    candidate's norm from dimension ``s * STEP`` on.
    """
    alive = np.flatnonzero(ids != query_id)
    score = np.zeros(len(alive))
    for step, low in enumerate(range(0, len(query), STEP)):
        if len(alive) <= k:
            break
        # The first pass takes whole columns; later ones only the survivors.
        part = columns[low : low + STEP]
        score = score + query[low : low + STEP].astype(float) @ (part if len(alive) == len(ids) else part[:, alive])
        open_ = np.linalg.norm(query[low + STEP :].astype(float)) * rest[step + 1][alive]
        reach = np.partition(score - open_, len(alive) - k)[len(alive) - k]
        slack = 1e-9 * (abs(reach) + open_.max() + 1)
        keep = np.flatnonzero(score + open_ >= reach - slack)
        alive, score = alive[keep], score[keep]
    scores = query @ exact[:, alive]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):  # one pair of blocks in memory at a time
            row = batch.slice(at, 1).to_pylist()[0]
            ids, exact = _unpack(row["candidates"])
            query_ids, queries = _unpack(row["queries"])
            width = min(len(exact), len(queries))
            exact, queries = exact[:width], queries[:width].T
            columns = exact.astype(float)
            rest = [np.sqrt((columns[low:] ** 2).sum(0)) for low in range(0, width + STEP, STEP)]
            found = [block_top(q, i, ids, columns, exact, rest, k) for i, q in zip(query_ids, queries)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                    pa.array(np.concatenate([f[0] for f in found])),
                    pa.array(np.concatenate([f[1] for f in found])),
                ],
                ["query_id", "id", "score"],
            )


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k candidates with the highest inner product for each query: query_id, rank, id, score.

    Components count as floor(scale * x). A row of ``vectors`` is no candidate for a query
    with its own id. Ties go to the smaller id, and repeated rows count each. A query id that
    occurs more than once is asked once, with the smallest of its vectors. Vectors that are null or hold null or
    non-finite components, and rows with a null id, take no part. Where lengths differ,
    missing components count as zero. A query with fewer than k candidates returns all.
    Scores must fit into 64 bits.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & finite)

    def packed(rows: DataFrame, size: int) -> DataFrame:
        return map_batches(rows, partial(_pack, rows=size, scale=scale), "ids binary, columns binary, width int", rows=None)

    once = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = staged(packed(once, QUERIES).withColumn("key", F.monotonically_increasing_id()), "queries")
    number = F.row_number().over(Window.orderBy("key")) - 1  # one task numbers the blocks' keys; no vector passes through it
    asked = asked.join(asked.select("key", number.alias("block")), "key").select("block", F.struct("ids", "columns", "width").alias("queries"))
    asked = staged(asked, "query_blocks")
    blocks = staged(packed(usable(vectors), CANDIDATES).select(F.struct("ids", "columns", "width").alias("candidates")), "candidate_blocks")
    met = blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(asked.count() - 1, 0))))).join(asked, "block")
    found = map_batches(met.select("candidates", "queries"), partial(_search, k=k), "query_id long, id long, score long", rows=None)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
