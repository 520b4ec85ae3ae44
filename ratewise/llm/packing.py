"""Packing tokenised documents into fixed-length training sequences by best-two-fit.

Only lengths decide how pieces fit together, and there are no more lengths than a
sequence has places. So the bins are planned on the count of pieces of each length: a
plan is a list of patterns (how many pieces of which lengths fill a sequence) with the
number of sequences that repeat each. Its size depends on the sequence length alone,
however many documents there are. Spark then numbers the pieces of each length, and a
piece's number tells its sequence and its place in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.bpe import PATTERN, load, load_vocabulary
from ratewise.llm.tables import map_batches, staged

#: Pieces of one length that are numbered by one task.
NUMBERED_ROWS = 500_000


@cache
def _fast_encoder(path: str) -> tiktoken.Encoding:
    vocabulary = load_vocabulary(path)
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special)


def token_ids(text: str, path: str) -> np.ndarray:
    try:
        return _fast_encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern matcher gives up on very long runs of blanks
        return np.frombuffer(load(path)[0].encode(text), "<u4")


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, pieces, starts, lengths, checks, packed = [], [], [], [], [], []
        for row, text in enumerate(batch.column("text")):
            ids = token_ids(text.as_py() or "", path).astype("<u4").tobytes() + bytes(4)
            n, start = len(ids) // 4, 0
            end = n % capacity or capacity
            while start < n:
                part = ids[4 * start : 4 * end]
                rows.append(row)
                pieces.append(-(-start // capacity))
                starts.append(start)
                lengths.append(end - start)
                checks.append(zlib.crc32(part))
                packed.append(part if with_ids else None)
                start, end = end, end + capacity
        numbers = [pa.array(x, pa.int64()) for x in (starts, lengths, checks)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *numbers, pa.array(packed, pa.binary())],
            ["id", "piece", "start", "length", "ids_crc32", "ids"],
        )


def _better_pair(left: np.ndarray, room: int, least: int) -> tuple[int, int] | None:
    """Two unpacked lengths that together fit into ``room`` most tightly, if they fill more than ``least``."""
    index = np.arange(room + 1)
    below = np.maximum.accumulate(np.where(left[: room + 1] > 0, index, 0))
    first = index[1:room][left[1:room] > 0]
    second = below[room - first]
    alone = (second == first) & (left[first] < 2)
    second[alone] = below[first[alone] - 1]
    total = np.where(second > 0, first + second, 0)
    if not len(total) or total.max() <= least:
        return None
    best = int(total.argmax())
    return int(first[best]), int(second[best])


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each length in a sequence) and how many sequences repeat each.

    A bin is filled greedily, always with the longest piece that fits. Then its
    shortest piece gives way to two unpacked ones if these fill the gap better.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        gap, bin_ = capacity, {}
        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            length = int(fits[-1])
            n = min(int(left[length]), gap // length)
            bin_[length] = n
            left[length] -= n
            gap -= n * length
        shortest = min(bin_)
        if gap and (pair := _better_pair(left, gap + shortest, shortest)):
            bin_[shortest] -= 1
            left[shortest] += 1
            for length in pair:
                bin_[length] = bin_.get(length, 0) + 1
                left[length] -= 1
            bin_ = {length: n for length, n in bin_.items() if n}
        more = min(int(left[length]) // n for length, n in bin_.items())
        for length, n in bin_.items():
            left[length] -= more * n
        plan.append((bin_, more + 1))
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first number, first sequence, pieces in a sequence, offset) in order of number."""
    slots: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for bin_, times in plan:
        offset = 0
        for length, n in bin_.items():
            number = used.get(length, 0)
            slots.setdefault(length, []).append((number, sequence, n, offset))
            used[length] = number + n * times
            offset += n * length
        sequence += times
    return {length: np.array(rows) for length, rows in slots.items()}


def _place(batches: Iterator[pa.RecordBatch], slots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            found = slots[int(length)]
            first, start, n, at = found[np.searchsorted(found[:, 0], numbers[rows], side="right") - 1].T
            sequence[rows] = start + (numbers[rows] - first) // n
            offset[rows] = at + (numbers[rows] - first) % n * length
        columns = [c for c in batch.schema.names if c != "number"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"]
        )


def _numbered(pieces: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Number the pieces of each length from 0; also the count of each length."""
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # one row a length
    parts = -(-max(counts.values(), default=1) // NUMBERED_ROWS)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32"))
    numbered = dealt.withColumn("row", within).join(bases, ["length", "part"])
    return numbered.withColumn("number", F.col("base") + F.col("row") - 1).drop("part", "row", "base"), counts


def pack_documents(
    documents: DataFrame, path: str, capacity: int = 2048, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text and a closing id 0. One longer than
    ``capacity`` is cut into full pieces, of which the first takes the rest. Returns one
    row per piece: id, ``piece`` (from 0), ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` (its place in the sequence)
    and, with ``with_ids``, ``ids`` as packed unsigned 32-bit integers.

    A null or empty text gives the closing id alone. Repeated rows and rows with a null
    id are packed each for itself. No documents give no rows.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    cut = map_batches(texts, partial(_cut, path=path, capacity=capacity, with_ids=with_ids), columns)
    pieces = staged(cut if with_ids else cut.drop("ids"), "pieces")
    numbered, counts = _numbered(pieces)
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in names)
    placed = map_batches(
        numbered.select(*names, "number"),
        partial(_place, slots=_slots(plan_bins(counts, capacity))),
        f"{schema}, sequence_id long, offset long",
    )
    return placed.withColumnRenamed("id", id_col)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) with the joined token ids of each sequence, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # a sequence at most
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
