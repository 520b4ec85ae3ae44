"""Finds the words of a corpus that occur in the items of a benchmark.

An item is cut into windows of consecutive words, and a document contains a window if the
same words follow each other there. The join is filtered by prefixes:

1. A window is a set of short shingles. As a document must hold all of them, one is
   enough to find it by, and the rarest in the corpus finds the fewest documents in vain.
2. Each document offers only shingles that may be such a prefix, with the words around
   them. A bitmap of fixed size tells which.
3. Documents and windows are joined by the prefix. A window that would begin before or end
   after the document is ruled out by position and length; the rest is compared word by
   word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import map_batches, staged
from ratewise.llm.words import ALPHANUMERIC, blocks, mix, random_words, text_buffers, word_hashes

#: Words in a shingle; a shorter item is its own shingle.
SHINGLE = 3
#: Bits of the bitmap that tells which shingles to look at; two megabytes, however large the benchmark.
FILTER_BITS = 1 << 24

_STEP = random_words(SHINGLE, 11)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, by their first word."""
    total = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for j in range(size if len(total) else 0):
        total += words[j : j + len(total)] * _STEP[j]
    return mix(total)


def _item_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of each item: its words' hashes, and its shingles in order."""
    for batch in batches:
        data, ends = text_buffers(batch.column("text"))
        for at in range(batch.num_rows):
            words, _ = word_hashes(data, ends, at, at + 1, ALPHANUMERIC)
            size = min(window, len(words))
            if not size:
                continue
            runs = sliding_window_view(words, size)
            keys = sliding_window_view(_shingles(words, min(SHINGLE, size)), size - min(SHINGLE, size) + 1)
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1) * keys.shape[1], pa.array(keys.ravel().view(np.int64)))
            item = pa.array([batch.column("item")[at].as_py()] * len(runs), pa.string())
            yield pa.RecordBatch.from_arrays([item, pa.array([x.tobytes() for x in runs], pa.binary()), lists], ["item", "words", "keys"])


def _filter_of(keys: DataFrame) -> np.ndarray:
    """Bitmap of all ``key`` values: bit ``key mod FILTER_BITS`` is set."""
    place = F.pmod("key", F.lit(FILTER_BITS))
    cells = keys.select(F.floor(place / 64).cast("int").alias("cell"), F.expr("shiftleft(1L, cast(pmod(key, 64) as int))").alias("bit"))
    held = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most FILTER_BITS / 64 rows
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    bits[held["cell"].to_numpy()] = held["bits"].to_numpy()
    return bits.view(np.uint8)


def _found(words: np.ndarray, bounds: np.ndarray, sizes: list[int], bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles within one text that pass the bitmap: where they start, and their hashes."""
    stops = np.repeat(bounds[1:], np.diff(bounds))
    for size in sizes:
        keys = _shingles(words, size)
        place = keys & np.uint64(FILTER_BITS - 1)
        passes = bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
        at = np.flatnonzero(passes.astype(bool) & (np.arange(len(keys)) + size <= stops[: len(keys)]))
        yield at, keys[at]


def _survey(batches: Iterator[pa.RecordBatch], sizes: list[int], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each document with its number of words and their digest, and rows that count shingles."""
    for batch in batches:
        data, ends = text_buffers(batch.column("text"))
        for low, high in blocks(ends):
            words, bounds = word_hashes(data, ends, low, high, ALPHANUMERIC)
            seen = [keys for _, keys in _found(words, bounds, sizes, bits)]
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *seen]), return_counts=True)
            docs = pa.RecordBatch.from_arrays(
                [batch.column("id").slice(low, high - low), pa.array(np.diff(bounds)), pa.array(_digests(words, bounds), pa.binary())],
                ["id", "n_words", "digest"],
            )
            blank = pa.nulls(high - low, pa.int64())
            yield pa.RecordBatch.from_arrays([*docs.columns, blank, blank], [*docs.schema.names, "key", "seen"])
            empty = [pa.nulls(len(keys), field.type) for field in docs.schema]
            yield pa.RecordBatch.from_arrays([*empty, pa.array(keys.view(np.int64)), pa.array(counts)], [*docs.schema.names, "key", "seen"])


def _digests(words: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _offers(batches: Iterator[pa.RecordBatch], sizes: list[int], bits: np.ndarray, window: int) -> Iterator[pa.RecordBatch]:
    """Shingles of documents that may be a prefix, with the ``window`` words from any window they can be in."""
    before = window - min(SHINGLE, window)
    for batch in batches:
        data, ends = text_buffers(batch.column("text"))
        for low, high in blocks(ends):
            words, bounds = word_hashes(data, ends, low, high, ALPHANUMERIC)
            around = sliding_window_view(np.concatenate([np.zeros(before, np.uint64), words, np.zeros(window, np.uint64)]), before + window)
            digests = pa.array(_digests(words, bounds), pa.binary())
            for at, keys in _found(words, bounds, sizes, bits):
                text = np.searchsorted(bounds, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), digests.take(pa.array(text)), pa.array(at - bounds[text]), pa.array(np.diff(bounds)[text]),
                     pa.array([x.tobytes() for x in around[at]], pa.binary())],
                    ["key", "digest", "at", "n_words", "around"],
                )


def _prefixes(windows: DataFrame, seen: DataFrame) -> DataFrame:
    """(words, key, place): each window's rarest shingle and the words before it; a window with an unseen one is nowhere."""
    shingles = windows.select("words", F.posexplode("keys").alias("place", "key"))
    rarest = shingles.join(seen, "key", "left").groupBy("words").agg(F.min(F.struct(F.coalesce("seen", F.lit(0)), "key", "place")).alias("first"))
    return rarest.where("first.col1 > 0").select("words", "first.key", "first.place")


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Words of each document that lie in an occurrence of an item's window.

    Words are runs of ASCII letters, digits and characters beyond ASCII, compared with A-Z
    lower-cased. An item with fewer than ``window`` words is one window; without words, or
    with a null text, it has none. Returns one row per document row: the id column,
    ``n_words``, ``n_hit`` (words within any occurrence) and ``items``, the sorted ids, as
    strings, of the items with an occurring window. An item with a null id marks words but
    isn't listed. Repeated documents and items count like single ones; null ids and texts
    of documents keep their rows. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    held = staged(map_batches(cut, partial(_item_windows, window=window), "item string, words binary, keys array<long>"), "item_windows")
    windows = held.dropDuplicates(["words"]).select("words", "keys")
    sizes = sorted(r[0] for r in held.select(F.least(F.length("words") / 8, F.lit(SHINGLE)).cast("int")).distinct().collect())

    id_type = texts.schema["id"].dataType.simpleString()
    look = partial(_survey, sizes=sizes, bits=_filter_of(windows.select(F.explode("keys").alias("key"))))
    survey = staged(map_batches(texts, look, f"id {id_type}, n_words long, digest binary, key long, seen long"), "survey")
    seen = survey.where("key is not null").groupBy("key").agg(F.sum("seen").alias("seen"))
    prefixes = staged(_prefixes(windows, seen), "prefixes")

    offer = partial(_offers, sizes=sizes, bits=_filter_of(prefixes), window=window)
    offers = map_batches(texts, offer, "key long, digest binary, at long, n_words long, around binary")
    size = F.length("words") / 8
    fits = (F.col("at") >= F.col("place")) & (F.col("at") - F.col("place") + size <= F.col("n_words"))
    first = (F.lit(window - min(SHINGLE, window)) - F.col("place")) * 8 + 1
    same = F.substring("around", first.cast("int"), F.length("words")) == F.col("words")
    met = offers.join(prefixes, "key").where(fits & same)
    found = staged(met.select("digest", (F.col("at") - F.col("place")).alias("start"), size.cast("long").alias("size"), "words").distinct(), "occurrences")

    earlier = Window.partitionBy("digest").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    stop = F.col("start") + F.col("size")
    reached = F.coalesce(F.max(stop).over(earlier), F.lit(0))
    fresh = found.select("digest", F.greatest(stop - F.greatest("start", reached), F.lit(0)).alias("fresh"))
    hit = fresh.groupBy("digest").agg(F.sum("fresh").alias("n_hit"))
    listed = found.select("digest", "words").distinct().join(held.select("words", "item").distinct(), "words")
    listed = listed.groupBy("digest").agg(F.sort_array(F.collect_set("item")).alias("items"))
    marked = staged(hit.join(listed, "digest"), "contaminated")
    return survey.where("digest is not null").join(marked, "digest", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
