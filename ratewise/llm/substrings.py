"""Removing passages that earlier documents hold too, by content-defined chunking.

A gear hash rolls over a text's words. Where it is smallest within ``RADIUS`` words on
either side, a chunk begins, so cuts depend on the nearby words only: an insertion
shifts no other chunk, and a passage that two documents share is cut alike in both but
for its ends. Chunks are compared by digest. A run of repeated chunks that is long
enough is removed from every document but the one with the smallest id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratewise.llm.tables import join_narrow, map_batches, staged
from ratewise.llm.words import blocks, mix, text_buffers, word_hashes

#: Words in the rolling hash, and words on either side of which a cut has the smallest hash.
GEAR_WORDS, RADIUS = 3, 2
#: Longest chunk; a word that is repeated over and over gives no cuts of its own.
LONGEST = 16
#: Least length of a removed run. Of a shared passage of over 50 words, whole chunks cover at least this much.
MIN_WORDS = 28

#: Factor between neighbouring words in a passage's digest, and its inverse modulo 2**64.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def chunk_starts(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions at which chunks begin; every text begins one, and other texts have no part in where its chunks begin."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    gear = np.zeros(len(words), np.uint64)
    for j in range(min(GEAR_WORDS, len(words))):
        gear[j:] += np.where(place[j:] >= j, words[: len(words) - j], np.uint64(0)) << np.uint64(j)
    top = np.iinfo(np.uint64).max
    before, after = (np.full(len(words), top, np.uint64) for _ in range(2))
    for j in range(1, min(RADIUS, len(words) - 1) + 1):
        inside = place[j:] >= j
        before[j:] = np.minimum(before[j:], np.where(inside, gear[:-j], top))
        after[:-j] = np.minimum(after[:-j], np.where(inside, gear[j:], top))
    cut = (gear < before) & (gear <= after)
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(cut)
    since = np.arange(len(words)) - np.repeat(starts, np.diff(starts, append=len(words)))
    return np.flatnonzero(since % LONGEST == 0)


def passages(starts: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the shortest runs of whole chunks, in one text, of at least ``min_words`` words.

    There is one from every chunk on and one up to every chunk, as far as the text
    reaches, so those within a longer run cover all of it.
    """
    stops = np.append(starts[1:], bounds[-1])
    text = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(stops, starts + min_words)
    onward = np.flatnonzero(last < len(stops))
    onward = onward[stops[last[onward]] <= bounds[text[onward] + 1]]
    first = np.searchsorted(starts, stops - min_words, side="right") - 1
    upto = np.flatnonzero(first >= 0)
    upto = upto[starts[first[upto]] >= bounds[text[upto]]]
    runs = np.unique(np.concatenate([onward * len(starts) + last[onward], first[upto] * len(starts) + upto]))
    return starts[runs // len(starts)], stops[runs % len(starts)]


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _passages(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Digest, first word and number of words of every passage."""
    for batch in batches:
        data, ends = text_buffers(batch.column("text"))
        for low, high in blocks(ends):
            words, bounds = word_hashes(data, ends, low, high)
            if not len(words):
                continue
            starts, stops = passages(chunk_starts(words, bounds), bounds, min_words)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_FACTOR, len(words)), dtype=np.uint64)])
            digests = mix((total[stops] - total[starts]) * _powers(_INVERSE, len(words))[starts] + (stops - starts).astype(np.uint64))
            owner = np.searchsorted(bounds, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digests.view(np.int64)),
                    batch.column("id").take(pa.array(low + owner)),
                    pa.array((starts - bounds[owner]).astype(np.int32)),
                    pa.array((stops - starts).astype(np.int32)),
                ],
                ["digest", "id", "start", "n_words"],
            )


def _without(text: str | None, starts: np.ndarray | None, stops: np.ndarray | None) -> str | None:
    if text is None or starts is None:
        return text
    words = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, stop in zip(starts, stops):
        kept.append(text[at : words[start]])
        at = words[stop]
    return "".join([*kept, text[at:]])


@F.pandas_udf(StringType())
def _cut_out(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    return pd.Series([_without(*row) for row in zip(text, starts, stops)], dtype=object)


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of words made up of passages of at least ``min_words`` words that a document with a smaller id holds too.

    Returns (id, start, stop) in words, a document's runs in rows of their own. Rows that
    share an id count as one document; null ids and texts have no runs.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    found = map_batches(texts, partial(_passages, min_words=min_words), f"digest long, id {kind}, start int, n_words int")
    holders = found.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = staged(holders.where("first < last").select("digest", "first"), "shared")
    repeats = found.join(shared, "digest").where("id > first").select("id", "start", "n_words").distinct()
    in_order = Window.partitionBy("id").orderBy("start", "n_words")
    apart = (F.col("start") > F.max(F.col("start") + F.col("n_words")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))).cast("int")
    runs = repeats.withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy("id", "run").agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("n_words")).alias("stop"))
    return spans.select(F.col("id").alias(id_col), "start", "stop")


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """All documents, with the passages cut out of their texts that an earlier document holds.

    Keeps every row and column, and adds ``removed_words``. The first document with a
    passage, by id, keeps it. A document that repeats others throughout is left with what
    is its own, which may be an empty text. Null, blank and unshared texts stay as they are,
    and so do rows with a null id. If rows share an id, each loses what the id's runs cover.
    """
    spans = repeated_passages(documents, id_col, text_col, min_words)
    by_start = F.array_sort(F.collect_list(F.struct("start", "stop")))  # of one document
    per_document = spans.groupBy(F.col(id_col).alias("_of")).agg(by_start.alias("_spans"))
    marked = join_narrow(documents.withColumn("_of", F.col(id_col)), staged(per_document, "passages"), "_of", "left")
    text, spans_of = F.when(F.col("_spans").isNotNull(), F.col(text_col)), F.col("_spans")
    cut = _cut_out(text, spans_of["start"], spans_of["stop"])
    words = F.aggregate(spans_of, F.lit(0), lambda total, s: total + s["stop"] - s["start"])
    return marked.withColumns(
        {text_col: F.when(spans_of.isNull(), F.col(text_col)).otherwise(cut), "removed_words": F.coalesce(words, F.lit(0))}
    ).drop("_of", "_spans")
