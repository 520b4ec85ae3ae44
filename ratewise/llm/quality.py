"""Quality selection by importance resampling.

Two bag-of-n-gram models over hashed words and word pairs are compared: one counted
over documents labelled as good (the target), one over all documents (the raw text).
A document's log weight is the log ratio of its likelihoods under the two. As it grows
with the text's length, documents are compared by what it would be at one common length.
Adding Gumbel noise to these weights and keeping the k largest draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import map_batches, staged
from ratewise.llm.words import blocks, mix, text_buffers, word_hashes

#: Hash buckets of the two models; both hold one count for each.
BUCKETS = 1 << 16
#: At most so many labelled rows (those with the smallest hash of their id) fit and calibrate the model.
LABELLED_ROWS = 20_000
#: Share of the labelled good documents, held out from the fit, that the selection must keep.
RECALL = 0.999
#: Share of the held-out keys from which the bar is carried on where none is expected below it.
TAIL = 0.1


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """For blocks of texts: bucket numbers of words and word pairs, the text of each, and the block's range."""
    data, ends = text_buffers(column)
    for low, high in blocks(ends):
        words, bounds = word_hashes(data, ends, low, high)
        text = np.repeat(np.arange(high - low), np.diff(bounds))
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])
        inside = text[:-1] == text[1:]
        grams = np.concatenate([words, pairs[inside]]) >> np.uint64(48)
        yield grams.astype(np.int64), np.concatenate([text, text[:-1][inside]]), low, high


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for grams, _, _, _ in _features(batch.column("text")):
            total += np.bincount(grams, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def _counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs over all texts."""
    counts = map_batches(texts, _count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS)
    for bucket, n in counts.collect():  # one row for each bucket at most
        total[bucket] = n
    return total


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the two models' probabilities for each bucket.

    The target's counts are smoothed by the raw model with as much weight as they have
    themselves, so an n-gram that the labelled texts lack halves the ratio at most.
    """
    general = (raw + 1) / (raw + 1).sum()
    return np.log((target / max(target.sum(), 1) + general) / (2 * general))


def _weigh(batches: Iterator[pa.RecordBatch], ratio: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        for grams, text, low, high in _features(batch.column("text")):
            weights[low:high] = np.bincount(text, weights=ratio[grams], minlength=high - low)
            sizes[low:high] = np.bincount(text, minlength=high - low)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(weights), pa.array(sizes)], ["id", "log_weight", "n_grams"])


def importance_weights(documents: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, log_weight, n_grams) of every document; ``good`` is a bounded table of target texts (column text)."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ratio = log_ratio(_counts(good.select("text")), _counts(texts.select("text")))
    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, partial(_weigh, ratio=ratio), f"id {kind}, log_weight double, n_grams long")


def gumbel_key(log_weight: Column, id_col: str, seed: int = 1):
    """Log weight plus Gumbel noise drawn from the id, so that a repeated task draws the same."""
    uniform = (F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(0.5)) / F.lit(float(1 << 53))
    return log_weight - F.log(-F.log(uniform))


def select_good(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", recall: float = RECALL
) -> DataFrame:
    """Draw the documents that resemble the labelled good ones.

    ``labels`` has the id column and ``quality`` (1: good). Half of the labelled rows
    used fit the target model; k is the number of documents whose key is no smaller
    than the keys of a share ``recall`` of the good rows in the other half. If these are
    too few to show that share, a single odd one would set the bar, so it is carried on
    from their median and ``TAIL`` quantile as in a normal distribution. Keys hold the
    log weight at the median length of these rows. Returns (id, log_weight, key) of the
    k documents.

    A null or empty text weighs 1 (log weight 0), like a text that both models find
    equally likely. Rows with a null id share one noise value. Copies of a text differ
    only in their noise. Without any good label there is no target, and every
    document is kept.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(2))
    rows = labels.select(F.col(id_col).alias("id"), "quality").where("id is not null").distinct()
    used = rows.orderBy(F.xxhash64("id"), "quality").limit(LABELLED_ROWS)
    known = used.where("quality = 1").select("id", part.alias("held_out"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    good = staged(texts.join(F.broadcast(known), "id"), "good")  # LABELLED_ROWS at most
    weights = staged(importance_weights(texts, good.where("held_out = 0"), "id"), "weights")
    reached = staged(weights.join(F.broadcast(good.where("held_out = 1").select("id").distinct()), "id", "left_semi"), "held_out")
    n, length = reached.agg(F.count("*"), F.expr("percentile(n_grams, 0.5)")).first()
    at_length = F.col("log_weight") * F.lit(float(length or 1)) / F.greatest("n_grams", F.lit(1))
    key = gumbel_key(at_length, "id").alias("key")
    drawn = weights.select(F.col("id").alias(id_col), "log_weight", key)
    if not n or good.where("held_out = 0").isEmpty():
        return drawn
    least, tail, middle = reached.select(key).agg(F.expr(f"percentile(key, array({1 - recall}, {TAIL}, 0.5))")).first()[0]
    if 0 < n * (1 - recall) < 1:
        normal = NormalDist()
        least = max(least, middle - (middle - tail) * normal.inv_cdf(1 - recall) / normal.inv_cdf(TAIL))
    return drawn.where(F.col("key") >= F.lit(least))
