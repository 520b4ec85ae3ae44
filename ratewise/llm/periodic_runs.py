"""Finds every stretch of a text that repeats with a period, and writes each period once.

A run is a stretch of words as long as two of its smallest periods or more that can't be
extended with that period. Trying every period on every text takes time with the square of
its length, so periods are proposed by few positions:

* Periods below ``3 * FIRST_SCALE`` are found by comparing the text with itself shifted.
* Longer ones are found in scales, each of twice the last one's periods. At a scale ``t``,
  positions are selected whose next ``t`` words hash lower than those of the places around
  them. As ``2 * t`` words decide about a position, a repeated stretch is selected alike each
  time (a string synchronising set), and two selected positions with equal words ahead
  propose their distance.
* Where words repeat at a much smaller period no position is selected. Those regions are
  known from the scales before. A run can lie across two of them that touch; how their
  repeated words are shifted against each other gives its possible periods.

Each proposal is then extended both ways as far as the words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import map_batches
from ratewise.llm.words import EXACT, blocks, mix, random_words, text_buffers, word_hashes

#: Words that are hashed together at the first scale.
FIRST_SCALE = 4

_NEVER = np.uint64(2**64 - 1)
_FIELDS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Comparer:
    """Tells for many pairs of positions at once how far the words there are equal.

    Sums of words times powers of a base, modulo two primes, stand for stretches of words.
    """

    PRIMES = (2**31 - 1, 2**31 - 19)

    def __init__(self, words: np.ndarray):
        self.size, self.tables = len(words), []
        for prime, base in zip(self.PRIMES, random_words(2, 21)):
            p = np.uint64(prime)
            powers = np.ones(1, np.uint64)
            step = base % p
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * step % p])
                step = step * step % p
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words % p * powers[: len(words)] % p, dtype=np.uint64) % p])
            self.tables.append((p, powers, sums))

    def equal(self, i: np.ndarray, j: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` words from ``i`` equal those from ``j``, which is after ``i``."""
        same = np.ones(len(i), dtype=bool)
        for p, powers, sums in self.tables:
            left, right = sums[i + length] + p - sums[i], sums[j + length] + p - sums[j]
            same &= left % p * powers[j - i] % p == right % p
        return same

    def extend(self, i: np.ndarray, j: np.ndarray, direction: int) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, or before them if ``direction`` is -1."""
        length = np.zeros(len(i), np.int64)
        for bit in reversed(range(self.size.bit_length())):
            step = 1 << bit
            first = length if direction > 0 else -length - step
            inside = np.flatnonzero((i + first >= 0) & (j + first + step <= self.size))
            a, b = (x[inside] + first[inside] for x in (i, j))
            length[inside[self.equal(a, b, step)]] += step
        return length


def _shifted(words: np.ndarray, period: int) -> np.ndarray:
    """(start, stop, period) of all stretches that equal themselves ``period`` words later."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, stop = edges[::2], edges[1::2]
    long = stop - start >= period
    return np.stack([start[long], stop[long] + period, np.full(long.sum(), period)])


def _covered(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any range."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(stops, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0


def _synchronised(grams: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions that the ``2 * scale`` words from there select, none within regions of much smaller periods."""
    start, stop, period = runs
    dense = (3 * period <= scale) & (stop - start >= scale) & (start < len(grams))
    order = np.where(_covered(start[dense], np.minimum(stop[dense] - scale + 1, len(grams)), len(grams)), _NEVER, grams)
    least, width = order, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(order) - scale], order[scale:])
    return np.flatnonzero((least != _NEVER) & ((least == order[: len(least)]) | (least == order[scale:])))


def _equal_contexts(at: np.ndarray, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions and the distances, within the scale's periods, to later ones with equal words ahead."""
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for lag in range(1, len(at)):
        distance = at[lag:] - at[:-lag]
        near = (context[lag:] == context[:-lag]) & (distance < 6 * scale)
        if not near.any():  # equal words lie more than a third of the scale apart, so this ends soon
            break
        near &= distance >= 3 * scale
        found.append((at[:-lag][near], distance[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _across_regions(runs: np.ndarray, scale: int, compare: Comparer) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods of runs that may lie across two touching regions with one small period."""
    start, stop, period = runs[:, (3 * runs[2] <= scale) & (runs[1] - runs[0] >= 3 * scale)]
    order = np.lexsort([start, period])
    start, stop, period = start[order], stop[order], period[order]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for k in np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= stop[:-1])):
        small, end = int(period[k]), int(stop[k])
        back = np.arange(1, small)
        shift = back[compare.equal(end - small - back, np.full(len(back), end), small)]
        for first in shift.tolist():
            longest = min(6 * scale - 1, end - int(start[k]), int(stop[k + 1] - start[k + 1]))
            lengths = np.arange(first + -(-(3 * scale - first) // small) * small, longest + 1, small)
            found.append((end - lengths, lengths))
    return tuple(np.concatenate(x) for x in zip(*found))


def _distinct(runs: np.ndarray) -> np.ndarray:
    """One run for each stretch, with its smallest period."""
    start, stop, _ = runs = runs[:, np.lexsort(runs[::-1])]
    fresh = np.ones(len(start), dtype=bool)
    fresh[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return runs[:, fresh]


def find_runs(words: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """(start, stop, period) of all runs of ``words``.

    ``words`` may hold many texts, longest first, each followed by a word that occurs
    nowhere else; ``longest`` has the number of words up to the end of each text and, in
    its second row, the text's own length. Longer periods are sought in the long texts only.
    """
    runs = np.concatenate([_shifted(words, period) for period in range(1, min(3 * FIRST_SCALE, len(words)))] or [np.zeros((3, 0), np.int64)], axis=1)
    runs = _distinct(runs)
    scale, grams, compare = 1, words, None
    while True:
        enough = longest[0][longest[1] >= 6 * scale]
        if not len(enough):
            return runs
        grams = grams[: enough[-1]]
        if len(grams) <= scale:
            return runs
        doubled = mix(grams[:-scale] * np.uint64(0x9E3779B97F4A7C15) + grams[scale:])
        if scale >= FIRST_SCALE:
            at = _synchronised(grams, scale, runs)
            at = at[at < len(doubled)]
            proposed = [_equal_contexts(at, doubled[at], scale)]
            dense = (3 * runs[2] <= scale) & (runs[1] - runs[0] >= 3 * scale)
            if len(proposed[0][0]) or dense.sum() > 1:
                compare = compare or Comparer(words)
                proposed.append(_across_regions(runs, scale, compare))
                i, period = np.unique(np.concatenate(proposed, axis=1), axis=1)
                start = i - compare.extend(i, i + period, -1)
                stop = i + period + compare.extend(i, i + period, 1)
                runs = _distinct(np.concatenate([runs, np.stack([start, stop, period])[:, stop - start >= 2 * period]], axis=1))
        grams, scale = doubled, 2 * scale


def _runs_by_text(words: np.ndarray, bounds: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, start, length, period) of the runs within each text, in order, and which words repeat a period."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    begins = np.concatenate([[0], np.cumsum(sizes[order] + 1)])
    joined = np.zeros(begins[-1], np.uint64)
    joined[begins[1:] - 1] = random_words(len(sizes), 23)
    place = np.arange(len(words)) + np.repeat(begins[:-1][np.argsort(order)] - bounds[:-1], sizes)
    joined[place] = words
    start, stop, period = find_runs(joined, np.stack([begins[1:], sizes[order]]))
    long = stop - start >= least_words
    start, stop, period = start[long], stop[long], period[long]
    repeats = _covered(start + period, stop, len(joined))[place]
    text = np.searchsorted(begins, start, side="right") - 1
    found = np.stack([order[text], start - begins[text], stop - start, period])
    return found[:, np.lexsort(found[[3, 1, 0]])], repeats


def _collapse(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = text_buffers(batch.column("text"))
        for low, high in blocks(ends):
            words, bounds = word_hashes(data, ends, low, high, EXACT)
            (text, *fields), repeats = _runs_by_text(words, bounds, least_words)
            offsets = np.searchsorted(text, np.arange(high - low + 1))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in fields], fields=list(_FIELDS))
            collapsed = []
            for at in range(high - low):
                parts = data[ends[low + at] : ends[low + at + 1]].tobytes().split()
                if offsets[at] < offsets[at + 1]:
                    parts = [parts[i] for i in np.flatnonzero(~repeats[bounds[at] : bounds[at + 1]])]
                collapsed.append(b" ".join(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(low, high - low), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"],
            )


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 12) -> DataFrame:
    """All periodic runs of each document, and its text with every run's period written once.

    Words end at white space and are compared as they are. A run has at least
    ``least_words`` words and two whole periods. Returns one row per document row: the id
    column, ``n_words``, ``runs`` (start, length and period in words, ordered by start, then
    period) and ``collapsed``: the words that aren't, in any run, a repeat of the run's first
    period, joined by blanks. A null or blank text has no runs and an empty ``collapsed``.
    Null and repeated ids keep their rows; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_batches(texts, partial(_collapse, least_words=least_words), schema).withColumnRenamed("id", id_col)
