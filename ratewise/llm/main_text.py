"""Main text of web pages, found by a recurrent labeller of their blocks.

A bidirectional LSTM in numpy reads a page's blocks in order. Each block is a vector of
its path of elements (tags and class, id and role words, hashed), its hashed words and
some measures of its text. As the network reads the whole page both ways, a block's label
depends on everything around it. It is trained on a bounded sample of the pages.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import map_batches

from ratewise.llm.layouts import training_pages
from ratewise.llm.page_blocks import Block, split_blocks
from ratewise.llm.words import text_buffers, word_hashes

#: Pages (those with the smallest hash of their id) that training starts from, and layouts made of their texts.
SAMPLED_PAGES, LAYOUTS = 300, 3000
PATH_SIZE, WORD_SIZE, MEASURES, HIDDEN = 2048, 32, 6, 16
EPOCHS, BATCH, RATE = 6, 32, 0.01

_PART = re.compile(r"[a-z]+")


@lru_cache(maxsize=1_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE)
    for depth, element in enumerate(reversed(path)):
        tag, *names = element.split()
        marks = [f"<{tag}>", f"{min(depth, 2)}<{tag}>", *names, *(part for name in names for part in _PART.findall(name))]
        for mark in marks:
            vector[zlib.crc32(mark.encode()) % PATH_SIZE] = 1.0
    return vector


def _distinct_paths(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the blocks' distinct paths, and each block's row in them."""
    rows: dict[tuple[str, ...], int] = {}
    at = np.array([rows.setdefault(b.path, len(rows)) for b in blocks])
    return np.array([_path_vector(p) for p in rows]), at


def _text_vectors(blocks: list[Block]) -> np.ndarray:
    data, ends = text_buffers(pa.array([b.text for b in blocks], pa.string()))
    words, bounds = word_hashes(data, ends, 0, len(blocks))
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(blocks)), counts)
    hashed = np.bincount(owner * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64), minlength=len(blocks) * WORD_SIZE)
    hashed = hashed.reshape(-1, WORD_SIZE) / np.maximum(counts, 1)[:, None]
    last = data[ends[1:] - 1]
    measures = [
        np.log1p(counts) / 3, np.log1p(np.diff(ends)) / 5, [b.link_share for b in blocks], np.isin(last, np.frombuffer(b".!?", np.uint8)),
        counts < 4, np.array([len(b.path) for b in blocks]) / 8,
    ]
    return np.column_stack([hashed, *measures]).astype(float)


class Labeller:
    """Bidirectional LSTM with one logistic output a block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for way in "fb":
            self.weights |= {
                f"p{way}": rng.normal(0, 0.1, (PATH_SIZE, 4 * HIDDEN)),
                f"x{way}": rng.normal(0, 0.1, (WORD_SIZE + MEASURES, 4 * HIDDEN)),
                f"h{way}": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)),
                f"b{way}": np.zeros(4 * HIDDEN),
            }
            self.weights[f"b{way}"][HIDDEN : 2 * HIDDEN] = 1.0  # remember at first
        self.weights |= {"out": rng.normal(0, 0.2, 2 * HIDDEN), "bias": np.zeros(1)}

    @staticmethod
    def _turned(steps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each sequence back to front, with its padding left at the end."""
        at = np.arange(steps.shape[1])
        order = np.where(at < sizes[:, None], sizes[:, None] - 1 - at, at)
        return np.take_along_axis(steps, order[:, :, None], 1)

    def _run(self, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
        h = c = np.zeros((len(inputs), HIDDEN))
        hidden, kept = np.zeros((*inputs.shape[:2], HIDDEN)), []
        for t in range(inputs.shape[1]):
            z = inputs[:, t] + h @ recurrent
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            before, c = c, f * c + i * g
            kept.append((h, before, c, i, f, o, g))
            h = o * np.tanh(c)
            hidden[:, t] = h
        return hidden, kept

    def logits(self, projected: dict[str, np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, dict]:
        """Scores of padded sequences whose inputs are already multiplied by the input weights."""
        ahead, kept_f = self._run(projected["f"], self.weights["hf"])
        back, kept_b = self._run(self._turned(projected["b"], sizes), self.weights["hb"])
        both = np.concatenate([ahead, self._turned(back, sizes)], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], {"both": both, "f": kept_f, "b": kept_b}

    def _projected(self, paths: np.ndarray, at: np.ndarray, texts: np.ndarray) -> dict[str, np.ndarray]:
        """Inputs times the input weights; those of a path are worked out once for all its blocks."""
        w = self.weights
        return {way: (paths @ w[f"p{way}"])[at] + texts @ w[f"x{way}"] + w[f"b{way}"] for way in "fb"}

    def _gradients(self, paths: np.ndarray, at: np.ndarray, x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        logits, kept = self.logits(self._projected(paths, at, x), sizes)
        real = np.arange(x.shape[1]) < sizes[:, None]
        error = np.where(real, 1 / (1 + np.exp(-logits)) - y, 0) / real.sum()
        slopes = {"out": np.einsum("nt,nth->h", error, kept["both"]), "bias": np.array([error.sum()])}
        spread = error[:, :, None] * w["out"]
        for way, part in (("f", spread[:, :, :HIDDEN]), ("b", self._turned(spread[:, :, HIDDEN:], sizes))):
            dz = np.zeros((*x.shape[:2], 4 * HIDDEN))
            dh = dc = np.zeros((len(x), HIDDEN))
            slopes[f"h{way}"] = np.zeros_like(w[f"h{way}"])
            for t in reversed(range(x.shape[1])):
                h, before, c, i, f, o, g = kept[way][t]
                dh, squashed = dh + part[:, t], np.tanh(c)
                dc = dc + dh * o * (1 - squashed**2)
                dz[:, t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
                slopes[f"h{way}"] += h.T @ dz[:, t]
                dh, dc = dz[:, t] @ w[f"h{way}"].T, dc * f
            dz = dz if way == "f" else self._turned(dz, sizes)
            slopes[f"x{way}"] = np.einsum("ntd,ntk->dk", x, dz, optimize=True)
            slopes[f"b{way}"] = dz.sum((0, 1))
            by_path = np.zeros((len(paths), 4 * HIDDEN))
            np.add.at(by_path, at.ravel(), dz.reshape(-1, 4 * HIDDEN))
            slopes[f"p{way}"] = paths.T @ by_path
        return slopes

    def fit(self, pages: list[list[tuple[Block, bool]]], seed: int = 1) -> Labeller:
        """Adam on mini-batches of pages of like length."""
        rng = np.random.default_rng(seed)
        pages = sorted(pages, key=len)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        batches = []
        for low in range(0, len(pages), BATCH):
            group = pages[low : low + BATCH]
            sizes = np.array([len(p) for p in group])
            real = np.arange(sizes.max()) < sizes[:, None]
            at, x, y = np.zeros(real.shape, np.int64), np.zeros((*real.shape, WORD_SIZE + MEASURES)), np.zeros(real.shape)
            found = [block for page in group for block, _ in page]
            paths, at[real] = _distinct_paths(found)
            x[real], y[real] = _text_vectors(found), [label for page in group for _, label in page]
            batches.append((paths.astype(bool), at, x, y, sizes))
        step = 0
        for epoch in range(EPOCHS):
            for i in rng.permutation(len(batches)):
                step += 1
                for k, slope in self._gradients(batches[i][0].astype(float), *batches[i][1:]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    spread[k] = 0.99 * spread[k] + 0.01 * slope**2
                    rate = RATE * 0.6**epoch
                    self.weights[k] = self.weights[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        labels = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        for low in range(0, len(order), 256):
            group = order[low : low + 256]
            blocks = [b for i in group for b in pages[i]]
            sizes = np.array([len(pages[i]) for i in group])
            real, padded = np.arange(sizes.max()) < sizes[:, None], {}
            for way, inputs in self._projected(*_distinct_paths(blocks), _text_vectors(blocks)).items():
                padded[way] = np.zeros((*real.shape, 4 * HIDDEN))
                padded[way][real] = inputs
            logits, _ = self.logits(padded, sizes)
            for i, size, row in zip(group, sizes, logits):
                labels[i] = row[:size] > 0
        return labels


def train_labeller(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> Labeller:
    """Fit a labeller on ``SAMPLED_PAGES`` of the pages; equal rows count as one.

    The pages are chosen by hashes, so that tasks send the driver no page but the chosen ones.
    """
    filled = pages.where(F.length(html_col) > 0).select(
        F.xxhash64(F.col(id_col)).alias("draw"), F.xxhash64(F.col(id_col), F.col(html_col)).alias("key"), F.col(html_col).alias("html")
    )
    chosen = [r.key for r in filled.select("draw", "key").orderBy("draw", "key").limit(SAMPLED_PAGES).collect()]
    sample = filled.where(F.col("key").isin(chosen)).groupBy("draw", "key").agg(F.min("html").alias("html")).orderBy("draw", "key")
    return Labeller().fit(training_pages([r.html for r in sample.collect()], LAYOUTS))


def _extract(batches: Iterator[pa.RecordBatch], labeller: Labeller) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [split_blocks(page.as_py() or "") for page in batch.column("html")]
        texts = [" ".join(b.text for b, keep in zip(page, labels) if keep) for page, labels in zip(pages, labeller.label(pages))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, labeller: Labeller, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every page: its main text, blocks joined by blanks in page order.

    A null, empty or text-free page gives an empty text. Repeated rows and null ids are kept.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    found = map_batches(rows, partial(_extract, labeller=labeller), f"id {kind}, url string, text string")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
