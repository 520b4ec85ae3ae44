"""Word and shingle hashes of whole Arrow text columns, computed in numpy.

Unless another alphabet is given, a word is a maximal run of bytes other than blank,
tab, line feed, vertical tab, form feed and carriage return, with A-Z lower-cased; in
UTF-8 these bytes occur in no longer character, so byte work is exact. Null texts count
as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a single longer text is still taken whole.
BLOCK_BYTES = 1 << 17


class Alphabet(NamedTuple):
    """The bytes that end a word, and a random number for every byte; bytes with equal numbers count as equal."""

    ends_word: np.ndarray
    values: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Finaliser of splitmix64: spreads every input bit over the 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` reproducible odd 64-bit numbers; a longer call starts with the same ones."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed * 0x632BE59BD9B4E019 % 2**64)) | np.uint64(1)


def _alphabet(ends_word: list[int], ignore_case: bool) -> Alphabet:
    ends, values = np.zeros(256, dtype=bool), random_words(256, 1)
    ends[ends_word] = True
    if ignore_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return Alphabet(ends, values)


_BLANKS = [0x20, *range(0x09, 0x0E)]
#: Words between white space, A-Z lower-cased.
PLAIN = _alphabet(_BLANKS, ignore_case=True)
#: Words between white space as they are.
EXACT = _alphabet(_BLANKS, ignore_case=False)
#: Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased.
ALPHANUMERIC = _alphabet([i for i in range(128) if not chr(i).isalnum()], ignore_case=True)
_PLACE = random_words(4096, 2)
_STEP = random_words(64, 3)


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset at which each text starts and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), ends


def blocks(ends: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``block_bytes`` each, so that work arrays stay small."""
    low, n = 0, len(ends) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + block_bytes, side="right")) - 1)
        yield low, high
        low = high


def word_hashes(data: np.ndarray, ends: np.ndarray, low: int, high: int, alphabet: Alphabet = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts ``low`` to ``high``, and where each text's words start and end."""
    part = data[ends[low] : ends[high]]
    in_word = ~alphabet.ends_word[part]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    firsts = ends[low:high] - ends[low]
    firsts = firsts[firsts < len(part)]
    begins[firsts] = in_word[firsts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, ends[low : high + 1] - ends[low])
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    letters = part[in_word]
    packed = np.flatnonzero(begins[in_word])
    sizes = np.diff(packed, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(packed, sizes)
    longest = int(sizes.max())
    factors = _PLACE if longest <= len(_PLACE) else random_words(longest, 2)
    return mix(np.add.reduceat(alphabet.values[letters] * factors[place], packed)), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within each text, repeats included.

    A text with fewer than ``k`` words has one shingle, its whole word sequence;
    a text without words has none.
    """
    starts, stops = bounds[:-1], bounds[1:]
    sizes = stops - starts
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for j in range(k):
        runs += padded[j : j + len(words)] * _STEP[j]
    keep = np.ones(len(words), dtype=bool)
    for j in range(1, k):
        tails = stops - j
        keep[tails[tails >= starts]] = False
    short = np.flatnonzero((sizes > 0) & (sizes < k))
    if len(short):
        first = starts[short]
        whole = sizes[short].astype(np.uint64)
        for j in range(k - 1):
            whole += np.where(sizes[short] > j, padded[first + j], np.uint64(0)) * _STEP[j]
        runs[first] = whole
        keep[first] = True
    counts = np.where(sizes >= k, sizes - k + 1, (sizes > 0).astype(sizes.dtype))
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(counts)])
