"""Exact byte-level BPE encoding in linear time, and decoding through an offset table.

A text is split into pieces as the tokenizer's pattern prescribes. For each piece an
Aho-Corasick automaton over the vocabulary gives the longest token at each position.
A token sequence is what the merge rules produce exactly if every two neighbours are
compatible: no merge across their border would have come before the merges that built
them. So the encoder takes the longest token that is compatible with its predecessor,
goes to shorter ones where none is, and steps back where no token is left. It never
visits a position twice from the same side, and no merge loop runs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from ratewise.llm.tables import map_batches

#: The split pattern of byte-level BPE: contractions, words, numbers, signs, blanks.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Scripts to which Unicode still adds letters. ``regex`` may know other ones than the tokenizers library.
GROWING = regex.compile(r"[\u0530-\U0010FFFF]")
#: Encoded pieces that a task remembers, and the longest piece it does so for.
KNOWN_PIECES, KNOWN_LENGTH = 400_000, 24
NEVER = 1 << 62


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes in the tokenizer file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_alphabet()
        self.ids = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text in self.special:
            self.ids.pop(text.encode(), None)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = [tuple(self.ids[bytes(map(letters.__getitem__, part))] for part in pair) for pair in pairs]
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}


class Encoder(dict):
    """Maps a piece to its token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(vocabulary.merges):
            whole = vocabulary.ids[vocabulary.tokens[a] + vocabulary.tokens[b]]
            self.rank[a, b] = rank
            parts.setdefault(whole, (a, b, rank))
        self.parts = parts
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = {i: self._longest_prefix(t[:-1]) for t, i in vocabulary.ids.items()}
        self.cut = regex.compile(PATTERN)
        self.library = ByteLevel(add_prefix_space=False)
        self.split = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def pieces(self, text: str) -> list[str]:
        """Cut a text as the pattern prescribes, with the letters that the tokenizers library knows."""
        if not GROWING.search(text):
            return self.cut.findall(text)
        return [text[start:stop] for _, (start, stop) in self.library.pre_tokenize_str(text)]

    def _longest_prefix(self, token: bytes) -> int | None:
        while token and token not in self.vocabulary.ids:
            token = token[:-1]
        return self.vocabulary.ids[token] if token else None

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """Parts of a token at one of its ends, smallest first, each with the rank of the merge that ends it."""
        spine, until = [], NEVER
        while True:
            spine.append((token, until))
            if token not in self.parts:
                return spine[::-1]
            token, until = self.parts[token][side], self.parts[token][2]

    def fit(self, a: int, b: int) -> bool:
        """Whether the merge rules leave token ``a`` followed by ``b`` as they are."""
        known = self.compatible.get((a, b))
        if known is None:
            left, right, i, j = self._spine(a, 1), self._spine(b, 0), 0, 0
            known = True
            while True:
                (x, x_ends), (y, y_ends) = left[i], right[j]
                across = self.rank.get((x, y), NEVER)
                # Of equal merges the leftmost comes first.
                if across < x_ends and across <= y_ends:
                    known = False
                    break
                if x_ends == y_ends == NEVER:
                    break
                if x_ends <= y_ends:
                    i += 1
                else:
                    j += 1
            if len(self.compatible) >= KNOWN_PIECES:
                self.compatible.clear()
            self.compatible[a, b] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        text, tokens = piece.decode("latin-1"), self.vocabulary.tokens
        greedy = [i for _, i in self.automaton.iter_long(text)]
        if all(map(self.fit, greedy, greedy[1:])):
            return greedy
        found: list[int] = []
        at, dead, token = 0, set(), greedy[0]
        while at < len(piece):
            previous = found[-1] if found else None
            while token is not None:
                end = at + len(tokens[token])
                if end not in dead and (previous is None or self.fit(previous, token)):
                    break
                token = self.shorter[token]
            if token is None:  # no token leads on from here with this predecessor
                dead.add(at)
                token = found.pop()
                at -= len(tokens[token])
            else:
                found.append(token)
                at = end
                if at < len(piece):
                    token = next(self.automaton.iter_long(text, at))[1]
        return found

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; the strings of special tokens in it give those tokens."""
        parts = self.split.split(text) if self.split else [text]
        packed = []
        for i, part in enumerate(parts):
            if i % 2:
                packed.append(self.vocabulary.special[part].to_bytes(4, "little"))
            else:
                packed.extend(map(self.__getitem__, self.pieces(part)))
        return b"".join(packed)


class Decoder:
    """All tokens' bytes in one array, with the offset at which each token starts."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        if not len(ids):
            return b""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        placed = np.cumsum(sizes)
        return self.data[np.arange(placed[-1]) + np.repeat(starts - placed + sizes, sizes)].tobytes()


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """A tokenizer file, read once in each Python worker."""
    return Vocabulary(path)


@cache
def load(path: str) -> tuple[Encoder, Decoder]:
    """Encoder and decoder of a tokenizer file, built once in each Python worker."""
    return Encoder(load_vocabulary(path)), Decoder(load_vocabulary(path))


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder, _ = load(path)
    for batch in batches:
        ids = pa.array([encoder.encode(text.as_py() or "") for text in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])


def encode_texts(documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every row: the token ids of its whole text as packed unsigned 32-bit integers.

    A null text counts as empty and has no ids. Repeated rows and null ids are kept.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, partial(_encode, path=path), f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    _, decoder = load(path)
    for batch in batches:
        texts = [decoder.decode(ids.as_py() or b"").decode("utf-8", "replace") for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])


def decode_ids(encoded: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, text) of every row of packed token ids; null ids give an empty text."""
    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, partial(_decode, path=path), f"id {kind}, text string").withColumnRenamed("id", id_col)


def _digest(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder, decoder = load(path)
    for batch in batches:
        counts, ids, texts = [], [], []
        for text in batch.column("text"):
            packed = encoder.encode(text.as_py() or "")
            counts.append(len(packed) // 4)
            ids.append(hashlib.sha256(packed).hexdigest())
            texts.append(hashlib.sha256(decoder.decode(packed)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
            ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def round_trip_digests(documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text, and return the number of ids and SHA-256 digests of both results.

    Does the work of ``encode_texts`` and ``decode_ids`` in one pass, so no ids or
    texts leave the task that made them.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(texts, partial(_digest, path=path), columns).withColumnRenamed("id", id_col)
