"""MinHash fingerprints of documents, and near copies found through their bands.

A fingerprint holds, for each of ``PERMUTATIONS`` universal hash functions, the low 16
bits of the smallest hash over the text's five-word shingles. Two fingerprints agree in
a share of places that estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.jaccard_join import meeting_components, shingle_arrays
from ratewise.llm.splitters import draw_splitters, range_of
from ratewise.llm.tables import discard, join_narrow, map_batches, staged
from ratewise.llm.words import blocks, random_words, shingle_hashes, text_buffers, word_hashes
from ratewise.session import free_shuffles

PERMUTATIONS = 128
SHINGLE_WORDS = 5
#: Bands of a fingerprint that are joined, and places in each: texts alike by 0.8 share one with a chance of 0.9999.
BANDS, BAND_PLACES = 25, 5
#: Bytes of text in a range of neighbouring documents.
RANGE_BYTES = 16 << 20

_FACTORS, _SHIFTS = random_words(PERMUTATIONS, 11), random_words(PERMUTATIONS, 12)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit numbers a text; a text without words has the largest numbers."""
    data, ends = text_buffers(texts)
    prints = np.full((len(ends) - 1, PERMUTATIONS), 0xFFFF, np.uint16)
    for low, high in blocks(ends):
        grams, bounds = shingle_hashes(*word_hashes(data, ends, low, high), SHINGLE_WORDS)
        filled = np.flatnonzero(bounds[:-1] < bounds[1:])
        if len(filled):
            starts = bounds[filled]
            for i in range(PERMUTATIONS):
                hashes = ((grams * _FACTORS[i] + _SHIFTS[i]) >> np.uint64(32)).astype(np.uint32)
                prints[low + filled, i] = np.minimum.reduceat(hashes, starts).astype(np.uint16)
    return prints


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints.astype(">u2")], pa.string())


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of places in which fingerprints agree: an estimate of their texts' Jaccard similarity."""
    return (a == b).mean(axis=1)


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("id"), _hex(fingerprints(batch.column("text")))], ["id", "fingerprint"])


def fingerprint_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; a null text counts as empty."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, _fingerprint, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)


def near_duplicates(documents: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, component_id) of every document that has a near copy, by whole-number id.

    Of equal texts only the first is compared. Documents that share a band of their
    fingerprints are tried against the first document of most of their bands, and then
    against all others that aren't connected to them yet; pairs with a Jaccard similarity of
    at least ``percent`` / 100 over all shingles link. Texts without words have no copies.
    The tables of bands and shingles are deleted once read, as they may be as large as the texts.
    """
    free_shuffles(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    texts = texts.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    digests = staged(texts.select("id", F.md5(F.col("text").cast("binary")).alias("digest")), "digests")
    classes = staged(digests.groupBy("digest").agg(F.min("id").alias("class_id"), F.count("*").alias("copies")), "first_of_class")
    members = staged(digests.join(classes, "digest").select("id", "class_id", "copies"), "classes")
    discard(digests, classes)
    unique = join_narrow(texts, members.where("id != class_id").select("id").distinct(), "id", "left_anti")
    width = 4 * BAND_PLACES
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("fingerprint", i * width + 1, F.lit(width))))
    keys = staged(fingerprint_documents(unique, "id").select("id", F.explode(bands).alias("key")).distinct(), "bands")
    shared = keys.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    meetings = staged(keys.join(shared.select("key", "leader"), "key"), "meetings")
    discard(keys)
    arrays = staged(shingle_arrays(join_narrow(unique, meetings.select("id").distinct(), "id", "left_semi"), SHINGLE_WORDS), "arrays")
    sizes = arrays.select("id", (F.octet_length("hashes") / 8).cast("long").alias("n")).distinct()
    components = meeting_components(meetings, arrays, sizes, percent).withColumnRenamed("id", "class_id")
    discard(meetings, arrays)
    placed = members.join(components, "class_id", "left").where("copies > 1 or component is not null")
    return placed.select(F.col("id").alias(id_col), F.coalesce("component", "class_id").alias("component_id")).distinct()


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order, each range closed by a copy of the document that follows it."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch])
        table = table.combine_chunks()
        waiting = table.slice(table.num_rows - 1).to_batches()[0] if table.num_rows else None
        if table.num_rows < 2:
            continue
        texts = [t or "" for t in table.column("text").to_pylist()]
        edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for text, after in zip(texts, texts[1:])]
        own, changed = fingerprints(table.column("text")), fingerprints(pa.array(edited, pa.string()))
        result = pa.table(
            {
                "id": table.column("id").slice(0, len(edited)),
                "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                "edited": pa.array(edited, pa.string()),
                "fingerprint": _hex(own[:-1]),
                "edited_fingerprint": _hex(changed),
                "near_edited": likeness(own[:-1], changed),
                "near_next": likeness(own[:-1], own[1:]),
            }
        )
        yield from result.filter(pc.equal(table.column("closing").slice(0, len(edited)), 0)).combine_chunks().to_batches()


def edited_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited versions, to see how an edit shows.

    The last third of a text is replaced by as many code points from the start of the next
    document's text (or all of it, if shorter). Documents follow one another by falling
    whole-number id, and the first follows the last. Returns id, n_chars, edited,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edited text
    and to the next document). Null texts count as empty. Rows with equal ids follow one
    another by text; rows with a null id have no place in the order and are left out.

    Documents are dealt into ranges of ids; the one document that a range needs from the
    next range is copied into it, so no order over all documents is gathered anywhere.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = staged(texts.select(F.col("id").alias("key"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")), "sizes")
    splitters = draw_splitters(rows, max(16, (rows.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES))
    heads = rows.groupBy(range_of(F.col("key"), splitters).alias("range")).agg(F.max("key").alias("head")).orderBy("range").collect()  # one row a range
    closes = [(r.range, r.head, heads[(i + 1) % len(heads)].range) for i, r in enumerate(heads)]
    closing = documents.sparkSession.createDataFrame(closes, "range int, head long, closes int")
    placed = texts.withColumn("range", range_of(F.col("id"), splitters)).join(F.broadcast(closing), "range")
    copies = F.array(
        F.struct("range", F.lit(0).alias("closing")), F.when(F.col("id") == F.col("head"), F.struct(F.col("closes").alias("range"), F.lit(1).alias("closing")))
    )
    dealt = placed.select("id", "text", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("to")).select("to.range", "to.closing", "id", "text")
    in_order = dealt.repartition("range").sortWithinPartitions("range", "closing", F.desc("id"), "text")
    columns = "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_batches(in_order, _edit, columns).withColumnRenamed("id", id_col)
