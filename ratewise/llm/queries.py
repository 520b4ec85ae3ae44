"""The operators applied to the tables of a data folder: (spark, data_dir) -> DataFrame.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label). The
tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import bpe, contamination, divergence, jaccard_join, licences, main_text, minhash, packing, quality, sharding, substrings, vector_search
from ratewise.llm.tables import join_narrow, staged

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    sharded = sharding.shard_records(_table(spark, data_dir, "documents").select("doc_id", "text"), shards=8)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return sharded.select("doc_id", "size", crc, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), _tokenizer())


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that importance resampling draws as resembling the labelled good ones."""
    return quality.select_good(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of 0.9 of their three-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, data_dir, "documents"), n_words=3, percent=90)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions of them, and the group of near copies each is in.

    ``component_id`` is the smallest doc_id among a document's near copies, itself included.
    """
    documents = _table(spark, data_dir, "documents")
    near = staged(minhash.near_duplicates(documents), "near_copies")
    digest = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    found = minhash.edited_fingerprints(documents).select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    return join_narrow(found, near, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return substrings.remove_repeats(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.train_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer(), capacity=2048)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return licences.find_licences(_table(spark, data_dir, "documents"), licences.known_licences(spark))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark item, by windows of ten words."""
    found = contamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256")
    n_items = F.size("items").cast("long").alias("n_items")
    return found.select("doc_id", "n_words", "n_hit", n_items, digest, (F.col("n_hit") > 0).alias("contaminated"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, pair by pair, and by which terms."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"), least_documents=3, top=200)
