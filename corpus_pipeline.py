"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.jaccard_join import jaccard_components
from ratewise.llm.packing import pack_documents
from ratewise.llm.quality import select_good
from ratewise.llm.substrings import remove_repeats
from ratewise.llm.tables import join_narrow, staged


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that importance resampling rejects; those without an id are told apart by their texts."""
    rows = docs.withColumn("_row", F.coalesce("doc_id", F.xxhash64(F.lit("text"), "text")))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").withColumnRenamed("doc_id", "_row")
    kept = select_good(rows, labels, "_row").select("_row").distinct()
    return join_narrow(rows, kept, "_row", "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group linked by similar five-word shingles."""
    found = jaccard_components(docs, n_words=5, percent=80)
    dropped = staged(found.where("component_id <> doc_id").select("doc_id").distinct(), "near_copies")
    return join_narrow(docs, dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out that an earlier document holds; documents with nothing else go."""
    cut = remove_repeats(docs)
    left = cut.where((F.col("removed_words") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = F.when(F.col("removed_words") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("keep good documents", keep_good),
    ("drop near copies", drop_near_copies),
    ("cut repeated passages", cut_repeats),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
