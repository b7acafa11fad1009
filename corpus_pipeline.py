"""A corpus of documents made ready for training, in stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables.  All but the last return the columns they were given, so
stages can be left out or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldbrew.llm.bpe import encode_documents
from coldbrew.llm.common import stage
from coldbrew.llm.decontamination import benchmark_leaks
from coldbrew.llm.lines import repeated_lines, without_lines
from coldbrew.llm.near_copies import near_copies
from coldbrew.llm.quality import passes, quality_ledger


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the given ids; rows that have no id stay."""
    ids = ids.select(F.struct("doc_id").alias("_removed"))
    return docs.join(ids, docs["doc_id"] == F.col("_removed.doc_id"), "left_anti")


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return _without(docs, quality_ledger(docs).where(~passes("v1")))


def lines_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts lines out that an earlier document or line has, exactly or nearly."""
    changed = without_lines(docs, repeated_lines(docs))
    length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return changed if length is None else changed.withColumn("n_chars", length)


def near_copies_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies.  Documents that
    the cut of lines left without words are one such group."""
    return _without(docs, near_copies(docs, shingle_words=3, max_bits=2).where("doc_id <> component_id"))


def benchmark_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, benchmark_leaks(docs, benchmark).select("doc_id").distinct())


def encode_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the remaining documents."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", lines_stage),
    ("near-copy dedup", near_copies_stage),
    ("benchmark decontamination", benchmark_stage),
    ("encoding", encode_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
