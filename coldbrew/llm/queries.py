"""The text operators applied to the tables of a folder.

Each function takes the session and the folder, and returns one row per
document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldbrew.llm.bpe import decode_documents, encode_documents
from coldbrew.llm.common import read_documents
from coldbrew.llm.decontamination import benchmark_leaks
from coldbrew.llm.filter_audit import audit_filters
from coldbrew.llm.lines import repeated_lines
from coldbrew.llm.near_copies import near_copies
from coldbrew.llm.personal_data import KINDS, personal_data
from coldbrew.llm.quality import passes, quality_ledger
from coldbrew.llm.resampling import resample
from coldbrew.llm.substrings import without_repeated_strings
from coldbrew.llm.unigram import count_tokens, load_pieces
from coldbrew.llm.vector_search import best_matches


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured values, failed rules and the filter's verdict."""
    ledger = quality_ledger(read_documents(spark, tables_dir))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes("v1").alias("kept"),
        "failed_rules",
    )


def near_copy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of three-word shingles, and the group of near copies."""
    found = near_copies(read_documents(spark, tables_dir), shingle_words=3, max_bits=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the token ids and of the decoded text."""
    model = tokenizer_file("word_bpe_49k.json")
    decoded = decode_documents(encode_documents(read_documents(spark, tables_dir), model), model)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens."""
    return count_tokens(read_documents(spark, tables_dir), load_pieces(tokenizer_file("piece_bpe_32k.model")))


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digest of the spans that rules prove, and all spans in order
    of their start, then kind."""
    found = personal_data(read_documents(spark, tables_dir))
    kinds = F.lit(list(KINDS))
    ordered = F.transform(
        F.array_sort(
            F.transform(
                F.concat("found", "added"),
                lambda s: F.struct(
                    s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind")
                ),
            )
        ),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    found_kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size(found_kinds) - F.size(F.array_remove(found_kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_spans_text(F.col("found")), 256).alias("base_sha256"), _spans_text(ordered).alias("spans")
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item that it contains."""
    return benchmark_leaks(
        read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line that repeats an earlier one, exactly or nearly."""
    return repeated_lines(read_documents(spark, tables_dir))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that a
    document with a smaller id has."""
    return without_repeated_strings(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per source, order of the filters and step: what the filter of
    that step removes there."""
    return audit_filters(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return best_matches(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and score of every document, and the rank of the drawn ones."""
    found = resample(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
