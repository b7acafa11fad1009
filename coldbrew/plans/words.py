"""Word-count queries over the received text lines, as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldbrew.operators import word_summaries, words
from coldbrew.session import fresh_dir
from coldbrew.sources import read_text_lines, write_parquet


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line cut into tokens at every space, trailing empty pieces dropped."""
    return words.tokenize(read_text_lines(spark, tables_dir))


def word_count_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each exact word occurs across all lines."""
    return words.word_counts(read_text_lines(spark, tables_dir))


def line_micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and tokens per one-second arrival batch."""
    return words.micro_batch_sizes(read_text_lines(spark, tables_dir))


def top_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent words of each one-second batch."""
    return words.top_words_per_batch(read_text_lines(spark, tables_dir), 3)


def distinct_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and distinct words of each one-second batch."""
    return words.distinct_words_per_batch(read_text_lines(spark, tables_dir))


def approx_distinct_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words of each one-second batch."""
    return words.approx_distinct_words_per_batch(read_text_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words (at least 0.1% of tokens) with approximate counts."""
    return words.approx_top_words(read_text_lines(spark, tables_dir))


def batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per one-second batch, computed in one batch job."""
    return words.batch_word_counts(read_text_lines(spark, tables_dir))


def word_range_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every minute and hour, answered from stored summaries of each second."""
    path = f"{fresh_dir(spark, 'word-summaries')}/seconds"
    write_parquet(word_summaries.summarize_seconds(read_text_lines(spark, tables_dir)), path)
    return word_summaries.minutes_and_hours(spark.read.parquet(path))
