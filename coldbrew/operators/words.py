"""Tokens and word counts of received text lines.

Every count is a ``groupBy`` with map-side partial aggregation, so a hot word
or a busy second shuffles one partial row per task rather than its tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldbrew.functions import tokens
from coldbrew.functions.dates import local_floor


def batch_start(received_at: str = "received_at"):
    """The one-second batch of a line: its arrival time truncated to the second."""
    return local_floor(received_at, "second")


def tokenize(lines: DataFrame) -> DataFrame:
    """``line_id, pos, token``: one row per token of every line (repeats included)."""
    return lines.select(
        "line_id", F.posexplode(tokens("value")).alias("pos", "token")
    ).select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def word_counts(lines: DataFrame) -> DataFrame:
    """``word, count`` over all lines: exact, case- and form-sensitive."""
    return (
        lines.select(F.explode(tokens("value")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def micro_batch_sizes(lines: DataFrame) -> DataFrame:
    """``batch_start, lines, tokens`` per second that received a line."""
    return lines.groupBy(batch_start().alias("batch_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size(tokens("value"))).cast("long").alias("tokens"),
    )


def batch_word_counts(lines: DataFrame) -> DataFrame:
    """``batch_start, word, count``: word counts that start afresh every second."""
    return (
        lines.select(batch_start().alias("batch_start"), F.explode(tokens("value")).alias("word"))
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words_per_batch(lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words of each second, ties by word (code points).

    ``row_number() <= k`` lets Spark insert a partial per-partition group
    limit before the shuffle, so only ``k`` rows per second and task move.
    """
    counts = batch_word_counts(lines)
    order = Window.partitionBy("batch_start").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "batch_start", F.col("rank").cast("int").alias("rank"), "word", "count"
    )


def distinct_words_per_batch(lines: DataFrame) -> DataFrame:
    """``batch_start, tokens, distinct_words`` from the per-second word counts."""
    return batch_word_counts(lines).groupBy("batch_start").agg(
        F.sum("count").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def approx_distinct_words_per_batch(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """``batch_start, approx_distinct_words`` from HyperLogLog sketches.

    DataSketches HLL sketches (``hll_sketch_agg``) have a fixed maximum size
    of ``2**lg_k`` registers and are merged per second, so memory stays
    bounded whatever the vocabulary.  Small batches stay in the sketch's
    list and set modes, which are practically exact; ``lg_k=14`` gives a
    relative standard error of about 0.8% for large ones.  Words enter the
    sketch as their 64-bit hash, because the sketch skips empty strings and
    the empty word counts as a word.
    """
    return (
        lines.select(batch_start().alias("batch_start"), F.explode(tokens("value")).alias("word"))
        .groupBy("batch_start")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("word"), lg_k)).alias(
                "approx_distinct_words"
            )
        )
    )


def approx_top_words(
    lines: DataFrame,
    support: float = 0.001,
    error: float = 0.0005,
) -> DataFrame:
    """Frequent words with approximate counts in bounded memory.

    Reports every word with a count of at least ``support * N`` and no word
    below ``(support - error) * N``; each ``est_count`` is within
    ``error * N`` of the exact count.  A summary that tracks ``m`` words errs
    by at most ``3.5 * N / m``, and its size here makes that half the budget.
    The cut-off lies in the middle, so at most ``1 / (support - error)`` words
    pass it.
    """
    tracked = math.ceil(7.0 / error)
    most = math.ceil(1.0 / (support - error))
    summary = (
        lines.select(F.explode(tokens("value")).alias("word"))
        .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
        .select("n", F.inline("top").alias("word", "est_count"))
    )
    return summary.where(F.col("est_count") >= F.col("n") * (support - error / 2.0)).select("word", "est_count")
