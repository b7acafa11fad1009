"""Small summaries of each second's words that answer any time range.

A second's summary has its number of tokens, a sketch of its distinct words and
one of its frequent words.  Summaries can be merged in any order, and their
errors do not grow with the number of merged ones, so a range of any length is
answered without the lines.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldbrew.functions import tokens
from coldbrew.functions.dates import local_floor
from coldbrew.operators.words import batch_start

#: Words that make up this share of a range are reported.
SUPPORT = 0.01
#: Counts may be wrong by this share of the range's tokens, and no word is
#: reported whose share is smaller than the support less this.
ERROR = 0.005
#: A summary of m words errs by at most 3.5/m of the tokens: here half the error.
TRACKED_WORDS = math.ceil(7 / ERROR)
LG_REGISTERS = 12


def summarize_seconds(lines: DataFrame) -> DataFrame:
    """``batch_start, tokens, distinct_words, frequent_words`` per second with a token.

    Words enter the sketch of distinct words by their hash, as it skips empty
    strings and the empty word counts as a word.
    """
    words = lines.select(batch_start().alias("batch_start"), F.explode(tokens("value")).alias("word"))
    return words.groupBy("batch_start").agg(
        F.count("*").alias("tokens"),
        F.hll_sketch_agg(F.xxhash64("word"), LG_REGISTERS).alias("distinct_words"),
        F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("frequent_words"),
    )


def combine(summaries: DataFrame) -> DataFrame:
    """The answer for each ``(range_start, range_end)`` of ``summaries``:
    its exact ``tokens``, ``approx_distinct_words`` and ``frequent_words``, a
    list of ``word`` and ``est_count`` that is empty if no word is frequent."""
    merged = summaries.groupBy("range_start", "range_end").agg(
        F.sum("tokens").alias("tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_words")).alias("approx_distinct_words"),
        F.expr(f"approx_top_k_combine(frequent_words, {TRACKED_WORDS})").alias("top"),
    )
    # No more words than this can have so large a share.
    most = math.ceil(1 / (SUPPORT - ERROR))
    top = F.expr(f"approx_top_k_estimate(top, {most})")
    frequent = F.filter(top, lambda word: word["count"] >= F.col("tokens") * (SUPPORT - ERROR / 2))
    listed = F.transform(frequent, lambda word: F.struct(word["item"].alias("word"), word["count"].alias("est_count")))
    return merged.select("range_start", "range_end", "tokens", "approx_distinct_words", listed.alias("frequent_words"))


def words_between(summaries: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """The answer for the seconds from ``start`` to before ``end``: one row, or
    none if there was no token."""
    bounds = [F.lit(value).cast("timestamp_ntz").alias(name) for name, value in (("range_start", start), ("range_end", end))]
    inside = (F.col("batch_start") >= bounds[0]) & (F.col("batch_start") < bounds[1])
    return combine(summaries.where(inside).select("*", *bounds))


def _calendar_ranges() -> Column:
    minute = F.col("batch_start") - F.make_dt_interval(secs=F.date_part(F.lit("SECOND"), "batch_start"))
    starts = ((minute, F.make_dt_interval(mins=F.lit(1))), (local_floor("batch_start", "hour"), F.make_dt_interval(hours=F.lit(1))))
    return F.array(*(F.struct(start.alias("range_start"), (start + length).alias("range_end")) for start, length in starts))


def minutes_and_hours(summaries: DataFrame) -> DataFrame:
    """The answers for every calendar minute and hour with a token."""
    return combine(summaries.select("*", F.inline(_calendar_ranges())))
