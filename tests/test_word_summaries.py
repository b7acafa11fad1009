"""Answers from stored word summaries against exact counts."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from coldbrew.operators.word_summaries import minutes_and_hours, summarize_seconds, words_between
from coldbrew.operators.words import batch_word_counts
from coldbrew.plans.words import word_range_summaries
from coldbrew.sources import read_text_lines
from tests.helpers import data_dir


def _exact(counts, start, end):
    found = Counter()
    for row in counts:
        if start <= row.batch_start < end:
            found[row.word] += row["count"]
    return found


def _check(answer, exact):
    n, frequent = exact.total(), {row.word: row.est_count for row in answer.frequent_words}
    assert answer.tokens == n and abs(answer.approx_distinct_words - len(exact)) <= 0.1 * len(exact)
    assert {word for word, count in exact.items() if count >= 0.01 * n} <= set(frequent) and len(frequent) == len(answer.frequent_words)
    assert all(exact[word] >= 0.005 * n and abs(exact[word] - count) <= 0.005 * n for word, count in frequent.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_minutes_and_hours_stay_within_their_bounds(spark, scale):
    counts = batch_word_counts(read_text_lines(spark, data_dir(scale))).collect()
    answers = word_range_summaries(spark, data_dir(scale)).collect()
    expected = {(start := row.batch_start.replace(second=0), start + timedelta(minutes=1)) for row in counts}
    expected |= {(start := row.batch_start.replace(second=0, minute=0), start + timedelta(hours=1)) for row in counts}
    assert sorted((row.range_start, row.range_end) for row in answers) == sorted(expected)
    for answer in answers:
        _check(answer, _exact(counts, answer.range_start, answer.range_end))


def test_any_range_is_answered(spark, tmp_path):
    lines = read_text_lines(spark, data_dir("sf0.01"))
    summarize_seconds(lines).write.parquet(f"{tmp_path}/seconds")
    summaries, counts = spark.read.parquet(f"{tmp_path}/seconds"), batch_word_counts(lines).collect()
    pick, first = random.Random(3), min(row.batch_start for row in counts)
    for _ in range(8):
        start = first + timedelta(seconds=pick.randrange(3000))
        end = start + timedelta(seconds=pick.randrange(1, 2000))
        _check(words_between(summaries, start, end).first(), _exact(counts, start, end))
    assert words_between(summaries, first - timedelta(days=2), first - timedelta(days=1)).count() == 0


def test_no_frequent_word_gives_an_empty_list(spark):
    line = " ".join(f"w{n}" for n in range(300))  # made up: every word once
    lines = spark.createDataFrame([(1, None, line)], "line_id long, received_at timestamp_ntz, value string").selectExpr(
        "line_id", "timestamp_ntz'2022-06-15 10:00:00.5' as received_at", "value"
    )
    assert [row.frequent_words for row in minutes_and_hours(summarize_seconds(lines)).collect()] == [[], []]
