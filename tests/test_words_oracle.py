"""The word queries agree with their expected-result SQL; sketches meet their bounds."""

from __future__ import annotations

import pytest

from coldbrew.plans import words as W
from coldbrew.plans import words_sql as S
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

CASES = [
    (W.tokenize_lines, S.TOKENIZE_LINES_SQL),
    (W.word_count_all, S.WORD_COUNT_ALL_SQL),
    (W.line_micro_batches, S.LINE_MICRO_BATCHES_SQL),
    (W.top_words_per_batch, S.TOP_WORDS_PER_BATCH_SQL),
    (W.distinct_words_per_batch, S.DISTINCT_WORDS_PER_BATCH_SQL),
    (W.batch_word_counts, S.BATCH_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert_same_rows(rows_of_spark(query(spark, tables)), rows_of_sql(duck(tables), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_ten_percent(spark, scale):
    tables = data_dir(scale)
    exact = {r[0]: r[2] for r in duck(tables).execute(S.DISTINCT_WORDS_PER_BATCH_SQL).fetchall()}
    approx = {r[0]: r[1] for r in W.approx_distinct_words_per_batch(spark, tables).collect()}
    assert set(approx) == set(exact)
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.1 * value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_words_guarantees(spark, scale):
    tables = data_dir(scale)
    con = duck(tables)
    exact = dict(con.execute(S.WORD_COUNT_ALL_SQL).fetchall())
    n = sum(exact.values())
    got = {r.word: r.est_count for r in W.approx_top_words(spark, tables).collect()}
    for word, count in exact.items():
        if count >= 0.001 * n:
            assert word in got
        if count < 0.0005 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0005 * n
