"""Streams that read the tables directly agree with the batch definitions."""

from __future__ import annotations

import pytest

from coldbrew.plans import enrichment_sql, quality_sql, streams, words_sql
from coldbrew.session import fresh_dir, work_root
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

CASES = [
    (streams.stream_word_count, words_sql.BATCH_WORD_COUNTS_SQL),
    (streams.stream_word_totals, words_sql.WORD_COUNT_ALL_SQL),
    (streams.stream_receipt_dedup, quality_sql.RECEIPTS_DEDUP_SQL),
    (streams.stream_late_receipts, quality_sql.STREAM_LATE_RECEIPTS_SQL),
    (streams.stream_receipt_quarantine, quality_sql.RECEIPT_QUARANTINE_SQL),
    (streams.stream_daily_order_stats, enrichment_sql.DAILY_ORDER_STATS_SQL),
    (streams.stream_receipt_enrichment, enrichment_sql.BATCH_ENRICHMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_table_stream_matches_expected_sql(spark, query, sql):
    tables = data_dir("odd")
    assert_same_rows(rows_of_spark(query(spark, tables)), rows_of_sql(duck(tables), sql))


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    first, second = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_socket_source_is_a_line_stream_without_connecting(spark):
    from coldbrew.streaming.words import socket_lines

    lines = socket_lines(spark, "localhost", 9)
    assert lines.isStreaming
    assert [(f.name, f.dataType.simpleString()) for f in lines.schema.fields] == [("value", "string")]
