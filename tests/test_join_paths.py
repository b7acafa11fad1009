"""The enrichment gives the same rows whichever join strategy Spark picks."""

from __future__ import annotations

import contextlib

from coldbrew.plans import enrichment, quality
from coldbrew.plans import enrichment_sql, quality_sql
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql
from tests.test_plans import plan_text


@contextlib.contextmanager
def no_broadcast(spark):
    """Force sort-merge joins, as when weather and statistics outgrow the
    broadcast threshold, with skewed partitions split eagerly."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_sort_merge_joins_give_the_same_enrichment(spark):
    tables = data_dir("odd")
    with no_broadcast(spark):
        df = enrichment.enriched_receipts(spark, tables)
        assert "SortMergeJoin" in plan_text(df)
        actual = rows_of_spark(df)
    assert_same_rows(actual, rows_of_sql(duck(tables), enrichment_sql.BATCH_ENRICHMENT_SQL))


def test_sort_merge_joins_give_the_same_quarantine(spark):
    tables = data_dir("odd")
    with no_broadcast(spark):
        actual = rows_of_spark(quality.quarantined_receipts(spark, tables))
    assert_same_rows(actual, rows_of_sql(duck(tables), quality_sql.RECEIPT_QUARANTINE_SQL))


def test_bucketed_tables_join_without_a_shuffle(spark):
    tables = data_dir("odd")
    with no_broadcast(spark):
        df = enrichment.bucketed_enrichment(spark, tables, buckets=5)
        assert "SortMergeJoin" in plan_text(df) and "Exchange" not in plan_text(df)
        actual = rows_of_spark(df)
    assert_same_rows(actual, rows_of_sql(duck(tables), enrichment_sql.BATCH_ENRICHMENT_SQL))
