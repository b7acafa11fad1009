"""The enrichment queries agree with their expected-result SQL on whole tables."""

from __future__ import annotations

import pytest

from coldbrew.plans import enrichment as E
from coldbrew.plans import enrichment_sql as S
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

CASES = [
    (E.receipts_ingest, S.RECEIPTS_INGEST_SQL),
    (E.receipt_date_normalize, S.RECEIPT_DATE_NORMALIZE_SQL),
    (E.arrival_date_format, S.ARRIVAL_DATE_FORMAT_SQL),
    (E.receipt_cost_and_size, S.RECEIPT_COST_AND_SIZE_SQL),
    (E.receipts_2022_prepared, S.RECEIPTS_2022_PREPARED_SQL),
    (E.weather_2022_prepared, S.WEATHER_2022_PREPARED_SQL),
    (E.prepared_row_counts, S.PREPARED_ROW_COUNTS_SQL),
    (E.receipts_weather_join, S.RECEIPTS_WEATHER_JOIN_SQL),
    (E.warm_enriched_receipts, S.WARM_ENRICHED_RECEIPTS_SQL),
    (E.order_counts, S.ORDER_COUNTS_SQL),
    (E.daily_order_stats, S.DAILY_ORDER_STATS_SQL),
    (E.enriched_receipts, S.BATCH_ENRICHMENT_SQL),
    (E.stream_contract_projection, S.STREAM_CONTRACT_PROJECTION_SQL),
    (E.promotion_flag_batch, S.PROMOTION_FLAG_BATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    actual = rows_of_spark(query(spark, tables))
    expected = rows_of_sql(duck(tables), sql)
    assert_same_rows(actual, expected)
