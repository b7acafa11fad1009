"""The data-quality jobs agree with their expected-result SQL on whole tables."""

from __future__ import annotations

import pytest

from coldbrew.plans import quality as Q
from coldbrew.plans import quality_sql as S
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

CASES = [
    (Q.quarantined_receipts, S.RECEIPT_QUARANTINE_SQL),
    (Q.weather_quality_report, S.WEATHER_QUALITY_REPORT_SQL),
    (Q.weather_duplicate_readings, S.WEATHER_DUPLICATE_READINGS_SQL),
    (Q.weather_cell_day_mean, S.WEATHER_CELL_DAY_MEAN_SQL),
    (Q.receipts_dedup, S.RECEIPTS_DEDUP_SQL),
    (Q.latest_receipt_versions, S.RECEIPTS_LATEST_VERSION_SQL),
    (Q.receipts_latest_version, S.RECEIPTS_LATEST_VERSION_SQL),
    (Q.receipt_version_conflicts, S.RECEIPT_VERSION_CONFLICTS_SQL),
    (Q.discount_anomalies, S.DISCOUNT_ANOMALIES_SQL),
    (Q.lenient_date_rollovers, S.LENIENT_DATE_ROLLOVERS_SQL),
    (Q.restaurant_location_drift, S.RESTAURANT_LOCATION_DRIFT_SQL),
    (Q.late_receipts_report, S.LATE_RECEIPTS_REPORT_SQL),
    (Q.restaurant_directory, S.RESTAURANT_DIRECTORY_SQL),
    (Q.enrichment_reconciliation, S.ENRICHMENT_RECONCILIATION_SQL),
    (Q.weather_coverage_by_restaurant, S.WEATHER_COVERAGE_BY_RESTAURANT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert_same_rows(rows_of_spark(query(spark, tables)), rows_of_sql(duck(tables), sql))


def test_weather_report_lists_every_problem(spark):
    from coldbrew.operators.quality import WEATHER_PROBLEMS

    rows = Q.weather_quality_report(spark, data_dir("odd")).collect()
    assert [r.problem for r in rows] == WEATHER_PROBLEMS
    assert all(r.rows >= 0 for r in rows)


def test_daily_merges_equal_one_computation(spark):
    import tempfile

    tables = data_dir("odd")
    target = tempfile.mkdtemp(prefix="latest-")
    merged = Q.upsert_latest_versions(spark, tables, target, daily_merges=4)
    assert_same_rows(rows_of_spark(merged), rows_of_sql(duck(tables), S.RECEIPTS_LATEST_VERSION_SQL))
