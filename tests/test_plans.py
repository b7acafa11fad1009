"""Physical plans stay JVM-side, avoid pair explosions and push filters down."""

from __future__ import annotations

import contextlib
import io

import pytest

from coldbrew.plans import enrichment, quality, reports, words
from tests.helpers import data_dir

LAZY_QUERIES = [
    enrichment.receipts_ingest,
    enrichment.receipt_date_normalize,
    enrichment.receipts_2022_prepared,
    enrichment.weather_2022_prepared,
    enrichment.prepared_row_counts,
    enrichment.receipts_weather_join,
    enrichment.warm_enriched_receipts,
    enrichment.order_counts,
    enrichment.daily_order_stats,
    enrichment.promotion_flag_batch,
    quality.quarantined_receipts,
    quality.weather_quality_report,
    quality.weather_duplicate_readings,
    quality.receipts_dedup,
    quality.latest_receipt_versions,
    quality.receipt_version_conflicts,
    quality.lenient_date_rollovers,
    quality.restaurant_location_drift,
    quality.late_receipts_report,
    quality.weather_coverage_by_restaurant,
    reports.restaurant_daily_revenue,
    reports.franchise_monthly_summary,
    reports.top_restaurants_by_revenue,
    reports.cell_day_receipt_load,
    reports.weather_gap_fill,
    reports.warm_spell_runs,
    reports.temperature_demand_regression,
    reports.daily_orders_forecast,
    words.tokenize_lines,
    words.word_count_all,
    words.top_words_per_batch,
    words.approx_distinct_words_per_batch,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_rows_and_no_pair_explosion(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, word


def test_year_filters_reach_the_scans(spark):
    text = plan_text(enrichment.warm_enriched_receipts(spark, data_dir("sf0.001")))
    assert "StringStartsWith(date_time,2022-)" in text
    assert "GreaterThanOrEqual(wthr_date,20220000)" in text
    assert "GreaterThan(avg_tmpr_c,0.0)" in text


def test_statistics_read_only_the_columns_they_need(spark):
    text = plan_text(enrichment.daily_order_stats(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "date_time" in line]
    assert schemas and all("franchise_name" not in s and "arrived_at" not in s for s in schemas)


def test_enrichment_joins_without_shuffling_rows_when_statistics_are_small(spark):
    text = plan_text(enrichment.enriched_receipts(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin LeftOuter" in text
    assert "SortMergeJoin" not in text


def test_copies_are_removed_after_the_rows_are_dealt(spark):
    """No aggregate holds the distinct rows of a whole input file."""
    plan = plan_text(quality.receipts_dedup(spark, data_dir("sf0.001"))).partition("\n\n")[0]
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")


def test_the_directory_removes_copies_after_the_rows_are_dealt(spark):
    plan = plan_text(quality.restaurant_directory(spark, data_dir("sf0.001"))).partition("\n\n")[0]
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")


def test_latest_versions_move_each_receipt_once(spark):
    plan = plan_text(quality.latest_receipt_versions(spark, data_dir("sf0.001"))).partition("\n\n")[0]
    assert plan.count("Exchange") == 1
