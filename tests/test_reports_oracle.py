"""The business reports agree with their expected-result SQL; sketches meet their bounds."""

from __future__ import annotations

import pytest

from coldbrew.plans import enrichment_sql
from coldbrew.plans import reports as R
from coldbrew.plans import reports_sql as S
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

CASES = [
    (R.restaurant_daily_revenue, S.RESTAURANT_DAILY_REVENUE_SQL),
    (R.franchise_monthly_summary, S.FRANCHISE_MONTHLY_SUMMARY_SQL),
    (R.temperature_band_sales, S.TEMPERATURE_BAND_SALES_SQL),
    (R.promo_restaurant_days, S.PROMO_RESTAURANT_DAYS_SQL),
    (R.restaurant_warm_day_share, S.RESTAURANT_WARM_DAY_SHARE_SQL),
    (R.top_restaurants_by_revenue, S.TOP_RESTAURANTS_BY_REVENUE_SQL),
    (R.order_size_mix_by_city, S.ORDER_SIZE_MIX_BY_CITY_SQL),
    (R.cell_day_receipt_load, S.CELL_DAY_RECEIPT_LOAD_SQL),
    (R.promo_uplift_by_franchise, S.PROMO_UPLIFT_BY_FRANCHISE_SQL),
    (R.weather_gap_fill, S.WEATHER_GAP_FILL_SQL),
    (R.warm_spell_runs, S.WARM_SPELL_RUNS_SQL),
    (R.temperature_demand_regression, S.TEMPERATURE_DEMAND_REGRESSION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert_same_rows(rows_of_spark(query(spark, tables)), rows_of_sql(duck(tables), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, scale):
    tables = data_dir(scale)
    con = duck(tables)
    values = {}
    sql = f"""WITH {enrichment_sql.PREPARED_CTES}
    SELECT franchise_id, real_total_cost FROM warm
    WHERE real_total_cost IS NOT NULL AND NOT isnan(real_total_cost)"""
    for fid, cost in con.execute(sql).fetchall():
        values.setdefault(fid, []).append(cost)
    got = R.approx_net_cost_quantiles(spark, tables).collect()
    assert {r.franchise_id for r in got} == set(values)
    for row in got:
        vals = sorted(values[row.franchise_id])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "reported value must be one of the group's values"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_receipts_within_ten_percent(spark, scale):
    tables = data_dir(scale)
    sql = f"""WITH {enrichment_sql.PREPARED_CTES}
    SELECT restaurant_franchise_id, CAST(date_trunc('month', date) AS DATE), count(*), count(DISTINCT receipt_id)
    FROM warm WHERE restaurant_franchise_id IS NOT NULL GROUP BY ALL"""
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(tables).execute(sql).fetchall()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in R.approx_distinct_receipts_per_restaurant_month(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, (rows, distinct) in exact.items():
        assert got[key][0] == rows
        if distinct == 0:
            assert got[key][1] == 0
        assert abs(got[key][1] - distinct) <= 0.1 * distinct
