"""Expected-result SQL for the business reports, written for DuckDB."""

from __future__ import annotations

from coldbrew.plans.enrichment_sql import PREPARED_CTES

_W = f"WITH {PREPARED_CTES}"
_FLAGGED = f"{_W}, flagged AS (SELECT *, coalesce(avg_tmpr_c > 25.0, false) AS promo_cold_drinks FROM warm)"

RESTAURANT_DAILY_REVENUE_SQL = f"""{_W}
SELECT restaurant_franchise_id, date, count(*) AS rows, sum(total_cost) AS gross_revenue,
       sum(real_total_cost) AS net_revenue, max(avg_tmpr_c) AS max_tmpr_c
FROM warm GROUP BY ALL"""

FRANCHISE_MONTHLY_SUMMARY_SQL = f"""{_W}
SELECT franchise_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT restaurant_franchise_id) AS restaurants, count(DISTINCT receipt_id) AS receipts,
       count(*) AS rows, sum(real_total_cost) AS net_revenue
FROM warm GROUP BY ALL"""

TEMPERATURE_BAND_SALES_SQL = f"""{_W}
SELECT CAST(floor(avg_tmpr_c / 5.0) * 5.0 AS DOUBLE) AS band_low, count(*) AS rows,
       sum(real_total_cost) AS net_revenue, avg(real_total_cost) AS avg_net_cost,
       count(*) FILTER (WHERE order_size = 'Erroneous') AS erroneous,
       count(*) FILTER (WHERE order_size = 'Tiny') AS tiny,
       count(*) FILTER (WHERE order_size = 'Small') AS small,
       count(*) FILTER (WHERE order_size = 'Medium') AS medium,
       count(*) FILTER (WHERE order_size = 'Large') AS large
FROM warm WHERE NOT isnan(avg_tmpr_c) GROUP BY 1"""

PROMO_RESTAURANT_DAYS_SQL = f"""{_FLAGGED}
SELECT restaurant_franchise_id, date, count(*) AS promo_rows, count(DISTINCT receipt_id) AS receipts,
       sum(real_total_cost) AS net_revenue, min(avg_tmpr_c) AS min_tmpr_c
FROM flagged WHERE promo_cold_drinks GROUP BY ALL"""

RESTAURANT_WARM_DAY_SHARE_SQL = f"""{_FLAGGED}
SELECT restaurant_franchise_id, count(*) AS rows, count(*) FILTER (WHERE promo_cold_drinks) AS promo_rows,
       (count(*) FILTER (WHERE promo_cold_drinks)) / count(*) AS promo_share,
       sum(real_total_cost) FILTER (WHERE promo_cold_drinks) AS promo_net_revenue
FROM flagged WHERE restaurant_franchise_id IS NOT NULL GROUP BY ALL"""

TOP_RESTAURANTS_BY_REVENUE_SQL = f"""{_W},
rev AS (SELECT country, restaurant_franchise_id, sum(real_total_cost) AS net_revenue
        FROM warm WHERE restaurant_franchise_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY net_revenue DESC,
                                        restaurant_franchise_id ASC) AS rank
           FROM rev WHERE net_revenue IS NOT NULL)
SELECT country, CAST(rank AS INTEGER) AS rank, restaurant_franchise_id, net_revenue FROM ranked WHERE rank <= 5"""

ORDER_SIZE_MIX_BY_CITY_SQL = f"""{_W}
SELECT country, city, order_size, count(*) AS rows, count(receipt_id) AS orders,
       sum(real_total_cost) AS net_revenue
FROM warm GROUP BY ALL"""

CELL_DAY_RECEIPT_LOAD_SQL = f"""{_W},
r AS (SELECT date, lat, lng, count(*) AS receipts FROM prepared_receipts
      WHERE date IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY ALL),
w AS (SELECT date, lat, lng, count(*) AS weather_rows FROM prepared_weather GROUP BY ALL)
SELECT r.date, r.lat, r.lng, r.receipts, coalesce(w.weather_rows, 0) AS weather_rows,
       r.receipts * coalesce(w.weather_rows, 0) AS pairs
FROM r LEFT JOIN w ON r.date = w.date AND r.lat = w.lat AND r.lng = w.lng"""

PROMO_UPLIFT_BY_FRANCHISE_SQL = f"""{_FLAGGED},
g AS (SELECT franchise_id,
        count(*) FILTER (WHERE promo_cold_drinks) AS promo_rows,
        count(*) FILTER (WHERE NOT promo_cold_drinks) AS other_rows,
        avg(real_total_cost) FILTER (WHERE promo_cold_drinks) AS promo_avg,
        avg(real_total_cost) FILTER (WHERE NOT promo_cold_drinks) AS other_avg
      FROM flagged WHERE real_total_cost IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN other_avg <> 0 THEN promo_avg / other_avg - 1 END AS uplift FROM g"""

WEATHER_GAP_FILL_SQL = f"""{_W},
r AS (SELECT date, lat, lng, count(*) AS receipts FROM prepared_receipts
      WHERE date IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY ALL),
wd AS (SELECT DISTINCT date, lat, lng FROM prepared_weather WHERE date IS NOT NULL),
gaps AS (SELECT r.* FROM r ANTI JOIN wd ON r.date = wd.date AND r.lat = wd.lat AND r.lng = wd.lng),
src AS (SELECT date, lat, lng, avg(avg_tmpr_c) FILTER (WHERE NOT isnan(avg_tmpr_c)) AS t
        FROM prepared_weather WHERE date IS NOT NULL GROUP BY ALL HAVING t IS NOT NULL),
best AS (SELECT g.date, g.lat, g.lng, max(s.date) AS source_date
         FROM gaps g LEFT JOIN src s ON g.lat = s.lat AND g.lng = s.lng AND s.date < g.date GROUP BY ALL)
SELECT g.date, g.lat, g.lng, g.receipts, b.source_date, s.t AS filled_tmpr_c
FROM gaps g JOIN best b ON g.date = b.date AND g.lat = b.lat AND g.lng = b.lng
LEFT JOIN src s ON s.lat = g.lat AND s.lng = g.lng AND s.date = b.source_date"""

WARM_SPELL_RUNS_SQL = f"""{_W},
d AS (SELECT date, lat, lng, max(avg_tmpr_c) FILTER (WHERE NOT isnan(avg_tmpr_c)) AS peak
      FROM prepared_weather WHERE date IS NOT NULL GROUP BY ALL),
w AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY lat, lng ORDER BY date) AS INTEGER) AS island
      FROM d WHERE peak > 25.0)
SELECT lat, lng, min(date) AS start_date, max(date) AS end_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS days
FROM w GROUP BY lat, lng, island"""

TEMPERATURE_DEMAND_REGRESSION_SQL = f"""{_W},
obs AS (SELECT min(franchise_id) AS franchise_id, max(avg_tmpr_c) AS x, CAST(count(*) AS DOUBLE) AS y
        FROM warm WHERE restaurant_franchise_id IS NOT NULL
        GROUP BY restaurant_franchise_id, date),
g AS (SELECT franchise_id, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy,
             regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(x, y) AS r
      FROM obs WHERE NOT isnan(x) AND franchise_id IS NOT NULL GROUP BY franchise_id)
SELECT franchise_id, n,
       CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r * r END AS r2
FROM g"""
