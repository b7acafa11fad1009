"""Expected-result SQL for the data-quality jobs, written for DuckDB."""

from __future__ import annotations

from coldbrew.plans.enrichment_sql import (
    PREPARED_CTES,
    RECEIPT_COLS,
    WARM_ENRICHED_RECEIPTS_SQL,
    grid,
    weather_day,
    with_business_time,
)

RECEIPT_QUARANTINE_SQL = f"""WITH {PREPARED_CTES},
cells AS (
  SELECT date, lat, lng, bool_or(coalesce(avg_tmpr_c > 0.0, false)) AS has_warm
  FROM prepared_weather WHERE date IS NOT NULL GROUP BY ALL
),
keyed AS (
  SELECT r.*, CAST(business_time AS DATE) AS kdate, {grid('lat')} AS klat, {grid('lng')} AS klng
  FROM ({with_business_time('receipts')}) r
),
reasoned AS (
  SELECT k.*, CASE
      WHEN NOT coalesce(starts_with(k.date_time, '2022-'), false) THEN 'not_2022'
      WHEN k.kdate IS NULL THEN 'bad_date'
      WHEN k.lat IS NULL OR k.lng IS NULL THEN 'no_position'
      WHEN c.has_warm IS NULL THEN 'no_weather'
      WHEN NOT c.has_warm THEN 'not_warm' END AS reason
  FROM keyed k LEFT JOIN cells c ON k.kdate = c.date AND k.klat = c.lat AND k.klng = c.lng
)
SELECT {RECEIPT_COLS}, reason FROM reasoned WHERE reason IS NOT NULL"""

_DAY = weather_day()

WEATHER_QUALITY_REPORT_SQL = f"""
WITH keyed AS (SELECT *, {_DAY} AS d, {grid('lat')} AS clat, {grid('lng')} AS clng FROM weather),
rep AS (SELECT count(*) AS k FROM weather GROUP BY wthr_date, lat, lng, avg_tmpr_c),
shared AS (SELECT count(*) AS k FROM keyed WHERE d IS NOT NULL GROUP BY d, clat, clng)
SELECT 'null_date' AS problem, count(*) FILTER (WHERE wthr_date IS NULL) AS rows FROM keyed
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE wthr_date IS NOT NULL AND d IS NULL) FROM keyed
UNION ALL SELECT 'null_temperature', count(*) FILTER (WHERE avg_tmpr_c IS NULL) FROM keyed
UNION ALL SELECT 'nan_temperature', count(*) FILTER (WHERE isnan(avg_tmpr_c)) FROM keyed
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(k - 1), 0) AS BIGINT) FROM rep
UNION ALL SELECT 'shared_cell_day', CAST(coalesce(sum(k) FILTER (WHERE k >= 2), 0) AS BIGINT) FROM shared"""

WEATHER_DUPLICATE_READINGS_SQL = f"""
SELECT d AS date, clat AS lat, clng AS lng, count(*) AS readings,
       count(DISTINCT avg_tmpr_c) AS distinct_temperatures,
       min(avg_tmpr_c) FILTER (WHERE NOT isnan(avg_tmpr_c)) AS min_tmpr_c,
       max(avg_tmpr_c) FILTER (WHERE NOT isnan(avg_tmpr_c)) AS max_tmpr_c
FROM (SELECT *, {_DAY} AS d, {grid('lat')} AS clat, {grid('lng')} AS clng FROM weather)
WHERE d IS NOT NULL GROUP BY d, clat, clng HAVING count(*) >= 2"""

WEATHER_CELL_DAY_MEAN_SQL = f"""WITH {PREPARED_CTES}
SELECT date, lat, lng, count(*) AS readings, avg(avg_tmpr_c) FILTER (WHERE NOT isnan(avg_tmpr_c)) AS avg_tmpr_c
FROM prepared_weather WHERE date IS NOT NULL GROUP BY ALL"""

RECEIPTS_DEDUP_SQL = f"SELECT DISTINCT {RECEIPT_COLS} FROM receipts"

RECEIPTS_LATEST_VERSION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY arrived_at DESC, id DESC) AS rn,
         count(DISTINCT id) OVER (PARTITION BY receipt_id) AS versions
  FROM receipts WHERE receipt_id IS NOT NULL
)
SELECT receipt_id, id, date_time, franchise_id, franchise_name, restaurant_franchise_id, country, city,
       lat, lng, total_cost, discount, items_count, arrived_at, versions
FROM ranked WHERE rn = 1"""

RECEIPT_VERSION_CONFLICTS_SQL = """
SELECT receipt_id, count(DISTINCT id) AS versions, count(*) AS rows,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(DISTINCT total_cost) + max(CASE WHEN total_cost IS NULL THEN 1 ELSE 0 END) > 1 AS cost_changed
FROM receipts WHERE receipt_id IS NOT NULL
GROUP BY receipt_id HAVING count(DISTINCT id) >= 2"""

DISCOUNT_ANOMALIES_SQL = """
SELECT id, receipt_id, restaurant_franchise_id, total_cost, discount,
       total_cost - total_cost * discount AS real_total_cost
FROM receipts WHERE discount IS NOT NULL AND (discount < 0 OR discount > 1 OR isnan(discount))"""

LENIENT_DATE_ROLLOVERS_SQL = f"""
SELECT id, date_time, CAST(business_time AS DATE) AS lenient_date
FROM ({with_business_time('receipts')})
WHERE business_time IS NOT NULL AND NOT coalesce(
  regexp_matches(date_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
  AND try_strptime(date_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"""

RESTAURANT_LOCATION_DRIFT_SQL = f"""
WITH cells AS (
  SELECT restaurant_franchise_id, {grid('lat')} AS clat, {grid('lng')} AS clng, count(*) AS n
  FROM receipts WHERE restaurant_franchise_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
  GROUP BY ALL
)
SELECT restaurant_franchise_id, count(*) AS cells, sum(n)::BIGINT AS rows, max(n) / sum(n) AS main_share
FROM cells GROUP BY restaurant_franchise_id HAVING count(*) >= 2"""

LATE_RECEIPTS_REPORT_SQL = f"""
WITH t AS (
  SELECT CAST(arrived_at AS DATE) AS arrival_date, business_time,
         date_diff('microsecond', business_time, arrived_at) AS delay
  FROM ({with_business_time('receipts')})
)
SELECT arrival_date, count(*) AS rows, count(business_time) AS timed_rows,
       count(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       count(*) FILTER (WHERE delay < 0) AS early_rows,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM t GROUP BY arrival_date"""

WEATHER_COVERAGE_BY_RESTAURANT_SQL = f"""WITH {PREPARED_CTES},
cells AS (SELECT DISTINCT date, lat, lng FROM prepared_weather WHERE date IS NOT NULL),
m AS (
  SELECT r.restaurant_franchise_id, r.date, c.date IS NOT NULL AS hit
  FROM prepared_receipts r LEFT JOIN cells c ON r.date = c.date AND r.lat = c.lat AND r.lng = c.lng
  WHERE r.restaurant_franchise_id IS NOT NULL AND r.date IS NOT NULL AND r.lat IS NOT NULL AND r.lng IS NOT NULL
)
SELECT restaurant_franchise_id, count(*) AS receipts, count(*) FILTER (WHERE hit) AS matched_receipts,
       count(DISTINCT date) AS days, count(DISTINCT date) FILTER (WHERE hit) AS matched_days
FROM m GROUP BY restaurant_franchise_id"""

STREAM_LATE_RECEIPTS_SQL = f"""
SELECT id, restaurant_franchise_id, business_time, arrived_at,
       date_diff('microsecond', business_time, arrived_at) / 3600000000.0 AS delay_hours
FROM ({with_business_time('receipts')})
WHERE date_diff('microsecond', business_time, arrived_at) > 86400000000"""


def _most_frequent(column: str) -> str:
    return f"""(SELECT first(v ORDER BY n DESC, v) FROM (
    SELECT trim({column}, ' ') AS v, count(*) AS n FROM records r
    WHERE r.restaurant_code = k.restaurant_code AND trim({column}, ' ') <> '' GROUP BY v)) AS {column}"""


RESTAURANT_DIRECTORY_SQL = f"""WITH records AS (
  SELECT *, translate(trim(restaurant_franchise_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    AS restaurant_code FROM ({RECEIPTS_DEDUP_SQL})
),
positions AS (
  SELECT restaurant_code, first({{'lat': lat, 'lng': lng}} ORDER BY n DESC, lat, lng) AS p FROM (
    SELECT restaurant_code, lat, lng, count(*) AS n FROM records
    WHERE NOT isnan(lat) AND NOT isnan(lng) GROUP BY ALL) GROUP BY ALL
),
k AS (
  SELECT restaurant_code, count(*) AS records, count(DISTINCT restaurant_franchise_id) AS spellings,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
  FROM records WHERE restaurant_code <> '' GROUP BY ALL
)
SELECT restaurant_code, {", ".join(map(_most_frequent, ["franchise_id", "franchise_name", "country", "city"]))},
  p.lat AS lat, p.lng AS lng, records, spellings, first_arrived_at, last_arrived_at
FROM k LEFT JOIN positions USING (restaurant_code)"""

_PARTS = {
    "received": "receipts",
    "dropped": f"({RECEIPT_QUARANTINE_SQL})",
    "enriched": f"({WARM_ENRICHED_RECEIPTS_SQL})",
    "once": f"(SELECT DISTINCT ON (id) * FROM ({WARM_ENRICHED_RECEIPTS_SQL}))",
}
_PART_ROWS = " UNION ALL ".join(
    f"SELECT franchise_id, CAST(date_trunc('month', arrived_at) AS DATE) AS arrival_month, '{name}' AS part, "
    f"CAST(total_cost AS DECIMAL(30, 4)) AS cost FROM {rows}"
    for name, rows in _PARTS.items()
)
_PART_SUMS = ", ".join(
    f"count(*) FILTER (part = '{name}') AS {name}_rows, coalesce(sum(cost) FILTER (part = '{name}'), 0) AS {name}_cost"
    for name in _PARTS
)
ENRICHMENT_RECONCILIATION_SQL = f"""SELECT franchise_id, arrival_month, received_rows, received_cost::DOUBLE AS received_cost,
  dropped_rows, dropped_cost::DOUBLE AS dropped_cost, enriched_rows - received_rows + dropped_rows AS extra_rows,
  (enriched_cost - received_cost + dropped_cost)::DOUBLE AS extra_cost, enriched_rows, enriched_cost::DOUBLE AS enriched_cost,
  once_rows, once_cost::DOUBLE AS once_cost
FROM (SELECT franchise_id, arrival_month, {_PART_SUMS} FROM ({_PART_ROWS}) GROUP BY ALL)"""

FRANCHISE_MONTH_CLOSE_SQL = f"""WITH versions AS (
  SELECT DISTINCT receipt_id, CASE WHEN receipt_id IS NULL THEN id END AS single, id, arrived_at, franchise_id,
    CAST(date_trunc('month', business_time) AS DATE) AS business_month,
    CAST(date_trunc('month', arrived_at) AS DATE) AS book_month, total_cost - total_cost * discount AS net
  FROM ({with_business_time('receipts')})
),
month_ends AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY receipt_id, single, book_month ORDER BY arrived_at DESC, id DESC) = 1
),
standing AS (
  SELECT *, lead(book_month) OVER (PARTITION BY receipt_id, single ORDER BY book_month) AS left_month FROM month_ends
),
moves AS (
  SELECT franchise_id, business_month, book_month, net, true AS entered FROM standing
  UNION ALL SELECT franchise_id, business_month, left_month, net, false FROM standing WHERE left_month IS NOT NULL
)
SELECT franchise_id, business_month, book_month,
  count(*) FILTER (entered) AS entered_receipts, coalesce(sum(net) FILTER (entered), 0) AS entered_net,
  count(*) FILTER (NOT entered) AS left_receipts, coalesce(sum(net) FILTER (NOT entered), 0) AS left_net
FROM moves GROUP BY ALL"""
