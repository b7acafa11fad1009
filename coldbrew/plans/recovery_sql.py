"""Expected-result SQL for the recovery jobs, busy periods and notices, written for DuckDB."""

from __future__ import annotations

from coldbrew.plans.enrichment_sql import PREPARED_CTES, RECEIPT_COLS, grid, weather_day, with_business_time
from coldbrew.plans.quality_sql import RECEIPT_QUARANTINE_SQL, WEATHER_CELL_DAY_MEAN_SQL

_SIZE = """CASE WHEN items_count IS NULL OR items_count <= 0 THEN 'Erroneous' WHEN items_count = 1 THEN 'Tiny'
  WHEN items_count <= 3 THEN 'Small' WHEN items_count <= 10 THEN 'Medium' ELSE 'Large' END"""
_ON_GLOBE = "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"
_SIZES = ("Erroneous", "Tiny", "Small", "Medium", "Large")
_COUNTS = ", ".join(f"count(receipt_id) FILTER (order_size = '{size}') AS {size}" for size in _SIZES)

# Compares every receipt place with every reading of its day.
NEAREST_STATION_ENRICHMENT_SQL = f"""
WITH dated AS (
  SELECT {RECEIPT_COLS}, CAST(business_time AS DATE) AS date
  FROM ({with_business_time("(SELECT * FROM receipts WHERE starts_with(date_time, '2022-'))")})
),
readings AS (
  SELECT DISTINCT {weather_day()} AS date, lat AS station_lat, lng AS station_lng, avg_tmpr_c FROM weather
  WHERE starts_with(CAST(wthr_date AS VARCHAR), '2022') AND NOT isnan(avg_tmpr_c) AND {_ON_GLOBE}
),
distances AS (
  SELECT *, CAST(round(2 * 6371000 * asin(least(1, sqrt(
    sin(radians(station_lat - lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(station_lat)) * sin(radians(station_lng - lng) / 2) ** 2)))) AS BIGINT) AS distance_m
  FROM (SELECT DISTINCT date, lat, lng FROM dated WHERE {_ON_GLOBE}) JOIN readings USING (date)
),
nearest AS (
  SELECT DISTINCT ON (date, lat, lng) * FROM distances WHERE distance_m <= 5000
  ORDER BY date, lat, lng, distance_m, station_lat, station_lng, avg_tmpr_c
),
warm AS (
  SELECT dated.*, station_lat, station_lng, distance_m, avg_tmpr_c,
         total_cost - total_cost * discount AS real_total_cost, {_SIZE} AS order_size
  FROM dated JOIN nearest USING (date, lat, lng) WHERE avg_tmpr_c > 0
),
days AS (SELECT restaurant_franchise_id, date, {_COUNTS} FROM warm GROUP BY ALL)
SELECT warm.*, {", ".join(_SIZES)}, CASE WHEN Erroneous IS NULL THEN NULL WHEN Large > 0 THEN 'Large'
  WHEN Medium > 0 THEN 'Medium' WHEN Small > 0 THEN 'Small' WHEN Tiny > 0 THEN 'Tiny' ELSE 'Erroneous' END AS most_popular_order_type
FROM warm LEFT JOIN days USING (restaurant_franchise_id, date)"""

# Other formats are rewritten as year-month-day times, which are then read leniently.
_N = r"[ \t]*([0-9]+)"
_REWRITTEN = f"""CASE
  WHEN regexp_matches(date_time, '^{_N}-{_N}-{_N} {_N}:{_N}:{_N}') THEN date_time
  WHEN regexp_matches(date_time, '^{_N}-{_N}-{_N}T{_N}:{_N}:{_N}') THEN replace(date_time, 'T', ' ')
  WHEN regexp_matches(date_time, '^{_N}-{_N}-{_N}') THEN regexp_extract(date_time, '^{_N}-{_N}-{_N}') || ' 0:0:0'
  WHEN regexp_matches(date_time, '^{_N}/{_N}/{_N}')
  THEN regexp_replace(regexp_extract(date_time, '^{_N}/{_N}/{_N}'), '^{_N}/{_N}/{_N}', '\\3-\\2-\\1 0:0:0') END"""

REPAIRED_ENRICHMENT_SQL = f"""
WITH quarantined AS ({RECEIPT_QUARANTINE_SQL}),
means AS ({WEATHER_CELL_DAY_MEAN_SQL}),
usual AS (
  SELECT DISTINCT ON (restaurant_franchise_id) * FROM (
    SELECT restaurant_franchise_id, {grid("lat")} AS ulat, {grid("lng")} AS ulng, count(*) AS n FROM receipts
    WHERE restaurant_franchise_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY ALL)
  ORDER BY restaurant_franchise_id, n DESC, ulat, ulng
),
rewritten AS (SELECT * REPLACE ({_REWRITTEN} AS date_time) FROM quarantined WHERE reason <> 'not_warm'),
placed AS (
  SELECT id, reason, CAST(business_time AS DATE) AS date,
         CASE WHEN lat IS NULL OR lng IS NULL THEN ulat ELSE {grid("lat")} END AS lat,
         CASE WHEN lat IS NULL OR lng IS NULL THEN ulng ELSE {grid("lng")} END AS lng,
         total_cost - total_cost * discount AS real_total_cost, {_SIZE} AS order_size
  FROM ({with_business_time("rewritten")}) LEFT JOIN usual USING (restaurant_franchise_id)
)
SELECT p.id, p.reason, p.date, p.lat, p.lng, m.date AS weather_date, m.avg_tmpr_c, p.real_total_cost, p.order_size
FROM placed p ASOF JOIN (SELECT * FROM means WHERE avg_tmpr_c IS NOT NULL) m
  ON p.lat = m.lat AND p.lng = m.lng AND p.date >= m.date
WHERE year(p.date) = 2022 AND round(m.avg_tmpr_c, 6) > 0"""

RESTAURANT_BUSY_PERIODS_SQL = f"""
WITH timed AS (
  SELECT translate(trim(restaurant_franchise_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS restaurant_code,
         business_time AS paid_at, total_cost - total_cost * discount AS net
  FROM ({with_business_time("(SELECT DISTINCT * FROM receipts)")}) WHERE business_time IS NOT NULL
),
starts AS (
  SELECT *, coalesce(paid_at - lag(paid_at) OVER (PARTITION BY restaurant_code ORDER BY paid_at) >= INTERVAL 15 MINUTE, true) AS new
  FROM timed WHERE restaurant_code <> ''
),
runs AS (
  SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY restaurant_code ORDER BY paid_at ROWS UNBOUNDED PRECEDING) AS run FROM starts
)
SELECT restaurant_code, min(paid_at) AS period_start, max(paid_at) AS period_end, count(*) AS receipts, sum(net) AS net_revenue
FROM runs GROUP BY restaurant_code, run HAVING count(*) > 1"""

STREAM_PROMO_NOTICES_SQL = f"""WITH {PREPARED_CTES},
due AS (
  SELECT translate(trim(restaurant_franchise_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS restaurant_code,
         date, arrived_at, avg_tmpr_c
  FROM warm WHERE avg_tmpr_c > 25 AND CAST(arrived_at AS DATE) <= date
)
SELECT restaurant_code, date, min(arrived_at) AS notified_at, arg_max(avg_tmpr_c, (-epoch_us(arrived_at), avg_tmpr_c)) AS avg_tmpr_c
FROM due WHERE restaurant_code <> '' GROUP BY ALL"""
