"""Expected-result SQL for the enrichment queries, written for DuckDB.

Each constant states in plain SQL what the query of the same name in
:mod:`coldbrew.plans.enrichment` returns, over views named ``receipts``,
``weather`` and ``text_lines``.  The tests run both and compare the rows.
"""

from __future__ import annotations

RECEIPT_COLS = (
    "id, date_time, franchise_id, franchise_name, restaurant_franchise_id, country, city, "
    "lat, lng, receipt_id, total_cost, discount, items_count, arrived_at"
)

# The six numbers of a lenient business time, with their separators.
LENIENT_CORE = r"^[ \t]*(\d+-[ \t]*\d+-[ \t]*\d+ [ \t]*\d+:[ \t]*\d+:[ \t]*\d+)"


def grid(col: str) -> str:
    """Half-away-from-zero rounding to 2 decimals on the shortest decimal text."""
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def with_business_time(source: str) -> str:
    """``source`` rows plus ``business_time``, the lenient reading of date_time."""
    return f"""
    SELECT * EXCLUDE (n, ts),
           CASE WHEN ts BETWEEN TIMESTAMP '0001-01-01 00:00:00'
                            AND TIMESTAMP '9999-12-31 23:59:59.999999' THEN ts END AS business_time
    FROM (
      SELECT *,
        CASE WHEN n[1] <= 10001 AND n[2] <= 120013 AND n[3] <= 3700000 AND n[4] <= 88000000
                  AND n[5] <= 5300000000 AND n[6] <= 320000000000
                  AND CAST(floor((n[1] * 12 + n[2] - 1) / 12) AS BIGINT) <= 10000 THEN
          make_timestamp(CAST(CAST(floor((n[1] * 12 + n[2] - 1) / 12) AS BIGINT) AS BIGINT)
                           + CASE WHEN CAST(floor((n[1] * 12 + n[2] - 1) / 12) AS BIGINT) < 1 THEN 400
                                  WHEN CAST(floor((n[1] * 12 + n[2] - 1) / 12) AS BIGINT) > 9999 THEN -400 ELSE 0 END,
                         CAST(((((n[1] * 12 + n[2] - 1) % 12) + 12) % 12) + 1 AS BIGINT), 1, 0, 0, 0)
            + to_months(CAST(CASE WHEN CAST(floor((n[1] * 12 + n[2] - 1) / 12) AS BIGINT) < 1 THEN -4800
                                  WHEN CAST(floor((n[1] * 12 + n[2] - 1) / 12) AS BIGINT) > 9999 THEN 4800 ELSE 0 END AS INTEGER))
            + to_days(CAST(n[3] - 1 AS INTEGER))
            + to_hours(n[4])
            + to_seconds(CAST(n[5] * 60 + n[6] AS DOUBLE))
        END AS ts
      FROM (
        SELECT *,
          CASE WHEN regexp_extract(date_time, '{LENIENT_CORE}', 1) <> '' THEN
            list_transform(string_split_regex(regexp_extract(date_time, '{LENIENT_CORE}', 1), '[^0-9]+'),
                           lambda x: TRY_CAST(x AS BIGINT))
          END AS n
        FROM {source}
      )
    )"""


def weather_day(col: str = "wthr_date") -> str:
    """The day of an eight-digit yyyyMMdd number, else NULL."""
    return (
        f"CASE WHEN regexp_matches(CAST({col} AS VARCHAR), '^[0-9]{{8}}$') "
        f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


def _order_size(col: str = "items_count") -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} <= 0 THEN 'Erroneous' WHEN {col} = 1 THEN 'Tiny' "
        f"WHEN {col} BETWEEN 2 AND 3 THEN 'Small' WHEN {col} BETWEEN 4 AND 10 THEN 'Medium' ELSE 'Large' END"
    )


_RAW_WEATHER = f"""prepared_weather AS (
  SELECT wthr_date, {grid('lat')} AS lat, {grid('lng')} AS lng, avg_tmpr_c, {weather_day()} AS date
  FROM weather WHERE starts_with(CAST(wthr_date AS VARCHAR), '2022')
)"""

_CLEAN_WEATHER = f"""raw_weather AS (
  SELECT wthr_date, {grid('lat')} AS lat, {grid('lng')} AS lng, avg_tmpr_c, {weather_day()} AS date
  FROM weather WHERE starts_with(CAST(wthr_date AS VARCHAR), '2022')
),
prepared_weather AS (
  SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS wthr_date, lat, lng,
         avg(avg_tmpr_c) FILTER (WHERE NOT isnan(avg_tmpr_c)) AS avg_tmpr_c, date
  FROM raw_weather WHERE date IS NOT NULL GROUP BY date, lat, lng
)"""


def enrichment_ctes(receipts_from: str = "receipts", clean_weather: bool = False) -> str:
    """CTEs of the enrichment: prepared inputs, join, warm rows, statistics.

    ``receipts_from`` is the receipt relation; ``clean_weather`` replaces the
    raw readings by one mean temperature per cell-day.
    """
    weather = _CLEAN_WEATHER if clean_weather else _RAW_WEATHER
    return f"""
prepared_receipts AS (
  SELECT id, date_time, franchise_id, franchise_name, restaurant_franchise_id, country, city,
         {grid('lat')} AS lat, {grid('lng')} AS lng, receipt_id, total_cost, discount, items_count,
         arrived_at, CAST(business_time AS DATE) AS date
  FROM ({with_business_time(f"(SELECT * FROM {receipts_from} WHERE starts_with(date_time, '2022-'))")})
),
{weather},
joined AS (
  SELECT r.{RECEIPT_COLS.replace(', ', ', r.')}, r.date, w.wthr_date, w.avg_tmpr_c
  FROM prepared_receipts r JOIN prepared_weather w
    ON r.date = w.date AND r.lat = w.lat AND r.lng = w.lng
),
warm AS (
  SELECT *, total_cost - total_cost * discount AS real_total_cost, {_order_size()} AS order_size
  FROM joined WHERE avg_tmpr_c > 0.0
),
stats AS (
  SELECT restaurant_franchise_id, date,
    count(CASE WHEN order_size = 'Erroneous' THEN receipt_id END) AS "Erroneous",
    count(CASE WHEN order_size = 'Tiny' THEN receipt_id END) AS "Tiny",
    count(CASE WHEN order_size = 'Small' THEN receipt_id END) AS "Small",
    count(CASE WHEN order_size = 'Medium' THEN receipt_id END) AS "Medium",
    count(CASE WHEN order_size = 'Large' THEN receipt_id END) AS "Large"
  FROM warm GROUP BY restaurant_franchise_id, date
),
labelled AS (
  SELECT *, CASE WHEN "Large" > 0 THEN 'Large' WHEN "Medium" > 0 THEN 'Medium'
                 WHEN "Small" > 0 THEN 'Small' WHEN "Tiny" > 0 THEN 'Tiny' ELSE 'Erroneous' END
            AS most_popular_order_type
  FROM stats
),
enriched AS (
  SELECT w.*, s."Erroneous", s."Tiny", s."Small", s."Medium", s."Large", s.most_popular_order_type
  FROM warm w LEFT JOIN labelled s
    ON w.restaurant_franchise_id = s.restaurant_franchise_id AND w.date = s.date
)
"""


PREPARED_CTES = enrichment_ctes()

RECEIPTS_INGEST_SQL = f"SELECT {RECEIPT_COLS}, business_time FROM ({with_business_time('receipts')})"

RECEIPT_DATE_NORMALIZE_SQL = (
    f"SELECT id, date_time, CAST(business_time AS DATE) AS date FROM ({with_business_time('receipts')})"
)

ARRIVAL_DATE_FORMAT_SQL = "SELECT id, arrived_at, strftime(arrived_at, '%Y-%m-%d') AS arrival_day FROM receipts"

RECEIPT_COST_AND_SIZE_SQL = f"""
SELECT id, total_cost, discount, items_count, total_cost - total_cost * discount AS real_total_cost,
       {_order_size()} AS order_size
FROM receipts
"""

RECEIPTS_2022_PREPARED_SQL = f"WITH {PREPARED_CTES} SELECT * FROM prepared_receipts"
WEATHER_2022_PREPARED_SQL = f"WITH {PREPARED_CTES} SELECT * FROM prepared_weather"
PREPARED_ROW_COUNTS_SQL = f"""WITH {PREPARED_CTES}
SELECT (SELECT count(*) FROM prepared_receipts) AS receipts_rows,
       (SELECT count(*) FROM prepared_weather) AS weather_rows"""
RECEIPTS_WEATHER_JOIN_SQL = f"WITH {PREPARED_CTES} SELECT * FROM joined"
WARM_ENRICHED_RECEIPTS_SQL = f"WITH {PREPARED_CTES} SELECT * FROM warm"
ORDER_COUNTS_SQL = f"""WITH {PREPARED_CTES}
SELECT restaurant_franchise_id, date, order_size, count(receipt_id) AS order_count
FROM warm GROUP BY restaurant_franchise_id, date, order_size"""
DAILY_ORDER_STATS_SQL = f"WITH {PREPARED_CTES} SELECT * FROM labelled"
BATCH_ENRICHMENT_SQL = f"WITH {PREPARED_CTES} SELECT * FROM enriched"
STREAM_CONTRACT_PROJECTION_SQL = f"""WITH {PREPARED_CTES}
SELECT CAST(id AS VARCHAR) AS id, franchise_id, franchise_name, restaurant_franchise_id, country, city,
       lat, lng, date, avg_tmpr_c,
       CAST("Erroneous" AS INTEGER) AS erroneous_orders, CAST("Tiny" AS INTEGER) AS tiny_orders,
       CAST("Small" AS INTEGER) AS small_orders, CAST("Medium" AS INTEGER) AS medium_orders,
       CAST("Large" AS INTEGER) AS large_orders, most_popular_order_type, receipt_id, total_cost,
       discount, real_total_cost, items_count, order_size
FROM enriched"""
PROMOTION_FLAG_BATCH_SQL = f"""WITH {PREPARED_CTES}
SELECT *, coalesce(avg_tmpr_c > 25.0, false) AS promo_cold_drinks FROM enriched"""

STREAM_PROMOTION_SQL = f"""SELECT *, coalesce(avg_tmpr_c > 25.0, false) AS promo_cold_drinks
FROM ({STREAM_CONTRACT_PROJECTION_SQL})"""

CLEAN_BATCH_ENRICHMENT_SQL = f"""WITH {enrichment_ctes("(SELECT DISTINCT * FROM receipts)", clean_weather=True)}
SELECT * FROM enriched"""

_STATISTICS = '"Erroneous", {0}."Tiny", {0}."Small", {0}."Medium", {0}."Large", {0}.most_popular_order_type'
_BEFORE = enrichment_ctes(
    "(SELECT DISTINCT * FROM receipts WHERE arrived_at < TIMESTAMP '2022-12-01 00:00:00')", clean_weather=True
)
ENRICHED_CHANGES_EXPORT_SQL = f"""
SELECT CASE WHEN b.id IS NULL THEN 'added' ELSE 'changed' END AS change, n.*
FROM ({CLEAN_BATCH_ENRICHMENT_SQL}) n LEFT JOIN (WITH {_BEFORE} SELECT * FROM enriched) b ON n.id = b.id
WHERE b.id IS NULL
  OR (n.{_STATISTICS.format("n")}) IS DISTINCT FROM (b.{_STATISTICS.format("b")})"""
