"""Declared schemas, column names and fixed class labels."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw receipt records as restaurants export them (14 columns).
RECEIPTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("franchise_id", T.StringType()),
        T.StructField("franchise_name", T.StringType()),
        T.StructField("restaurant_franchise_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("receipt_id", T.StringType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("items_count", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)
RECEIPT_COLUMNS = [f.name for f in RECEIPTS.fields]

# Daily weather readings of one station.
WEATHER = T.StructType(
    [
        T.StructField("wthr_date", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
    ]
)
WEATHER_COLUMNS = [f.name for f in WEATHER.fields]

# Lines received from a text socket.
TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

# Order-size class labels, from smallest to largest.
ERRONEOUS, TINY, SMALL, MEDIUM, LARGE = "Erroneous", "Tiny", "Small", "Medium", "Large"
SIZE_CLASSES = [ERRONEOUS, TINY, SMALL, MEDIUM, LARGE]
# Precedence of the "most popular" label: the largest class present wins.
POPULARITY_PRECEDENCE = [LARGE, MEDIUM, SMALL, TINY]

# Keys of the restaurant-day statistics and of the weather join.
DAY_KEYS = ["restaurant_franchise_id", "date"]
CELL_DAY_KEYS = ["date", "lat", "lng"]

# Enriched receipts: the receipt columns, then weather, money and size.
WARM_ENRICHED_COLUMNS = RECEIPT_COLUMNS + [
    "date",
    "wthr_date",
    "avg_tmpr_c",
    "real_total_cost",
    "order_size",
]
# The batch result: enriched receipts followed by their day's statistics.
ENRICHED_COLUMNS = WARM_ENRICHED_COLUMNS + SIZE_CLASSES + ["most_popular_order_type"]

# Types of the enriched rows and of the per restaurant-day class counts.
WARM_ENRICHED = T.StructType(
    RECEIPTS.fields
    + [
        T.StructField("date", T.DateType()),
        T.StructField("wthr_date", T.IntegerType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("real_total_cost", T.DoubleType()),
        T.StructField("order_size", T.StringType()),
    ]
)
DAILY_COUNTS = T.StructType(
    [T.StructField("restaurant_franchise_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in SIZE_CLASSES]
)

# The 22-column layout that the promotion stream reads, by name and type.
STREAM_CONTRACT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("franchise_id", T.StringType()),
        T.StructField("franchise_name", T.StringType()),
        T.StructField("restaurant_franchise_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("erroneous_orders", T.IntegerType()),
        T.StructField("tiny_orders", T.IntegerType()),
        T.StructField("small_orders", T.IntegerType()),
        T.StructField("medium_orders", T.IntegerType()),
        T.StructField("large_orders", T.IntegerType()),
        T.StructField("most_popular_order_type", T.StringType()),
        T.StructField("receipt_id", T.StringType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("real_total_cost", T.DoubleType()),
        T.StructField("items_count", T.IntegerType()),
        T.StructField("order_size", T.StringType()),
    ]
)
# Stream column that carries each size-class count.
CONTRACT_COUNT_COLUMNS = {
    ERRONEOUS: "erroneous_orders",
    TINY: "tiny_orders",
    SMALL: "small_orders",
    MEDIUM: "medium_orders",
    LARGE: "large_orders",
}

# Thresholds of the enrichment, in degrees Celsius (both exclusive).
MIN_TEMPERATURE_C = 0.0
PROMO_TEMPERATURE_C = 25.0
# The year the batch job keeps, and the grid resolution in decimals.
DEFAULT_YEAR = 2022
GRID_DECIMALS = 2
# Default date formats: receipts' business time, weather day, output day.
RECEIPT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WEATHER_DATE_FORMAT = "yyyyMMdd"
OUTPUT_DATE_FORMAT = "yyyy-MM-dd"
