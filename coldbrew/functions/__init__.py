"""Column expressions shared by the batch and streaming jobs."""

from coldbrew.functions.dates import (
    event_time,
    format_timestamp,
    lenient_date,
    lenient_timestamp,
    lenient_timestamp_as,
    normalize_date_text,
    strict_receipt_time,
    weather_date,
    with_lenient_time,
    year_prefix_filter,
)
from coldbrew.functions.geo import round_to_grid
from coldbrew.functions.money import (
    most_popular_order_type,
    order_size,
    promo_flag,
    real_total_cost,
)
from coldbrew.functions.text import tokens

__all__ = [
    "event_time",
    "format_timestamp",
    "lenient_date",
    "lenient_timestamp",
    "lenient_timestamp_as",
    "with_lenient_time",
    "normalize_date_text",
    "strict_receipt_time",
    "weather_date",
    "year_prefix_filter",
    "round_to_grid",
    "most_popular_order_type",
    "order_size",
    "promo_flag",
    "real_total_cost",
    "tokens",
]
