"""Preparation of the raw inputs: year filters, dates and grid positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.functions import (
    format_timestamp,
    round_to_grid,
    weather_date,
    with_lenient_time,
    year_prefix_filter,
)


def with_business_time(receipts: DataFrame) -> DataFrame:
    """All receipt rows, unchanged, plus ``business_time``: ``date_time`` read
    leniently as a local time without zone (NULL when unreadable)."""
    return with_lenient_time(receipts, "date_time", timestamp="business_time")


def normalize_receipt_dates(receipts: DataFrame) -> DataFrame:
    """``id, date_time, date`` for every receipt row, ``date`` read leniently."""
    return with_lenient_time(receipts.select("id", "date_time"), "date_time", date="date")


def arrival_day(receipts: DataFrame, pattern: str = schemas.OUTPUT_DATE_FORMAT) -> DataFrame:
    """``id, arrived_at, arrival_day``: the arrival time written with ``pattern``."""
    return receipts.select(
        "id", "arrived_at", format_timestamp("arrived_at", pattern).alias("arrival_day")
    )


def prepare_receipts(receipts: DataFrame, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """Receipts whose ``date_time`` text begins with ``'<year>-'``, positions
    rounded to the weather grid, plus their lenient calendar ``date``.

    The prefix test is a ``StartsWith`` predicate, which Parquet evaluates
    during the scan.  Rows whose date reads as NULL or rolls into the next
    year are kept, as the text filter defines the year.
    """
    kept = receipts.where(F.col("date_time").startswith(f"{year}-"))
    rounded = kept.select(
        *[
            round_to_grid(c).alias(c) if c in ("lat", "lng") else F.col(c)
            for c in schemas.RECEIPT_COLUMNS
        ]
    )
    return with_lenient_time(rounded, "date_time", date="date")


def prepare_weather(weather: DataFrame, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """Readings whose ``wthr_date`` in decimal begins with ``year``, positions
    rounded to the grid, plus the parsed ``date`` (NULL if not a valid
    eight-digit ``yyyyMMdd``)."""
    kept = weather.where(year_prefix_filter("wthr_date", year))
    return kept.select(
        "wthr_date",
        round_to_grid("lat").alias("lat"),
        round_to_grid("lng").alias("lng"),
        "avg_tmpr_c",
        weather_date("wthr_date").alias("date"),
    )


def prepared_row_counts(prepared_receipts: DataFrame, prepared_weather: DataFrame) -> DataFrame:
    """One row: ``receipts_rows`` and ``weather_rows`` of the prepared inputs.

    Both counts come from one aggregate over the union of the two sides, each
    row tagged with its side; no join is needed and only partial counts are
    shuffled.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tagged = prepared_receipts.select(one.alias("r"), zero.alias("w")).unionByName(
        prepared_weather.select(zero.alias("r"), one.alias("w"))
    )
    return tagged.agg(
        F.coalesce(F.sum("r"), F.lit(0).cast("long")).alias("receipts_rows"),
        F.coalesce(F.sum("w"), F.lit(0).cast("long")).alias("weather_rows"),
    )
