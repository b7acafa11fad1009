"""Streaming queries over the input tables, each drained once into a fresh
work folder and returned as the batch table its sink holds.

In production the same ``start_*`` functions run until stopped, with the
receipts or lines folder as an ever-growing source; here each source is the
table as it is, read through the file stream source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldbrew import schemas
from coldbrew.operators import prepare
from coldbrew.session import fresh_dir
from coldbrew.sources import read_weather, table_path
from coldbrew.streaming import receipts as rs
from coldbrew.streaming import words as ws
from coldbrew.streaming.notices import read_notices, start_notices
from coldbrew.streaming.sinks import drain, read_table_stream


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, table_path(tables_dir, "text_lines"), schemas.TEXT_LINES)


def _receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, table_path(tables_dir, "receipts"), schemas.RECEIPTS)


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.prepare_weather(read_weather(spark, tables_dir))


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per one-second batch of the line stream."""
    root = fresh_dir(spark, "word-count")
    drain(ws.start_word_count(_lines(spark, tables_dir), f"{root}/out", f"{root}/ck", available_now=True))
    return ws.read_word_count(spark, f"{root}/out")


def stream_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals over the whole line stream."""
    root = fresh_dir(spark, "word-totals")
    drain(ws.start_word_totals(_lines(spark, tables_dir), f"{root}/out", f"{root}/ck", available_now=True))
    return ws.read_word_totals(spark, f"{root}/out")


def stream_receipt_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts enriched as they arrive, with current restaurant-day statistics."""
    root = fresh_dir(spark, "receipt-enrichment")
    drain(
        rs.start_enrichment(
            _receipts(spark, tables_dir), lambda: _weather(spark, tables_dir), f"{root}/out", f"{root}/ck",
            available_now=True,
        )
    )
    return rs.read_enrichment(spark, f"{root}/out")


def stream_daily_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant-day class counts and label as a running streaming aggregate."""
    root = fresh_dir(spark, "daily-stats")
    drain(
        rs.start_daily_stats(
            _receipts(spark, tables_dir), _weather(spark, tables_dir), f"{root}/out", f"{root}/ck",
            available_now=True,
        )
    )
    return rs.read_daily_stats(spark, f"{root}/out")


def stream_receipt_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each receipt record passed on once from the stream."""
    root = fresh_dir(spark, "receipt-dedup")
    drain(rs.start_dedup(_receipts(spark, tables_dir), f"{root}/out", f"{root}/ck", available_now=True))
    return spark.read.schema(schemas.RECEIPTS).parquet(f"{root}/out")


def stream_late_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts arriving more than a day late, routed to their own sink."""
    root = fresh_dir(spark, "late-receipts")
    drain(rs.start_late_receipts(_receipts(spark, tables_dir), f"{root}/out", f"{root}/ck", available_now=True))
    return spark.read.parquet(f"{root}/out")


def stream_receipt_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts the enrichment cannot use, diverted with a reason as they stream in."""
    root = fresh_dir(spark, "receipt-quarantine")
    drain(
        rs.start_quarantine(
            _receipts(spark, tables_dir), lambda: _weather(spark, tables_dir), f"{root}/out", f"{root}/ck",
            available_now=True,
        )
    )
    return spark.read.parquet(f"{root}/out/quarantine").drop("batch_id")


def stream_hourly_receipts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts per restaurant and business hour, closed after the lateness allowance."""
    root = fresh_dir(spark, "hourly-receipts")
    drain(rs.start_hourly_counts(_receipts(spark, tables_dir), f"{root}/out", f"{root}/ck", available_now=True))
    return spark.read.schema(rs.HOURLY).parquet(f"{root}/out")


def stream_promo_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One promotion notice per restaurant and day above 25 °C, sent with the
    day's first receipt."""
    root = fresh_dir(spark, "promo-notices")
    drain(start_notices(_receipts(spark, tables_dir), lambda: read_weather(spark, tables_dir), root, available_now=True))
    return read_notices(spark, root)


def stream_late_weather_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment with receipts and weather both read as streams."""
    root = fresh_dir(spark, "late-weather")
    weather = read_table_stream(spark, table_path(tables_dir, "weather"), schemas.WEATHER)
    drain(rs.start_late_weather_enrichment(_receipts(spark, tables_dir), weather, f"{root}/out", f"{root}/ck", available_now=True))
    return rs.read_enrichment(spark, f"{root}/out")
