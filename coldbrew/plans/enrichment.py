"""The batch enrichment job and the queries over its intermediate tables.

Flow: read receipts and weather -> keep the year by text and add dates ->
round positions to the 0.01-degree grid -> report the prepared row counts ->
join by cell and day -> keep days above freezing -> net cost and size class
-> per restaurant-day class counts and label -> attach them to every row ->
write Parquet and export the 22-column CSV that the promotion stream reads.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldbrew import schemas
from coldbrew.operators import enrich, prepare, stats
from coldbrew.session import fresh_dir
from coldbrew.sources import (
    export_stored,
    read_csv_declared,
    read_export,
    read_receipts,
    read_weather,
    write_bucketed,
    write_parquet,
)

log = logging.getLogger(__name__)


# --- building blocks over the input folder -------------------------------------------------


def receipts_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw receipt, checked against the declared schema, plus its
    leniently read ``business_time``."""
    return prepare.with_business_time(read_receipts(spark, tables_dir))


def receipt_date_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each receipt's ``date_time`` text as a calendar date, read leniently."""
    return prepare.normalize_receipt_dates(read_receipts(spark, tables_dir))


def arrival_date_format(spark: SparkSession, tables_dir: str, pattern: str = schemas.OUTPUT_DATE_FORMAT) -> DataFrame:
    """Each receipt's arrival time written as day text with ``pattern``."""
    return prepare.arrival_day(read_receipts(spark, tables_dir), pattern)


def receipt_cost_and_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net cost after discount and size class of every receipt row."""
    return enrich.cost_and_size(read_receipts(spark, tables_dir))


def receipts_2022_prepared(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """Receipts of the year by their text, on the weather grid, with their date."""
    return prepare.prepare_receipts(read_receipts(spark, tables_dir), year)


def weather_2022_prepared(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """Weather readings of the year, on the grid, with their parsed day."""
    return prepare.prepare_weather(read_weather(spark, tables_dir), year)


def prepared_row_counts(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """How many receipts and weather rows survive the preparation."""
    return prepare.prepared_row_counts(
        receipts_2022_prepared(spark, tables_dir, year),
        weather_2022_prepared(spark, tables_dir, year),
    )


def receipts_weather_join(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """Every prepared receipt paired with every reading of its cell and day."""
    return enrich.join_weather(
        receipts_2022_prepared(spark, tables_dir, year),
        weather_2022_prepared(spark, tables_dir, year),
    )


def warm_enriched_receipts(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """Net cost, size class and temperature of each receipt on days above freezing."""
    return enrich.warm_enriched(
        receipts_2022_prepared(spark, tables_dir, year),
        weather_2022_prepared(spark, tables_dir, year),
    )


def order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per restaurant, day and size class among warm-day receipts."""
    return stats.order_counts(warm_enriched_receipts(spark, tables_dir))


def daily_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant and day, the size-class counts and the largest class present."""
    return stats.daily_order_stats(warm_enriched_receipts(spark, tables_dir))


def enriched_receipts(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """The 25-column enrichment result.  The restaurant-day statistics are
    staged first in the session's work folder (see
    :func:`coldbrew.operators.stats.enrich_with_stats`); the rows stay lazy."""
    return stats.enrich_with_stats(
        warm_enriched_receipts(spark, tables_dir, year), fresh_dir(spark, "daily-stats")
    )


def stream_contract_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment result projected by name onto the 22-column stream layout."""
    return enrich.to_stream_contract(enriched_receipts(spark, tables_dir))


def promotion_flag_batch(spark: SparkSession, tables_dir: str, threshold: float = schemas.PROMO_TEMPERATURE_C) -> DataFrame:
    """The enrichment result with the cold-drinks flag, on the batch table."""
    return enrich.with_promo_flag(enriched_receipts(spark, tables_dir), threshold)


# --- the batch job with its writes ----------------------------------------------------------


@dataclass(frozen=True)
class EnrichmentRun:
    """Outcome of :func:`run_batch_enrichment`."""

    receipts_rows: int
    weather_rows: int
    parquet_path: str
    csv_path: str


def run_batch_enrichment(spark: SparkSession, tables_dir: str, parquet_path: str, csv_path: str, **options) -> EnrichmentRun:
    """:func:`write_enrichment` over a folder of Parquet tables."""
    return write_enrichment(read_receipts(spark, tables_dir), read_weather(spark, tables_dir), parquet_path, csv_path, **options)


def run_csv_enrichment(
    spark: SparkSession, receipts_path: str, weather_path: str, parquet_path: str, csv_path: str, **options
) -> EnrichmentRun:
    """:func:`write_enrichment` over headered CSV files of receipts and weather."""
    receipts = read_csv_declared(spark, receipts_path, schemas.RECEIPTS)
    weather = read_csv_declared(spark, weather_path, schemas.WEATHER)
    return write_enrichment(receipts, weather, parquet_path, csv_path, **options)


def write_enrichment(
    raw_receipts: DataFrame,
    raw_weather: DataFrame,
    parquet_path: str,
    csv_path: str,
    year: int = schemas.DEFAULT_YEAR,
    parquet_files: int | None = None,
    csv_files: int = 8,
    staging_dir: str | None = None,
) -> EnrichmentRun:
    """Run the whole batch job over raw receipts and weather.

    1. Compute the restaurant-day statistics and stage them in
       ``staging_dir`` (default: a fresh work folder), and count the prepared
       receipts and weather rows.
    2. Write the 25-column result as Parquet, replacing ``parquet_path``;
       ``parquet_files`` forces a file count (one extra shuffle), by default
       the plan's own partitioning decides.
    3. Export the 22-column stream layout as headered CSV into at most
       ``csv_files`` files, replacing ``csv_path``.  The export reads the
       Parquet just written, so the lineage is cut at a durable, shared table.

    Failures propagate.
    """
    spark = raw_receipts.sparkSession
    receipts = prepare.prepare_receipts(raw_receipts, year)
    weather = prepare.prepare_weather(raw_weather, year)
    staging_dir = staging_dir or fresh_dir(spark, "daily-stats")
    warm = enrich.warm_enriched(receipts, weather)
    stats.daily_order_stats(warm).write.mode("overwrite").parquet(staging_dir)
    receipts_rows, weather_rows = receipts.count(), weather.count()
    log.info("prepared receipts: %d rows, weather: %d rows", receipts_rows, weather_rows)

    result = stats.attach_daily_stats(warm, spark.read.parquet(staging_dir))
    write_parquet(result, parquet_path, parquet_files)
    written = spark.read.parquet(parquet_path)
    export_stored(enrich.to_stream_contract(written), csv_path, csv_files)
    return EnrichmentRun(receipts_rows, weather_rows, parquet_path, csv_path)


def batch_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch enrichment: each 2022 receipt with its cell's daily weather
    above freezing, net cost, size class and restaurant-day statistics,
    written as Parquet and exported as CSV in a fresh work folder; returns
    the written table."""
    root = fresh_dir(spark, "batch-enrichment")
    run = run_batch_enrichment(spark, tables_dir, f"{root}/parquet", f"{root}/csv")
    return spark.read.parquet(run.parquet_path)


def enriched_parquet_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25-column enrichment written as Parquet without partition
    directories, replacing the target; returns the table read back."""
    path = f"{fresh_dir(spark, 'enriched-parquet')}/table"
    write_parquet(enriched_receipts(spark, tables_dir), path)
    return spark.read.parquet(path)


def enriched_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment exported as headered CSV in the 22-column stream layout,
    at most 8 files, replacing the target; returns the folder read back
    under the declared schema."""
    root = fresh_dir(spark, "enriched-csv")
    write_parquet(stream_contract_projection(spark, tables_dir), f"{root}/table")
    export_stored(spark.read.parquet(f"{root}/table"), f"{root}/export", 8)
    return read_export(spark, f"{root}/export", schemas.STREAM_CONTRACT)


def enrich_bucketed(warm: DataFrame, path: str, buckets: int) -> DataFrame:
    """The 25-column enrichment of ``warm`` rows by way of a table at ``path``
    laid out by restaurant and day.

    The rows are shuffled once, when the table is written.  The statistics and
    their join to the rows then read matching buckets, and so do later joins to
    other tables of this layout.
    """
    table = write_bucketed(warm, f"warm_receipts_{uuid.uuid4().hex}", path, schemas.DAY_KEYS, buckets)
    return stats.attach_daily_stats(table, stats.daily_order_stats(table))


def bucketed_enrichment(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """The enrichment from a table laid out by restaurant and day, by default
    in as many buckets as the session has shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return enrich_bucketed(warm_enriched_receipts(spark, tables_dir), fresh_dir(spark, "warm-receipts"), buckets)
