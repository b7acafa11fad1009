"""Data-quality jobs over the raw receipts and weather."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.operators import books, enrich, prepare, quality, stats
from coldbrew.plans.enrichment import warm_enriched_receipts
from coldbrew.session import fresh_dir
from coldbrew.sources import read_receipts, read_weather, write_parquet


def quarantined_receipts(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """The receipts the enrichment drops, with the first reason (lazy plan)."""
    weather = prepare.prepare_weather(read_weather(spark, tables_dir), year)
    return quality.quarantine(read_receipts(spark, tables_dir), weather, year)


def write_quarantine(spark: SparkSession, tables_dir: str, path: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """Write the quarantined receipts as their own Parquet table (replacing
    ``path``) and return the table as written."""
    write_parquet(quarantined_receipts(spark, tables_dir, year), path)
    return spark.read.parquet(path)


def receipt_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every receipt row the enrichment drops, with the first reason, written
    as its own table in a fresh work folder; returns the written table."""
    return write_quarantine(spark, tables_dir, f"{fresh_dir(spark, 'quarantine')}/table")


def weather_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with each known weather defect, all six problems listed."""
    return quality.weather_quality(read_weather(spark, tables_dir))


def weather_duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cell-days with more than one weather reading."""
    return quality.duplicate_readings(read_weather(spark, tables_dir))


def weather_cell_day_mean(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """One mean temperature per grid cell and day of the year."""
    return quality.cell_day_mean(prepare.prepare_weather(read_weather(spark, tables_dir), year))


def receipts_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each receipt record once."""
    return quality.dedup_receipts(read_receipts(spark, tables_dir))


def restaurant_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean master record per restaurant: names, position and activity."""
    return quality.restaurant_directory(receipts_dedup(spark, tables_dir))


def enrichment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and amounts per franchise and arrival month that the enrichment
    received, dropped and counted more than once."""
    return quality.reconciliation(read_receipts(spark, tables_dir), warm_enriched_receipts(spark, tables_dir))


def franchise_month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each franchise's monthly books: receipts and net amounts that entered and
    left them in each book month."""
    return books.month_close(read_receipts(spark, tables_dir))


def latest_receipt_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each receipt number's most recently arrived version, computed at once."""
    return quality.latest_versions(read_receipts(spark, tables_dir))


def receipt_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt numbers carried by more than one distinct record."""
    return quality.version_conflicts(read_receipts(spark, tables_dir))


def discount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose discount is not a fraction between 0 and 1."""
    return quality.discount_anomalies(read_receipts(spark, tables_dir))


def lenient_date_rollovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts dated only thanks to the lenient reading."""
    return quality.lenient_rollovers(read_receipts(spark, tables_dir))


def restaurant_location_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants whose receipts spread over several grid cells."""
    return quality.location_drift(read_receipts(spark, tables_dir))


def late_receipts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and early arrivals per arrival day."""
    return quality.late_arrivals(read_receipts(spark, tables_dir))


def weather_coverage_by_restaurant(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """Per restaurant, how many receipts and days find a weather reading."""
    return quality.weather_coverage(
        prepare.prepare_receipts(read_receipts(spark, tables_dir), year),
        prepare.prepare_weather(read_weather(spark, tables_dir), year),
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh work folder, so that it is computed once and its size is known."""
    path = fresh_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_enrichment(receipts: DataFrame, weather: DataFrame, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """The enrichment over cleaned inputs: each record once, one mean
    temperature per cell-day (lazy plan)."""
    prepared = prepare.prepare_receipts(quality.dedup_receipts(receipts), year)
    means = quality.cell_day_mean(prepare.prepare_weather(weather, year)).select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("wthr_date"),
        "lat",
        "lng",
        "avg_tmpr_c",
        "date",
    )
    return stats.enrich_with_stats(enrich.warm_enriched(prepared, means), fresh_dir(receipts.sparkSession, "clean-stats"))


def clean_enriched_receipts(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """:func:`clean_enrichment` over a folder of Parquet tables."""
    return clean_enrichment(read_receipts(spark, tables_dir), read_weather(spark, tables_dir), year)


def clean_batch_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment over each receipt record once and one mean temperature
    per cell-day, written as Parquet; returns the written table."""
    path = f"{fresh_dir(spark, 'clean-enrichment')}/table"
    write_parquet(clean_enriched_receipts(spark, tables_dir), path)
    return spark.read.parquet(path)


# --- latest versions kept by merging arrivals into a target ---------------------------------


def _latest_version_dirs(spark: SparkSession, target_root: str) -> int | None:
    """The newest complete version, from the file listing (no job runs)."""
    try:
        files = spark.read.parquet(f"{target_root}/table").inputFiles()
    except Exception as exc:  # no version written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    found = [re.search(r"/version=(\d+)/", f) for f in files]
    versions = [int(m.group(1)) for m in found if m]
    return max(versions) if versions else None


def merge_into_latest_versions(spark: SparkSession, arrived: DataFrame, target_root: str) -> int:
    """Upsert newly arrived receipts into the latest-version table at
    ``target_root`` by ``receipt_id``; returns the new version number.

    Every merge writes a new version folder (table and its ``(receipt_id,
    id)`` pairs) next to the previous ones and never rewrites them, so a
    failed merge leaves the previous version intact and readers always see
    a complete version.
    """
    current_version = _latest_version_dirs(spark, target_root)
    if current_version is None:
        table, ids = quality.latest_versions(arrived), quality.version_ids(arrived)
        version = 0
    else:
        current = read_latest_versions(spark, target_root)
        current_ids = spark.read.parquet(f"{target_root}/ids").where(F.col("version") == current_version)
        arrived = _stored(arrived, "arrived")
        table, ids = quality.merge_latest_versions(current, current_ids, arrived)
        version = current_version + 1
    ids.write.mode("overwrite").parquet(f"{target_root}/ids/version={version}")
    table.write.mode("overwrite").parquet(f"{target_root}/table/version={version}")
    return version


def read_latest_versions(spark: SparkSession, target_root: str) -> DataFrame:
    """The latest-version table as of the newest complete merge."""
    version = _latest_version_dirs(spark, target_root)
    return spark.read.parquet(f"{target_root}/table/version={version}").select(*quality.LATEST_VERSION_COLUMNS)


def upsert_latest_versions(
    spark: SparkSession, tables_dir: str, target_root: str, daily_merges: int = 1
) -> DataFrame:
    """Load all receipts that arrived before the last ``daily_merges``
    arrival days in one merge, then merge the remaining days one at a time."""
    receipts = read_receipts(spark, tables_dir)
    arrival = F.to_date("arrived_at")
    days = [r.d for r in receipts.select(arrival.alias("d")).distinct().orderBy("d").collect()]
    if not days:
        return quality.latest_versions(receipts)
    cut = days[-daily_merges] if len(days) > daily_merges else days[0]
    merge_into_latest_versions(spark, receipts.where(arrival < F.lit(cut)), target_root)
    for day in [d for d in days if d >= cut]:
        merge_into_latest_versions(spark, receipts.where(arrival == F.lit(day)), target_root)
    return read_latest_versions(spark, target_root)


def receipts_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each receipt number's most recently arrived version, kept by merging
    the arrivals into a target table in arrival order."""
    return upsert_latest_versions(spark, tables_dir, fresh_dir(spark, "latest-versions"))
