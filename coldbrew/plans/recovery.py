"""Jobs that recover receipts which the enrichment loses, and busy periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldbrew import schemas
from coldbrew.operators import prepare, quality
from coldbrew.operators.periods import busy_periods
from coldbrew.operators.repair import RECOVERED_COLUMNS, repair
from coldbrew.operators.stations import enrich_from_nearest
from coldbrew.session import fresh_dir
from coldbrew.sources import read_receipts, read_weather, write_parquet


def nearest_station_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment with the nearest station's reading instead of the grid
    cell's, so that receipts near a cell's edge keep their weather; returns the
    table as written in a fresh work folder."""
    path = f"{fresh_dir(spark, 'nearest-station')}/table"
    write_parquet(enrich_from_nearest(read_receipts(spark, tables_dir), read_weather(spark, tables_dir)), path)
    return spark.read.parquet(path)


def write_repaired(spark: SparkSession, tables_dir: str, root: str, year: int = schemas.DEFAULT_YEAR) -> tuple[str, str]:
    """Repair the quarantined receipts; returns the folders, under ``root``, of
    the recovered rows and of those that stay in quarantine as received."""
    receipts, weather = read_receipts(spark, tables_dir), prepare.prepare_weather(read_weather(spark, tables_dir), year)
    repaired = repair(quality.quarantine(receipts, weather, year), receipts, quality.cell_day_mean(weather), year=year)
    write_parquet(repaired, f"{root}/repaired")
    repaired = spark.read.parquet(f"{root}/repaired")
    recovered, quarantine = f"{root}/recovered", f"{root}/quarantine"
    write_parquet(repaired.where("recovered").select(*RECOVERED_COLUMNS), recovered)
    received = [f"received.{name}" if name in ("lat", "lng") else name for name in schemas.RECEIPT_COLUMNS]
    write_parquet(repaired.where("not recovered").select(*received, "reason"), quarantine)
    return recovered, quarantine


def repaired_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts dropped for an unusual date, a missing position or a missing
    reading, enriched after all."""
    recovered, _ = write_repaired(spark, tables_dir, fresh_dir(spark, "repaired"))
    return spark.read.parquet(recovered)


def restaurant_busy_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restaurant's runs of receipts less than 15 minutes apart."""
    return busy_periods(read_receipts(spark, tables_dir))
