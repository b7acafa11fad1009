"""Incremental enrichment: merge each arrival day's receipts into the table.

The table is a folder of segments, one per run, ``segments/arrival_day=<day>/run=<run>``,
with a small key index per segment, ``index/arrival_day=<day>`` (one row per
restaurant-day the segment holds).  A run for day D enriches the receipts
that arrived on D, finds the restaurant-days they touch, takes the current
rows of exactly those restaurant-days from earlier segments, recomputes
their statistics together with the new rows, and writes the result as
segment D, then its index.  The current table holds, for every
restaurant-day, the rows of the latest indexed segment that contains it;
rows of untouched restaurant-days stay in the segments that wrote them and
are never rewritten.  Finding the latest segment per restaurant-day reads
only the index, never the rows.

Repeating the run for D reads only segments before D, writes a new segment
with the same rows and then points the index to it, so it is idempotent and
a run that fails while writing changes nothing.  A segment counts once its
index is written; after a failure there, the next run redoes the day whose
index is missing.
"""

from __future__ import annotations

import datetime
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.operators import enrich, prepare, stats
from coldbrew.plans.enrichment import enriched_receipts
from coldbrew.session import fresh_dir
from coldbrew.sources import read_receipts, read_weather

SEGMENT = "arrival_day"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def current_table(spark: SparkSession, table_root: str, before: datetime.date | None = None) -> DataFrame | None:
    """The table as left by the runs (only those before ``before`` if given):
    for every restaurant-day, the rows of the latest indexed segment holding it."""
    index = _read(spark, f"{table_root}/index")
    segments = _read(spark, f"{table_root}/segments")
    if index is None or segments is None:
        return None
    if before is not None:
        index = index.where(F.col(SEGMENT) < F.lit(before))
    latest = index.groupBy("__rid", "__day").agg(F.max(F.struct(SEGMENT, "__run")).alias("__latest"))
    rows = segments.join(
        latest,
        segments["restaurant_franchise_id"].eqNullSafe(latest["__rid"])
        & (segments["date"] == latest["__day"])
        & (segments[SEGMENT] == latest["__latest"][SEGMENT])
        & (segments["run"] == latest["__latest"]["__run"]),
        "inner",
    )
    return rows.select(*schemas.ENRICHED_COLUMNS)


def last_committed_day(spark: SparkSession, table_root: str) -> datetime.date | None:
    """The latest arrival day whose segment is indexed, from the file
    listing of the index (no job runs)."""
    index = _read(spark, f"{table_root}/index")
    if index is None:
        return None
    days = [re.search(rf"/{SEGMENT}=(\d{{4}}-\d{{2}}-\d{{2}})/", f) for f in index.inputFiles()]
    found = [datetime.date.fromisoformat(m.group(1)) for m in days if m]
    return max(found) if found else None


def weather_of_days(receipts: DataFrame, weather: DataFrame, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """The prepared readings of the days on which prepared ``receipts`` fall.

    A day's arrivals fall on few days, so a merge doesn't send the readings of a
    whole year to every task.
    """
    days = [row.date for row in receipts.select("date").where("date is not null").distinct().collect()]
    return prepare.prepare_weather(weather, year).where(F.col("date").isin(days))


def merge_arrival_day(
    spark: SparkSession,
    tables_dir: str,
    table_root: str,
    first_day: datetime.date,
    last_day: datetime.date | None = None,
    year: int = schemas.DEFAULT_YEAR,
) -> None:
    """Apply the receipts that arrived on ``first_day`` (through ``last_day``
    for an initial load) as one segment named after ``last_day``."""
    last_day = last_day or first_day
    arrived = read_receipts(spark, tables_dir).where(
        F.to_date("arrived_at").between(F.lit(first_day), F.lit(last_day))
    )
    receipts = prepare.prepare_receipts(arrived, year)
    new_rows = enrich.warm_enriched(receipts, weather_of_days(receipts, read_weather(spark, tables_dir), year))
    touched = new_rows.select(
        F.col("restaurant_franchise_id").alias("__rid"), F.col("date").alias("__day")
    ).distinct()
    previous = current_table(spark, table_root, before=first_day)
    merged = new_rows
    if previous is not None:
        kept = previous.join(
            touched,
            previous["restaurant_franchise_id"].eqNullSafe(touched["__rid"])
            & (previous["date"] == touched["__day"]),
            "left_semi",
        ).select(*schemas.WARM_ENRICHED_COLUMNS)
        merged = kept.unionByName(new_rows)
    segment = stats.enrich_with_stats(merged, fresh_dir(spark, "incremental-stats"))
    name = f"{SEGMENT}={last_day.isoformat()}"
    run = f"r-{uuid.uuid4().hex}"
    segment.write.parquet(f"{table_root}/segments/{name}/run={run}")
    written = spark.read.parquet(f"{table_root}/segments/{name}/run={run}")
    keys = written.select(
        F.col("restaurant_franchise_id").alias("__rid"), F.col("date").alias("__day"), F.lit(run).alias("__run")
    )
    keys.distinct().write.mode("overwrite").parquet(f"{table_root}/index/{name}")


def arrival_days(spark: SparkSession, tables_dir: str) -> list[datetime.date]:
    """The calendar days of arrival, in order (one small aggregate)."""
    days = read_receipts(spark, tables_dir).select(F.to_date("arrived_at").alias("d")).distinct()
    return [r.d for r in days.orderBy("d").collect()]


def run_incremental(
    spark: SparkSession,
    tables_dir: str,
    table_root: str,
    days: list[datetime.date] | None = None,
    initial_through: datetime.date | None = None,
) -> DataFrame:
    """Apply arrival days one run each, resuming after the last committed one.

    ``initial_through`` loads every arrival day up to it in one first run
    (a backfill); the days after it are merged one per run.
    """
    days = days if days is not None else arrival_days(spark, tables_dir)
    done = last_committed_day(spark, table_root)
    if done is None and initial_through is not None and days and initial_through >= days[0]:
        merge_arrival_day(spark, tables_dir, table_root, days[0], initial_through)
        done = initial_through
    for day in days:
        if done is not None and day <= done:
            continue
        merge_arrival_day(spark, tables_dir, table_root, day)
    return current_table(spark, table_root)


def incremental_enrichment_by_day(spark: SparkSession, tables_dir: str, daily_runs: int = 7) -> DataFrame:
    """Backfill all but the last ``daily_runs`` arrival days in one run, then
    merge the remaining days one run each, repeat the last day's run
    (idempotent) and return the current table."""
    root = f"{fresh_dir(spark, 'incremental')}/table"
    days = arrival_days(spark, tables_dir)
    initial = days[-daily_runs - 1] if len(days) > daily_runs else None
    run_incremental(spark, tables_dir, root, days, initial_through=initial)
    if days:
        merge_arrival_day(spark, tables_dir, root, days[-1])
    current = current_table(spark, root)
    return enriched_receipts(spark, tables_dir) if current is None else current


