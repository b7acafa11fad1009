"""The packaged receipt application and its promotion-stream queries.

``run_receipt_app`` is the entry point a deployment runs: the batch
enrichment writes Parquet and the CSV export, and only after both writes
finish does the promotion stream start on the export folder, in the same
session.  The stream sees only the exported files.  Failures in either stage
propagate.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coldbrew import schemas
from coldbrew.plans.enrichment import EnrichmentRun, run_batch_enrichment
from coldbrew.session import fresh_dir
from coldbrew.streaming.promotion import (
    read_file_batches,
    read_promotion_output,
    start_file_batches,
    start_promotion,
)
from coldbrew.streaming.sinks import drain

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppLayout:
    """Folders of one deployment of the application."""

    root: str

    @property
    def parquet(self) -> str:
        return f"{self.root}/enriched_parquet"

    @property
    def export(self) -> str:
        return f"{self.root}/stream_input"

    @property
    def output(self) -> str:
        return f"{self.root}/streaming_output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def run_receipt_app(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    year: int = schemas.DEFAULT_YEAR,
    until_drained: bool = False,
) -> tuple[EnrichmentRun, StreamingQuery]:
    """Run the batch enrichment, then start the promotion stream on its export.

    With ``until_drained`` the stream stops once every exported file is
    consumed; otherwise it keeps running (call ``awaitTermination``).
    """
    layout = AppLayout(root)
    run = run_batch_enrichment(spark, tables_dir, layout.parquet, layout.export, year=year)
    log.info("batch done: %d receipts, %d weather rows prepared", run.receipts_rows, run.weather_rows)
    query = start_promotion(
        spark, layout.export, layout.output, layout.checkpoint, available_now=until_drained
    )
    if until_drained:
        drain(query)
    return run, query


def receipt_app_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application drained once in a fresh work folder: the stream output."""
    root = fresh_dir(spark, "receipt-app")
    run_receipt_app(spark, tables_dir, root, until_drained=True)
    return read_promotion_output(spark, AppLayout(root).output)


def stream_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promotion stream over a fresh export, drained: one output row per
    exported row, flagged above 25 °C."""
    return receipt_app_run(spark, tables_dir)


def _committed_batches(query: StreamingQuery) -> int:
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def restart_promotion(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    stop_after_batches: int = 1,
    timeout_s: float = 300.0,
) -> int:
    """Run the stream until ``stop_after_batches`` micro-batches with input are
    committed, stop it, restart it on the same checkpoint and drain it, then
    restart once more with no new files.  Returns the rows the last restart
    read (0 when the checkpoint works)."""
    first = start_promotion(spark, export_dir, output_dir, checkpoint_dir, processing_time="1 second")
    deadline = time.monotonic() + timeout_s
    while _committed_batches(first) < stop_after_batches and first.isActive:
        if time.monotonic() > deadline:
            first.stop()
            raise TimeoutError("promotion stream made no progress")
        time.sleep(0.2)
    first.stop()
    if first.exception() is not None:
        raise first.exception()
    drain(start_promotion(spark, export_dir, output_dir, checkpoint_dir, available_now=True))
    again = drain(start_promotion(spark, export_dir, output_dir, checkpoint_dir, available_now=True))
    return sum(p.get("numInputRows", 0) for p in again.recentProgress)


def stream_promotion_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the promotion stream midway, restart it on its checkpoint and
    return the output, which holds every exported row exactly once."""
    layout = AppLayout(fresh_dir(spark, "promotion-restart"))
    run_batch_enrichment(spark, tables_dir, layout.parquet, layout.export)
    extra = restart_promotion(spark, layout.export, layout.output, layout.checkpoint)
    if extra:
        raise RuntimeError(f"restart without new files read {extra} rows")
    return read_promotion_output(spark, layout.output)


def stream_file_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume a fresh export one file per micro-batch and report each batch."""
    layout = AppLayout(fresh_dir(spark, "file-batches"))
    run_batch_enrichment(spark, tables_dir, layout.parquet, layout.export)
    drain(start_file_batches(spark, layout.export, f"{layout.root}/report", layout.checkpoint))
    return read_file_batches(spark, f"{layout.root}/report")
