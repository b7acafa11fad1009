"""Incremental merges by arrival day equal a full rebuild after every run."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coldbrew.plans import enrichment
from coldbrew.plans import incremental as inc
from tests.fixtures import RECEIPTS, write_tables
from tests.helpers import assert_same_rows, rows_of_spark

DAYS = sorted({r[-1].date() for r in RECEIPTS})


def _segment_files(root: str, day: datetime.date) -> dict:
    folder = os.path.join(root, "segments", f"arrival_day={day.isoformat()}")
    return {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}


def test_each_run_equals_a_rebuild(spark):
    scratch = tempfile.mkdtemp(prefix="incremental-")
    tables = write_tables(os.path.join(scratch, "tables"))
    root = os.path.join(scratch, "table")
    for n, day in enumerate(DAYS):
        inc.merge_arrival_day(spark, tables, root, day)
        upto = write_tables(
            os.path.join(scratch, f"upto-{n}"), receipts=[r for r in RECEIPTS if r[-1].date() <= day]
        )
        expected = rows_of_spark(enrichment.enriched_receipts(spark, upto))
        assert_same_rows(rows_of_spark(inc.current_table(spark, root)), expected)
        before = rows_of_spark(inc.current_table(spark, root))
        inc.merge_arrival_day(spark, tables, root, day)
        assert_same_rows(rows_of_spark(inc.current_table(spark, root)), before)


def test_untouched_segments_are_not_rewritten_and_restart_resumes(spark):
    scratch = tempfile.mkdtemp(prefix="incremental-")
    tables = write_tables(os.path.join(scratch, "tables"))
    root = os.path.join(scratch, "table")
    inc.run_incremental(spark, tables, root, DAYS[:2])
    first = _segment_files(root, DAYS[0])
    assert inc.last_committed_day(spark, root) == DAYS[1]
    result = inc.run_incremental(spark, tables, root, DAYS)
    assert _segment_files(root, DAYS[0]) == first
    assert_same_rows(rows_of_spark(result), rows_of_spark(enrichment.enriched_receipts(spark, tables)))


def test_backfill_then_daily_runs(spark):
    scratch = tempfile.mkdtemp(prefix="incremental-")
    tables = write_tables(os.path.join(scratch, "tables"))
    result = inc.run_incremental(spark, tables, os.path.join(scratch, "table"), DAYS, initial_through=DAYS[1])
    assert_same_rows(rows_of_spark(result), rows_of_spark(enrichment.enriched_receipts(spark, tables)))


def test_a_repeated_run_that_fails_while_writing_loses_no_row(spark, monkeypatch):
    scratch = tempfile.mkdtemp(prefix="incremental-")
    tables = write_tables(os.path.join(scratch, "tables"))
    root = os.path.join(scratch, "table")
    before = rows_of_spark(inc.run_incremental(spark, tables, root, DAYS))
    with_stats = inc.stats.enrich_with_stats

    def stopped(rows, staging_dir):
        return with_stats(rows, staging_dir).withColumn("city", F.raise_error(F.lit("stopped")).cast("string"))

    # A day whose segment holds rows, so that writing it again reaches the error.
    day = next(d for d in DAYS if spark.read.parquet(f"{root}/segments/arrival_day={d}").count())
    monkeypatch.setattr(inc.stats, "enrich_with_stats", stopped)
    with pytest.raises(Exception, match="stopped"):
        inc.merge_arrival_day(spark, tables, root, day)
    assert_same_rows(rows_of_spark(inc.current_table(spark, root)), before)


def test_a_merge_reads_only_the_weather_of_the_days_it_touches(spark):
    receipts = spark.sql("select explode(array(date'2022-05-16', date'2022-05-18', null)) as date")
    weather = spark.sql("select explode(sequence(20220501, 20220531)) as wthr_date, 1.0D as lat, 2.0D as lng, 3.0D as avg_tmpr_c")
    found = inc.weather_of_days(receipts, weather)
    assert sorted(row.wthr_date for row in found.collect()) == [20220516, 20220518]
    assert inc.weather_of_days(receipts.where("false"), weather).isEmpty()
