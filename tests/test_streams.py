"""Streams over inputs split into several files: restarts, replays and resets."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.operators import enrich, prepare, quality, stats, words
from coldbrew.plans import enrichment
from coldbrew.plans.enrichment import run_batch_enrichment
from coldbrew.sources import read_receipts, read_text_lines, read_weather
from coldbrew.streaming import promotion, receipts as rs, words as ws
from coldbrew.streaming.sinks import drain, read_table_stream
from tests.fixtures import LINES, LINES_SCHEMA, RECEIPT_SCHEMA, RECEIPTS, write_split, write_tables
from tests.helpers import assert_same_rows, rows_of_spark


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="streams-")


def _receipt_stream(spark, folder):
    return read_table_stream(spark, folder, schemas.RECEIPTS, max_files_per_trigger=1)


def _batches(query) -> int:
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def test_promotion_stream_equals_batch_and_restart_adds_nothing(spark, scratch):
    tables = write_tables(os.path.join(scratch, "tables"))
    run = run_batch_enrichment(spark, tables, f"{scratch}/parquet", f"{scratch}/export")
    assert (run.receipts_rows, run.weather_rows) == (
        prepare.prepare_receipts(read_receipts(spark, tables)).count(),
        prepare.prepare_weather(read_weather(spark, tables)).count(),
    )
    assert len([f for f in os.listdir(f"{scratch}/export") if f.endswith(".csv")]) <= 8
    expected = enrich.with_promo_flag(enrich.to_stream_contract(spark.read.parquet(f"{scratch}/parquet")))
    from coldbrew.plans.app import restart_promotion

    extra = restart_promotion(spark, f"{scratch}/export", f"{scratch}/out", f"{scratch}/ck")
    assert extra == 0
    got = promotion.read_promotion_output(spark, f"{scratch}/out")
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    assert got.where(F.col("promo_cold_drinks")).count() == expected.where(F.col("promo_cold_drinks")).count()


def test_promotion_stream_rejects_a_wrong_header(spark, scratch):
    os.makedirs(f"{scratch}/in")
    names = [f.name for f in schemas.STREAM_CONTRACT.fields]
    swapped = [names[1], names[0]] + names[2:]
    with open(f"{scratch}/in/part-0.csv", "w") as handle:
        handle.write(",".join(swapped) + "\n")
        handle.write(",".join(["x"] * len(names)) + "\n")
    query = promotion.start_promotion(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", available_now=True)
    with pytest.raises(Exception):
        drain(query)


def test_several_tasks_read_one_exported_file(spark, scratch):
    columns = [F.lit("1").try_cast(f.dataType).alias(f.name) for f in schemas.STREAM_CONTRACT.fields]
    spark.range(2000).select(*columns).coalesce(1).write.option("header", True).csv(f"{scratch}/in")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        got = promotion.run_promotion(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
        assert got.count() == 2000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len([f for f in os.listdir(f"{scratch}/out/batch_id=0") if f.endswith(".csv")]) > 2


def test_file_batches_one_file_each(spark, scratch):
    tables = write_tables(os.path.join(scratch, "tables"))
    run_batch_enrichment(spark, tables, f"{scratch}/parquet", f"{scratch}/export")
    with open(f"{scratch}/export/part-only-a-header.csv", "w") as handle:
        handle.write(",".join(f.name for f in schemas.STREAM_CONTRACT.fields) + "\n")
    drain(promotion.start_file_batches(spark, f"{scratch}/export", f"{scratch}/report", f"{scratch}/ck"))
    report = promotion.read_file_batches(spark, f"{scratch}/report").collect()
    files = [f for f in os.listdir(f"{scratch}/export") if f.endswith(".csv")]
    assert sorted(r.file_name for r in report) == sorted(files)
    assert {r.row_count for r in report if r.file_name == "part-only-a-header.csv"} == {0}
    assert sorted(r.batch_id for r in report) == list(range(len(report)))
    assert sum(r.row_count for r in report) == spark.read.parquet(f"{scratch}/parquet").count()


def _split_receipts(folder, rows):
    return write_split(folder, rows, RECEIPT_SCHEMA, key=lambda r: r[-1].date())


def test_enrichment_stream_with_restart_equals_batch(spark, scratch):
    tables = write_tables(os.path.join(scratch, "tables"))
    weather = prepare.prepare_weather(read_weather(spark, tables))
    days = sorted({r[-1].date() for r in RECEIPTS})
    _split_receipts(f"{scratch}/src", [r for r in RECEIPTS if r[-1].date() <= days[1]])
    first = drain(rs.start_enrichment(_receipt_stream(spark, f"{scratch}/src"), lambda: weather, f"{scratch}/out", f"{scratch}/ck", available_now=True))
    assert _batches(first) == 2
    later = [r for r in RECEIPTS if r[-1].date() > days[1]]
    write_split(f"{scratch}/src2", later, RECEIPT_SCHEMA, key=lambda r: r[-1].date())
    for name in sorted(os.listdir(f"{scratch}/src2")):
        os.rename(f"{scratch}/src2/{name}", f"{scratch}/src/z-{name}")
    second = drain(rs.start_enrichment(_receipt_stream(spark, f"{scratch}/src"), lambda: weather, f"{scratch}/out", f"{scratch}/ck", available_now=True))
    assert _batches(second) == len(days) - 2
    assert_same_rows(rows_of_spark(rs.read_enrichment(spark, f"{scratch}/out")), rows_of_spark(enrichment.enriched_receipts(spark, tables)))


def test_enrichment_stream_uses_weather_written_after_its_start(spark, scratch):
    tables = write_tables(os.path.join(scratch, "tables"))
    days = sorted({r[-1].date() for r in RECEIPTS})
    _split_receipts(f"{scratch}/src", RECEIPTS)
    prepare.prepare_weather(read_weather(spark, tables)).where("false").write.parquet(f"{scratch}/weather")
    reads = []

    def current_weather():
        reads.append(len(reads))
        if len(reads) == 2:  # the readings come while the second micro-batch starts
            prepare.prepare_weather(read_weather(spark, tables)).write.mode("append").parquet(f"{scratch}/weather")
        return spark.read.parquet(f"{scratch}/weather")

    drain(rs.start_enrichment(_receipt_stream(spark, f"{scratch}/src"), current_weather, f"{scratch}/out", f"{scratch}/ck", available_now=True))
    assert len(reads) == len(days)
    expected = enrichment.warm_enriched_receipts(spark, tables).where(F.to_date("arrived_at") > F.lit(days[0]))
    found = rs.read_enrichment(spark, f"{scratch}/out").select("id", "avg_tmpr_c")
    assert_same_rows(rows_of_spark(found), rows_of_spark(expected.select("id", "avg_tmpr_c")))
    assert not found.isEmpty()


def test_daily_stats_stream_counts_late_rows(spark, scratch):
    tables = write_tables(os.path.join(scratch, "tables"))
    weather = prepare.prepare_weather(read_weather(spark, tables))
    _split_receipts(f"{scratch}/src", RECEIPTS)
    drain(rs.start_daily_stats(_receipt_stream(spark, f"{scratch}/src"), weather, f"{scratch}/out", f"{scratch}/ck", available_now=True))
    expected = stats.daily_order_stats(enrichment.warm_enriched_receipts(spark, tables))
    assert_same_rows(rows_of_spark(rs.read_daily_stats(spark, f"{scratch}/out")), rows_of_spark(expected))


def test_dedup_stream_passes_each_record_once(spark, scratch):
    tables = write_tables(os.path.join(scratch, "tables"))
    rows = RECEIPTS + [RECEIPTS[0]]
    _split_receipts(f"{scratch}/src", rows)
    drain(rs.start_dedup(_receipt_stream(spark, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/ck", available_now=True))
    again = drain(rs.start_dedup(_receipt_stream(spark, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/ck", available_now=True))
    assert _batches(again) == 0
    got = spark.read.schema(schemas.RECEIPTS).parquet(f"{scratch}/out")
    assert_same_rows(rows_of_spark(got), rows_of_spark(quality.dedup_receipts(read_receipts(spark, tables))))


def test_late_and_quarantine_streams(spark, scratch):
    tables = write_tables(os.path.join(scratch, "tables"))
    weather = prepare.prepare_weather(read_weather(spark, tables))
    _split_receipts(f"{scratch}/src", RECEIPTS)
    drain(rs.start_late_receipts(_receipt_stream(spark, f"{scratch}/src"), f"{scratch}/late", f"{scratch}/ck1", available_now=True))
    late = spark.read.parquet(f"{scratch}/late")
    assert_same_rows(rows_of_spark(late), rows_of_spark(quality.late_receipts(read_receipts(spark, tables))))
    drain(rs.start_quarantine(_receipt_stream(spark, f"{scratch}/src"), lambda: weather, f"{scratch}/q", f"{scratch}/ck2", available_now=True))
    quarantined = spark.read.parquet(f"{scratch}/q/quarantine").drop("batch_id")
    accepted = spark.read.parquet(f"{scratch}/q/accepted").drop("batch_id")
    assert_same_rows(rows_of_spark(quarantined), rows_of_spark(quality.quarantine(read_receipts(spark, tables), weather)))
    assert quarantined.count() + accepted.count() == len(RECEIPTS)
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert set(quality.QUARANTINE_REASONS) == reasons


def test_word_count_resets_per_second_across_files(spark, scratch):
    tables = write_tables(os.path.join(scratch, "tables"))
    write_split(f"{scratch}/src", LINES, LINES_SCHEMA, key=lambda r: r[0] % 3)
    lines = read_table_stream(spark, f"{scratch}/src", schemas.TEXT_LINES, max_files_per_trigger=1)
    drain(ws.start_word_count(lines, f"{scratch}/out", f"{scratch}/ck", available_now=True))
    expected = words.batch_word_counts(read_text_lines(spark, tables))
    got = ws.read_word_count(spark, f"{scratch}/out")
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    per_second = {(r.batch_start, r.word): r["count"] for r in got.collect()}
    assert per_second[(datetime.datetime(2022, 6, 15, 8, 0, 0), "dro")] == 3
    assert per_second[(datetime.datetime(2022, 6, 15, 8, 0, 2), "pe")] == 1
    assert per_second[(datetime.datetime(2022, 6, 15, 8, 0, 2), "caf\u00e9")] == 1
    assert per_second[(datetime.datetime(2022, 6, 15, 8, 0, 2), "cafe\u0301")] == 1
    assert per_second[(datetime.datetime(2022, 6, 15, 8, 0, 1), "")] == 1


def test_word_totals_survive_a_restart(spark, scratch):
    tables = write_tables(os.path.join(scratch, "tables"))
    write_split(f"{scratch}/src", LINES[:3], LINES_SCHEMA, key=lambda r: r[0])
    stream = lambda: read_table_stream(spark, f"{scratch}/src", schemas.TEXT_LINES, max_files_per_trigger=1)
    drain(ws.start_word_totals(stream(), f"{scratch}/out", f"{scratch}/ck", available_now=True))
    write_split(f"{scratch}/src2", LINES[3:], LINES_SCHEMA, key=lambda r: r[0])
    for name in sorted(os.listdir(f"{scratch}/src2")):
        os.rename(f"{scratch}/src2/{name}", f"{scratch}/src/z-{name}")
    drain(ws.start_word_totals(stream(), f"{scratch}/out", f"{scratch}/ck", available_now=True))
    expected = words.word_counts(read_text_lines(spark, tables))
    assert_same_rows(rows_of_spark(ws.read_word_totals(spark, f"{scratch}/out")), rows_of_spark(expected))


def test_hourly_counts_drop_rows_behind_the_watermark(spark, scratch):
    base = RECEIPTS[0]

    def at(i, text, arrived):
        return (i,) + (text,) + base[2:13] + (arrived,)

    rows = [
        at(100, "2022-06-01 10:10:00", datetime.datetime(2022, 6, 1, 10, 11)),
        at(101, "2022-06-01 15:10:00", datetime.datetime(2022, 6, 1, 15, 11)),
        at(103, "2022-06-01 20:10:00", datetime.datetime(2022, 6, 2, 8, 0)),
        at(102, "2022-06-01 11:10:00", datetime.datetime(2022, 6, 3, 8, 0)),
    ]
    _split_receipts(f"{scratch}/src", rows)
    drain(rs.start_hourly_counts(_receipt_stream(spark, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/ck", available_now=True))
    got = {(r.hour_start.hour, r.receipts) for r in spark.read.schema(rs.HOURLY).parquet(f"{scratch}/out").collect()}
    assert (10, 1) in got and (15, 1) in got
    assert all(hour != 11 for hour, _ in got)
