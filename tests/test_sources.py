"""Declared reads, replacing writes and the CSV round trip."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldbrew import schemas
from coldbrew.functions import normalize_date_text
from coldbrew.operators import enrich
from coldbrew.plans import enrichment
from coldbrew.plans.enrichment import run_csv_enrichment
from coldbrew.sources import (
    export_csv,
    read_csv_declared,
    read_csv_inferred,
    read_declared,
    read_export,
    write_parquet,
    writers,
)
from coldbrew.sources.tables import SchemaMismatch
from coldbrew.sources.writers import CSV_OPTIONS
from tests.fixtures import write_tables
from tests.helpers import assert_same_rows, rows_of_spark


def test_declared_read_fails_on_missing_or_mistyped_column(spark):
    folder = tempfile.mkdtemp(prefix="sources-")
    pq.write_table(pa.table({"id": pa.array([1], pa.int64())}), os.path.join(folder, "missing.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column date_time"):
        read_declared(spark, os.path.join(folder, "missing.parquet"), schemas.RECEIPTS)
    pq.write_table(pa.table({"wthr_date": pa.array(["20220101"]), "lat": [1.0], "lng": [2.0], "avg_tmpr_c": [3.0]}),
                   os.path.join(folder, "typed.parquet"))
    with pytest.raises(SchemaMismatch, match="wthr_date is string"):
        read_declared(spark, os.path.join(folder, "typed.parquet"), schemas.WEATHER)


def test_writes_replace_the_target_and_csv_round_trips(spark):
    scratch = tempfile.mkdtemp(prefix="sources-")
    tables = write_tables(os.path.join(scratch, "tables"))
    enriched = enrichment.enriched_receipts(spark, tables)
    for _ in range(2):
        write_parquet(enriched, f"{scratch}/parquet", 4)
        export_csv(enrich.to_stream_contract(enriched), f"{scratch}/csv", 8)
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{scratch}/parquet")), rows_of_spark(enriched))
    assert len([f for f in os.listdir(f"{scratch}/parquet") if f.endswith(".parquet")]) <= 4
    assert not [f for f in os.listdir(f"{scratch}/parquet") if "=" in f]
    back = read_export(spark, f"{scratch}/csv", schemas.STREAM_CONTRACT)
    assert_same_rows(rows_of_spark(back), rows_of_spark(enrich.to_stream_contract(enriched)))
    header = open(os.path.join(f"{scratch}/csv", sorted(f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv"))[0])).readline()
    assert header.strip().split(",") == [f.name for f in schemas.STREAM_CONTRACT.fields]


def test_csv_keeps_white_space_quotes_and_commas(spark):
    scratch = tempfile.mkdtemp(prefix="sources-")
    # Made-up names with awkward characters.
    rows = [(" lead", "trail  ", 'say "hi", ok', "", None)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abcde"])
    df = spark.createDataFrame(rows, schema)
    export_csv(df, f"{scratch}/csv", 1)
    # An empty string reads back as NULL, the one value CSV cannot tell apart.
    assert read_export(spark, f"{scratch}/csv", schema).collect()[0] == (" lead", "trail  ", 'say "hi", ok', None, None)


def test_inferred_csv_read(spark):
    scratch = tempfile.mkdtemp(prefix="sources-")
    with open(f"{scratch}/w.csv", "w") as handle:
        handle.write("wthr_date,lat,lng,avg_tmpr_c\n20220516,40.7128,-74.006,21.3\n")
    df = read_csv_inferred(spark, f"{scratch}/w.csv")
    assert dict(df.dtypes) == {"wthr_date": "int", "lat": "double", "lng": "double", "avg_tmpr_c": "double"}


def test_normalize_date_text_by_column_type(spark):
    df = spark.createDataFrame(
        [("2022-02-30 10:00:00", datetime.datetime(2022, 5, 16, 23, 59, 59), datetime.date(2022, 1, 2), 5)],
        "s string, t timestamp_ntz, d date, i int",
    )
    out = df
    for c in "stdi":
        out = normalize_date_text(out, c, f"n_{c}")
    row = out.select("n_s", "n_t", "n_d", "n_i").first()
    assert tuple(row) == ("2022-03-02", "2022-05-16", None, None)


def test_csv_columns_are_taken_by_name_and_text_is_kept(spark, tmp_path):
    # Made-up weather and receipts with awkward text, in another column order.
    rows = [(1, ' a, "b" \\', "line\r\nbreak", None, 1.5), (2, "2022-01-01 10:00:00", "e\u0301", "NULL", None)]
    schema = "id long, date_time string, city string, country string, lat double"
    df = spark.createDataFrame(rows, schema)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RECEIPTS if f.name not in df.columns]
    full = df.select("*", *missing)
    full.select(sorted(full.columns, reverse=True)).write.options(**CSV_OPTIONS).csv(str(tmp_path / "receipts"))
    found = read_csv_declared(spark, str(tmp_path / "receipts"), schemas.RECEIPTS)
    assert found.schema == schemas.RECEIPTS
    assert sorted(map(tuple, found.select(df.columns).collect())) == rows
    with pytest.raises(SchemaMismatch):
        read_csv_declared(spark, str(tmp_path / "receipts"), schemas.WEATHER)


def test_enrichment_of_empty_csv_is_empty(spark, tmp_path):
    for name, schema in (("receipts", schemas.RECEIPTS), ("weather", schemas.WEATHER)):
        spark.createDataFrame([], schema).write.options(**CSV_OPTIONS).csv(str(tmp_path / name))
    paths = [str(tmp_path / name) for name in ("receipts", "weather", "parquet", "export")]
    run = run_csv_enrichment(spark, *paths)
    assert (run.receipts_rows, run.weather_rows) == (0, 0)
    assert spark.read.parquet(run.parquet_path).count() == 0


def test_a_stored_table_is_exported_without_moving_its_rows(spark, tmp_path, monkeypatch):
    spark.range(0, 1000, 1, 40).write.parquet(f"{tmp_path}/table")
    table = spark.read.parquet(f"{tmp_path}/table")
    monkeypatch.setattr(writers, "export_csv", None)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5m")  # one file each
    try:
        writers.export_stored(table, f"{tmp_path}/csv", 8)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert 1 < len(list((tmp_path / "csv").glob("*.csv"))) <= 8
    assert sorted(row.id for row in read_export(spark, f"{tmp_path}/csv", table.schema).collect()) == list(range(1000))


def test_only_files_with_line_breaks_in_a_value_are_read_whole(spark, tmp_path):
    # Made-up names with awkward characters.
    awkward = ['say "hi", ok', '"', "back\\slash", "  ", "tail\\", "a b", "'", ",", '","', "é"]
    broken = ["line\nbreak", "line\r\nbreak", "end\r", "\r", '"\n"', "\n,"]
    rows = [(i, name, None if i % 3 else name) for i, name in enumerate((awkward * 100) + broken)]
    table = spark.createDataFrame(rows, "id long, name string, other string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for kept, files in ((table, 3), (table.where("id < 1000"), 3), (table.where("id >= 1000"), 3), (table, 1)):
            kept = kept.repartition(2)
            path = str(tmp_path / f"csv-{kept.count()}-{files}")
            writers.export_stored(kept, path, files)
            found = read_export(spark, path, table.schema)
            assert sorted(map(tuple, found.collect())) == sorted(map(tuple, kept.collect()))
            assert len(list((tmp_path / path).glob("*.csv"))) <= files
            if kept.count() >= 1000:
                assert (found.rdd.getNumPartitions() > 8) == (files > 1)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
