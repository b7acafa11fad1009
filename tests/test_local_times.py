"""Times without a zone stay as written, whatever the session's time zone."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.functions.dates import format_timestamp, lenient_date, local_floor, normalize_date_text
from coldbrew.streaming import receipts as streams
from coldbrew.streaming.sinks import drain, read_table_stream

# In New York, clocks skipped the hour from 02:00 on this day.
SKIPPED = datetime.datetime(2022, 3, 13, 2, 30, 10, 900000)


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_skipped_hour(spark, zone):
    df = spark.createDataFrame([(SKIPPED,), (None,)], "t timestamp_ntz")
    found = df.select(
        format_timestamp("t", "yyyy-MM-dd HH:mm:ss").alias("text"),
        local_floor("t", "second").cast("string").alias("second"),
        local_floor("t", "hour").cast("string").alias("hour"),
    ).collect()
    assert tuple(found[0]) == ("2022-03-13 02:30:10", "2022-03-13 02:30:10", "2022-03-13 02:00:00")
    assert tuple(found[1]) == (None, None, None)


def test_input_format(spark, zone):
    df = spark.createDataFrame([("13/03/2022 02:30",), ("nothing",), (None,)], "t string")
    out = normalize_date_text(df, "t", "o", "yyyy-MM-dd HH:mm", in_pattern="dd/MM/yyyy HH:mm")
    assert [row.o for row in out.collect()] == ["2022-03-13 02:30", None, None]


def test_year_zero_is_unreadable(spark):
    df = spark.createDataFrame([("0000-05-05 10:00:00",), ("0000-5-5 10:00:00",), ("0001-05-05 10:00:00",)], "t string")
    assert [row.d for row in df.select(lenient_date("t").alias("d")).collect()] == [None, None, datetime.date(1, 5, 5)]


def _made_up_receipts(spark, rows):
    """Receipts with only an id, a restaurant, a business time and an arrival."""
    given = spark.createDataFrame(rows, "id long, restaurant_franchise_id string, date_time string, arrived_at timestamp_ntz")
    columns = [F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RECEIPTS]
    return given.select(columns)


def test_streams_keep_late_records_and_survive_future_dates(spark):
    root = tempfile.mkdtemp(prefix="late-")
    day = datetime.datetime(2022, 5, 10, 12)
    files = [
        [(1, "RES-1", "2022-05-10 11:00:00", day), (2, "RES-1", "9022-05-10 11:00:00", day)],
        [(3, "RES-1", "2022-05-07 11:30:00", day - datetime.timedelta(days=3)), (1, "RES-1", "2022-05-10 11:00:00", day)],
        [(4, "RES-1", "2022-05-12 11:00:00", day + datetime.timedelta(days=2))],
        [(5, "RES-1", "2022-05-14 11:00:00", day + datetime.timedelta(days=4))],
    ]
    for rows in files:
        _made_up_receipts(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/in")

    def source():
        return read_table_stream(spark, f"{root}/in", schemas.RECEIPTS, max_files_per_trigger=1)

    drain(streams.start_dedup(source(), f"{root}/unique", f"{root}/c1", available_now=True))
    assert sorted(row.id for row in spark.read.parquet(f"{root}/unique").collect()) == [1, 2, 3, 4, 5]
    drain(streams.start_hourly_counts(source(), f"{root}/hours", f"{root}/c2", available_now=True))
    hours = spark.read.parquet(f"{root}/hours").agg(F.sum("receipts")).first()[0]
    assert hours >= 3  # the last hour stays open
    drain(streams.start_future_receipts(source(), f"{root}/future", f"{root}/c3", available_now=True))
    assert [row.id for row in spark.read.parquet(f"{root}/future").collect()] == [2]
