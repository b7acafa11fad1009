"""The landing job on made-up files, and promotion notices over several micro-batches."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

from coldbrew import schemas
from coldbrew.plans.recovery_sql import STREAM_PROMO_NOTICES_SQL
from coldbrew.plans.streams import stream_promo_notices
from coldbrew.streaming.landing import Landing, new_landing, read_loaded, read_unreadable, start_ingest
from coldbrew.streaming.notices import read_notices, start_notices
from coldbrew.streaming.sinks import drain
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("at", T.TimestampNTZType())])


def _put(landing, name, text):
    os.makedirs(landing.files, exist_ok=True)
    with open(f"{landing.files}/{name}", "w", encoding="utf-8") as file:
        file.write(text)


def _ingest(spark, landing):
    drain(start_ingest(spark, landing, SCHEMA, available_now=True))
    return sorted(tuple(row) for row in read_loaded(spark, landing, SCHEMA).collect())


@pytest.mark.parametrize("own", [True, False])
def test_bad_records_restart_and_deletion(spark, tmp_path, own):
    landing = new_landing(spark) if own else Landing(str(tmp_path))
    at = datetime(2022, 1, 2, 3, 4, 5, 678901)
    _put(landing, "a.csv", 'id,name,at\n1," two\nlines, ",2022-01-02T03:04:05.678901\n2,short\nx,number,\n3,,\n4,long,,extra\n5,time,soon\n')
    first = [(1, " two\nlines, ", at), (3, None, None)]
    assert _ingest(spark, landing) == first
    assert sorted(row.record.strip() for row in read_unreadable(spark, landing).collect()) == ["2,short", "4,long,,extra", "5,time,soon", "x,number,"]
    for number in (6, 7, 8):
        _put(landing, f"{number}.csv", f"id,name,at\n{number},new,\n")
    _put(landing, "none.csv", "id,name,at\n")
    everything = first + [(number, "new", None) for number in (6, 7, 8)]
    assert _ingest(spark, landing) == everything
    assert _ingest(spark, landing) == everything
    left = {name for name in os.listdir(landing.files) if name.endswith(".csv")}
    assert len(left) <= 2 if own else len(left) == 5


def test_a_wrong_header_fails(spark):
    landing = new_landing(spark)
    _put(landing, "a.csv", "name,id,at\nx,1,\n")
    with pytest.raises(StreamingQueryException):
        _ingest(spark, landing)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_notices_match_sql(spark, scale):
    tables = data_dir(scale)
    assert_same_rows(rows_of_spark(stream_promo_notices(spark, tables)), rows_of_sql(duck(tables), STREAM_PROMO_NOTICES_SQL))


def test_a_notice_is_sent_once_over_batches_and_restarts(spark, tmp_path):
    def receipts(*rows):
        filled = [
            (n, when, "F", "F", code, "C", "C", 1.0, 1.0, "R", 1.0, 0.0, 1, arrived) for n, when, code, arrived in rows
        ]
        spark.createDataFrame(filled, schemas.RECEIPTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/receipts")

    weather = [(20220601, 1.0, 1.0, 30.0)]

    def run():
        stream = spark.readStream.schema(schemas.RECEIPTS).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/receipts")
        drain(start_notices(stream, lambda: spark.createDataFrame(weather, schemas.WEATHER), f"{tmp_path}/job", available_now=True))
        return sorted(tuple(row) for row in read_notices(spark, f"{tmp_path}/job").collect())

    receipts((1, "2022-06-01 10:00:00", "res-1 ", datetime(2022, 6, 1, 10, 1)), (2, "2022-06-01 09:00:00", "RES-1", datetime(2022, 6, 1, 10, 2)))
    first = ("RES-1", date(2022, 6, 1), datetime(2022, 6, 1, 10, 1), 30.0)
    assert run() == [first]
    receipts((3, "2022-06-01 11:00:00", "RES-1", datetime(2022, 6, 1, 11, 0)), (4, "2022-06-01 11:00:00", None, datetime(2022, 6, 1, 11, 0)))
    assert run() == [first]
    weather.append((20220602, 1.0, 1.0, 26.0))  # written after the first start
    receipts((5, "2022-06-02 08:00:00", "RES-1", datetime(2022, 6, 2, 8, 0)), (6, "2022-06-01 23:00:00", "RES-2", datetime(2022, 6, 2, 9, 0)))
    second = ("RES-1", date(2022, 6, 2), datetime(2022, 6, 2, 8, 0), 26.0)
    assert run() == run() == [first, second]
    still_open = spark.read.parquet(f"{tmp_path}/job/open/2/batch_id=2")
    assert [row.date for row in still_open.collect()] == [date(2022, 6, 2)]
