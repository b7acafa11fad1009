"""Receipts and weather as two streams, in any order of arrival."""

import pytest
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.plans.enrichment_sql import BATCH_ENRICHMENT_SQL
from coldbrew.plans.streams import stream_late_weather_enrichment
from coldbrew.sources import read_receipts, read_weather
from coldbrew.streaming.receipts import read_enrichment, start_late_weather_enrichment
from coldbrew.streaming.sinks import drain
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_the_batch_job(spark, scale):
    tables = data_dir(scale)
    assert_same_rows(rows_of_spark(stream_late_weather_enrichment(spark, tables)), rows_of_sql(duck(tables), BATCH_ENRICHMENT_SQL))


def test_weather_reaches_earlier_and_later_receipts_over_restarts(spark, tmp_path):
    tables = data_dir("sf0.001")
    receipts, weather = read_receipts(spark, tables), read_weather(spark, tables)

    def put(name, rows):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def run():
        streams = [
            spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}")
            for name, schema in (("receipts", schemas.RECEIPTS), ("weather", schemas.WEATHER))
        ]
        drain(start_late_weather_enrichment(*streams, f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True))
        return rows_of_spark(read_enrichment(spark, f"{tmp_path}/out"))

    early = F.pmod(F.xxhash64("lat", "wthr_date", "avg_tmpr_c"), F.lit(2)) == 0
    put("receipts", receipts.where("id % 2 = 0"))
    put("weather", weather.limit(0))
    assert not run()  # receipts wait for their weather
    put("weather", weather.where(early))
    first = run()
    assert first
    put("receipts", receipts.where("id % 2 = 1"))
    put("weather", weather.where(~early))
    expected = rows_of_sql(duck(tables), BATCH_ENRICHMENT_SQL)
    assert_same_rows(run(), expected)
    assert_same_rows(run(), expected)
