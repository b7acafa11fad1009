"""The packaged application: batch job, export and promotion stream in one run."""

from coldbrew.plans.app import AppLayout, run_receipt_app
from coldbrew.plans.enrichment_sql import BATCH_ENRICHMENT_SQL, STREAM_PROMOTION_SQL
from coldbrew.streaming.promotion import read_promotion_output
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql


def test_application_writes_both_outputs(spark, tmp_path):
    tables, layout = data_dir("sf0.001"), AppLayout(str(tmp_path))
    run, query = run_receipt_app(spark, tables, layout.root, until_drained=True)
    assert not query.isActive and run.receipts_rows > 0 and run.weather_rows > 0
    con = duck(tables)
    assert_same_rows(rows_of_spark(spark.read.parquet(layout.parquet)), rows_of_sql(con, BATCH_ENRICHMENT_SQL))
    assert_same_rows(rows_of_spark(read_promotion_output(spark, layout.output)), rows_of_sql(con, STREAM_PROMOTION_SQL))
