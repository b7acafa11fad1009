"""Exports of changed rows between enrichment runs, and the monthly books."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coldbrew.operators.books import month_close
from coldbrew.sources import read_receipts
from coldbrew.streaming.promotion import run_promotion
from tests.fixtures import RECEIPTS
from tests.helpers import assert_same_rows, data_dir, rows_of_spark


def test_books_of_a_closed_month_stay_and_add_up_to_the_latest_versions(spark):
    receipts = read_receipts(spark, data_dir("sf0.001"))
    books = month_close(receipts)
    closed = datetime.date(2022, 6, 1)
    until = month_close(receipts.where(F.col("arrived_at") < "2022-07-01"))
    assert_same_rows(rows_of_spark(until), rows_of_spark(books.where(F.col("book_month") <= F.lit(closed))))
    standing = books.agg(F.sum(F.col("entered_receipts") - F.col("left_receipts"))).first()[0]
    single = receipts.where("receipt_id is null").distinct().count()
    assert standing == receipts.select("receipt_id").where("receipt_id is not null").distinct().count() + single
