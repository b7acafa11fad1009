"""Monthly books of the franchises: what was booked, and what changed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldbrew.functions import lenient_date, real_total_cost

BOOK_KEYS = ["franchise_id", "business_month", "book_month"]


def standing_versions(receipts: DataFrame) -> DataFrame:
    """``(franchise_id, business_month, net, book_month, left_month)``: every
    version of a receipt that stood at the end of some book month, the month in
    which it entered the books, and the month in which another replaced it
    (NULL: it still stands).

    A book month is a month of arrival; the version that arrived last up to its
    end stands (ties: larger id).  Receipts without number are each on their
    own.  Numbers are reduced to one version a month before they meet in one
    task, so a number that a large part of the rows carries is no hot key.
    """
    versions = receipts.select(
        "receipt_id",
        "id",
        "arrived_at",
        "franchise_id",
        F.trunc(lenient_date("date_time"), "month").alias("business_month"),
        real_total_cost().alias("net"),
        F.trunc(F.to_date("arrived_at"), "month").alias("book_month"),
    )
    record = F.struct("arrived_at", "id", "franchise_id", "business_month", "net")
    columns = ["version.franchise_id", "version.business_month", "version.net", "book_month"]
    months = Window.partitionBy("receipt_id").orderBy("book_month")
    numbered = (
        versions.where("receipt_id is not null")
        .groupBy("receipt_id", "book_month")
        .agg(F.max(record).alias("version"))
        .select(*columns, F.lead("book_month").over(months).alias("left_month"))
    )
    single = (
        versions.where("receipt_id is null")
        .distinct()
        .select("franchise_id", "business_month", "net", "book_month", F.lit(None).cast("date").alias("left_month"))
    )
    return numbered.unionByName(single)


def month_close(receipts: DataFrame) -> DataFrame:
    """Per franchise, business month and book month, the receipts and net
    amounts that entered the books and those that left them.

    The rows of a book month depend only on what arrived up to its end, so later
    arrivals never alter a closed month.  Entered less left, over all book
    months, is what the latest versions amount to.
    """
    entry = F.struct("book_month", F.lit(True).alias("entered"))
    exit_ = F.struct(F.col("left_month").alias("book_month"), F.lit(False).alias("entered"))
    moves = (
        standing_versions(receipts)
        .select("franchise_id", "business_month", "net", F.explode(F.array(entry, exit_)).alias("move"))
        .select("franchise_id", "business_month", "net", "move.*")
        .where("book_month is not null")
    )

    def total(which):
        return F.coalesce(F.sum(F.when(which, F.col("net"))), F.lit(0.0))

    entered = F.col("entered")
    return moves.groupBy(*BOOK_KEYS).agg(
        F.count_if(entered).alias("entered_receipts"),
        total(entered).alias("entered_net"),
        F.count_if(~entered).alias("left_receipts"),
        total(~entered).alias("left_net"),
    )
