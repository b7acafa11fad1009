"""Runs of receipts in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldbrew.functions import real_total_cost, with_lenient_time
from coldbrew.operators.quality import dedup_receipts, restaurant_code


def _joined(periods: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """``periods`` joined where the next one starts less than the gap after the last."""
    ordered = Window.partitionBy(*keys).orderBy("period_start", "period_end")
    apart = F.col("period_start") - F.lag("period_end").over(ordered) >= F.make_dt_interval(mins=F.lit(gap_minutes))
    runs = periods.withColumn("apart", apart).withColumn("run", F.count_if("apart").over(ordered))
    return runs.groupBy(*keys, "run").agg(
        F.min("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
        F.sum("receipts").alias("receipts"),
        F.sum("net_revenue").alias("net_revenue"),
    )


def busy_periods(receipts: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """``restaurant_code, period_start, period_end, receipts, net_revenue`` of
    every run of two or more receipts less than ``gap_minutes`` apart.

    Runs are found within each day first and then joined over midnight, so the
    receipts of a busy restaurant are spread over tasks by day, and only its
    runs meet in one.  Repeated records count once; receipts without a
    restaurant code or a readable business time take no part.
    """
    timed = with_lenient_time(dedup_receipts(receipts), "date_time", timestamp="at")
    single = timed.select(
        restaurant_code().alias("restaurant_code"),
        F.to_date("at").alias("day"),
        F.col("at").alias("period_start"),
        F.col("at").alias("period_end"),
        F.lit(1).cast("long").alias("receipts"),
        real_total_cost().alias("net_revenue"),
    ).where("restaurant_code <> '' and period_start is not null")
    by_day = _joined(single, ["restaurant_code", "day"], gap_minutes)
    return _joined(by_day, ["restaurant_code"], gap_minutes).where("receipts > 1").drop("run")
