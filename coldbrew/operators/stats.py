"""Per restaurant-day order statistics and their attachment to receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.functions import most_popular_order_type


def order_counts(warm: DataFrame) -> DataFrame:
    """Orders per ``(restaurant_franchise_id, date, order_size)``.

    ``order_count`` counts non-NULL ``receipt_id`` (repeats count each time);
    a NULL restaurant forms its own group.  Aggregated map-side first, so a
    hot restaurant shuffles one partial row per task, not its rows.
    """
    return warm.groupBy(*schemas.DAY_KEYS, "order_size").agg(
        F.count("receipt_id").alias("order_count")
    )


def _class_counts() -> list:
    return [
        F.count(F.when(F.col("order_size") == F.lit(c), F.col("receipt_id"))).alias(c)
        for c in schemas.SIZE_CLASSES
    ]


def daily_order_stats(warm: DataFrame) -> DataFrame:
    """Per restaurant and day: the five class counts and the popularity label.

    One aggregate with five conditional counts replaces a group-by, a pivot
    and a NULL fill: a single exchange of partial counts and a fixed schema.
    """
    stats = warm.groupBy(*schemas.DAY_KEYS).agg(*_class_counts())
    return stats.withColumn("most_popular_order_type", most_popular_order_type())


def attach_daily_stats(warm: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join each enriched row to its own restaurant-day statistics.

    The row count is kept; a NULL restaurant never matches, so its six
    statistics are NULL.  The statistics side has one row per restaurant-day,
    so Spark broadcasts it when its measured size is below the broadcast
    threshold and otherwise sort-merge joins, with adaptive execution
    splitting a hot restaurant-day on the enriched side.
    """
    joined = warm.join(stats, on=schemas.DAY_KEYS, how="left")
    return joined.select(*schemas.ENRICHED_COLUMNS)


def enrich_with_stats(warm: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """The batch result: enriched rows plus their restaurant-day statistics.

    With ``staging_dir`` the statistics are computed first (one job that
    reads only the columns they need) and written there; the join then sees
    a table of measured size, so Spark broadcasts it while it is below the
    broadcast threshold and the enriched rows are never shuffled.  Beyond
    the threshold it falls back to a sort-merge join on the restaurant-day
    key, with adaptive execution splitting hot keys.  Without a staging
    folder the plan stays lazy and adaptive execution decides at run time.
    """
    stats = daily_order_stats(warm)
    if staging_dir is not None:
        stats.write.mode("overwrite").parquet(staging_dir)
        stats = warm.sparkSession.read.parquet(staging_dir)
    return attach_daily_stats(warm, stats)
