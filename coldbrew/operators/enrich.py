"""Joining receipts to weather and deriving money, size and promotion columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.functions import order_size, promo_flag, real_total_cost


def join_weather(prepared_receipts: DataFrame, prepared_weather: DataFrame) -> DataFrame:
    """Pair each prepared receipt with every prepared reading of the same
    ``(date, lat, lng)``.

    An inner equi-join: NULL keys never match and repeated rows multiply.
    Spark picks the algorithm from the sides' measured sizes (a broadcast hash
    join while the weather side is below the broadcast threshold, otherwise a
    sort-merge join); adaptive execution splits a hot cell-day on the receipt
    side.  The receipt side's column order is kept.
    """
    weather = prepared_weather.select(*schemas.CELL_DAY_KEYS, "wthr_date", "avg_tmpr_c")
    joined = prepared_receipts.join(weather, on=schemas.CELL_DAY_KEYS, how="inner")
    return joined.select(*schemas.RECEIPT_COLUMNS, "date", "wthr_date", "avg_tmpr_c")


def warm_days(joined: DataFrame, min_temperature: float = schemas.MIN_TEMPERATURE_C) -> DataFrame:
    """Rows above ``min_temperature`` (exclusive); NULL dropped, NaN kept."""
    return joined.where(F.col("avg_tmpr_c") > F.lit(float(min_temperature)))


def with_cost_and_size(df: DataFrame) -> DataFrame:
    """Adds ``real_total_cost`` and ``order_size``."""
    return df.withColumn("real_total_cost", real_total_cost()).withColumn(
        "order_size", order_size()
    )


def warm_enriched(
    prepared_receipts: DataFrame,
    prepared_weather: DataFrame,
    min_temperature: float = schemas.MIN_TEMPERATURE_C,
) -> DataFrame:
    """Prepared receipts joined to their weather, above freezing, with net cost
    and size class: the enrichment without the daily statistics."""
    joined = join_weather(prepared_receipts, prepared_weather)
    return with_cost_and_size(warm_days(joined, min_temperature))


def cost_and_size(receipts: DataFrame) -> DataFrame:
    """``id, total_cost, discount, items_count, real_total_cost, order_size``."""
    return with_cost_and_size(
        receipts.select("id", "total_cost", "discount", "items_count")
    )


def with_promo_flag(df: DataFrame, threshold: float = schemas.PROMO_TEMPERATURE_C) -> DataFrame:
    """Adds ``promo_cold_drinks``: above ``threshold``; works on a stream too."""
    return df.withColumn("promo_cold_drinks", promo_flag("avg_tmpr_c", threshold))


def to_stream_contract(enriched: DataFrame) -> DataFrame:
    """Project the enriched table onto the 22-column stream layout by name.

    ``id`` becomes text, the five counts become ``*_orders`` integers, and
    ``date_time``, ``arrived_at`` and ``wthr_date`` are dropped.  No value is
    trimmed or otherwise altered.
    """
    cols = []
    by_contract = {v: k for k, v in schemas.CONTRACT_COUNT_COLUMNS.items()}
    for field in schemas.STREAM_CONTRACT.fields:
        source = by_contract.get(field.name, field.name)
        cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return enriched.select(*cols)
