"""Receipt streams: enrichment, running statistics, deduplication, lateness,
quarantine and watermarked hourly counts.

Receipts arrive as an append-only stream and are joined to the weather table.
Enrichment and quarantine read that table afresh in every micro-batch, so that
receipts meet the readings written up to then; the running statistics keep the
table as it was at their start.  Where receipts have to wait for their weather,
:func:`start_late_weather_enrichment` reads it as a second stream.
Every query is checkpointed, so a restart resumes where it stopped without
loss or repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coldbrew import schemas
from coldbrew.functions import event_time, lenient_timestamp, most_popular_order_type
from coldbrew.functions.dates import local_floor
from coldbrew.operators import enrich, prepare, quality, stats
from coldbrew.streaming.sinks import batch_folder, latest_by_key, read_batches



def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def warm_stream(receipts: DataFrame, prepared_weather: DataFrame, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """Enriched warm-day receipts from a receipt stream (no statistics)."""
    return enrich.warm_enriched(prepare.prepare_receipts(receipts, year), prepared_weather)


def _write_enriched(warm: DataFrame, output_dir: str, batch_id: int) -> None:
    """A micro-batch's enriched rows, and what they add to their days' counts."""
    warm = warm.persist()
    try:
        warm.write.mode("overwrite").parquet(batch_folder(f"{output_dir}/rows", batch_id))
        deltas = stats.daily_order_stats(warm).drop("most_popular_order_type")
        deltas.write.mode("overwrite").parquet(batch_folder(f"{output_dir}/deltas", batch_id))
    finally:
        warm.unpersist()


def start_enrichment(
    receipts: DataFrame,
    read_weather: Callable[[], DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Enrich receipts as they arrive and keep restaurant-day statistics.

    Each micro-batch writes its enriched rows to ``rows/batch_id=<n>`` and
    its additive class counts per restaurant-day to ``deltas/batch_id=<n>``.
    Counts add up across batches, so a late receipt simply adds to its
    day's counts; :func:`read_enrichment` sums them and derives the label.
    ``read_weather`` gives the prepared weather, once for each micro-batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        _write_enriched(warm_stream(batch, read_weather()), output_dir, batch_id)

    writer = receipts.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def start_late_weather_enrichment(
    receipts: DataFrame,
    weather: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    year: int = schemas.DEFAULT_YEAR,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Enrich a stream of receipts from a stream of weather readings, whichever
    of the two arrives first.

    Both sides stay in the checkpointed state of the join, so every pair comes
    out once, in the micro-batch of its later half.  A reading can come however
    late, which is why nothing expires: keep the state in RocksDB, and restart
    with a new year when the old one is settled.  Each pair also adds to its
    day's counts, and :func:`read_enrichment` shows the current counts on every
    row, those written earlier included.
    """
    warm = enrich.warm_enriched(prepare.prepare_receipts(receipts, year), prepare.prepare_weather(weather, year))
    writer = warm.writeStream.foreachBatch(lambda batch, batch_id: _write_enriched(batch, output_dir, batch_id))
    return _trigger(writer.option("checkpointLocation", checkpoint_dir), available_now, processing_time).start()


def current_stats(deltas: DataFrame) -> DataFrame:
    """Restaurant-day statistics from additive per-batch class counts."""
    summed = deltas.groupBy(*schemas.DAY_KEYS).agg(
        *[F.sum(c).cast("long").alias(c) for c in schemas.SIZE_CLASSES]
    )
    return summed.withColumn("most_popular_order_type", most_popular_order_type())


def read_enrichment(spark, output_dir: str) -> DataFrame:
    """The enriched table as of the last committed micro-batch: every row
    with its restaurant-day's current statistics."""
    rows = read_batches(spark, f"{output_dir}/rows", schemas.WARM_ENRICHED).drop("batch_id")
    deltas = read_batches(spark, f"{output_dir}/deltas", schemas.DAILY_COUNTS).drop("batch_id")
    return stats.attach_daily_stats(rows, current_stats(deltas))


def start_daily_stats(
    receipts: DataFrame,
    prepared_weather: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """A running streaming aggregate of the restaurant-day class counts.

    The counts live in the checkpointed state store and are emitted in
    update mode; each micro-batch writes the days it changed under its
    batch id, and the latest value per day is current.  No watermark: late
    receipts still count, at the cost of keeping one state row per
    restaurant-day.
    """
    warm = warm_stream(receipts, prepared_weather.persist())
    counts = warm.groupBy(*schemas.DAY_KEYS).agg(
        *[
            F.count(F.when(F.col("order_size") == F.lit(c), F.col("receipt_id"))).alias(c)
            for c in schemas.SIZE_CLASSES
        ]
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(batch_folder(output_dir, i)))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_daily_stats(spark, output_dir: str) -> DataFrame:
    """Current statistics: the latest counts per restaurant-day plus label."""
    latest = latest_by_key(read_batches(spark, output_dir, schemas.DAILY_COUNTS), schemas.DAY_KEYS)
    return latest.withColumn("most_popular_order_type", most_popular_order_type())


def start_dedup(
    receipts: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Pass each receipt record once, however late its copies arrive.

    Every id seen stays in the checkpointed state, so no record is dropped for
    its age; keep the state in RocksDB, where it takes disk and not heap.
    Output is an append-only Parquet sink with exactly-once commits.
    """
    writer = (
        receipts.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, None).start(output_dir)


def start_late_receipts(
    receipts: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_delay_hours: float = 24.0,
    available_now: bool = False,
) -> StreamingQuery:
    """Route rows arriving more than ``max_delay_hours`` after their business
    time to their own append-only Parquet sink (stateless)."""
    late = quality.late_receipts(receipts, max_delay_hours)
    writer = late.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _trigger(writer, available_now, None).start(output_dir)


def start_quarantine(
    receipts: DataFrame,
    read_weather: Callable[[], DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    year: int = schemas.DEFAULT_YEAR,
    available_now: bool = False,
) -> StreamingQuery:
    """Validate receipts as they arrive: rows the enrichment cannot use go
    to ``quarantine/`` with their reason, the rest to ``accepted/``; both
    written per micro-batch under its id, so together they hold every
    arriving row exactly once.  ``read_weather`` gives the prepared weather,
    once for each micro-batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        reasoned = quality.classify(batch, read_weather(), year).persist()
        try:
            reasoned.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                batch_folder(f"{output_dir}/quarantine", batch_id)
            )
            reasoned.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
                batch_folder(f"{output_dir}/accepted", batch_id)
            )
        finally:
            reasoned.unpersist()

    writer = receipts.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, None).start()


HOURLY = T.StructType(
    [
        T.StructField("restaurant_franchise_id", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("receipts", T.LongType()),
    ]
)


def _in_future(business_time: str | Column) -> Column:
    """Whether a business time lies more than a day after the arrival."""
    time = F.col(business_time) if isinstance(business_time, str) else business_time
    return time > F.col("arrived_at") + F.expr("INTERVAL 1 DAY")


def start_future_receipts(
    receipts: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Route receipts dated more than a day after their arrival, which the
    hourly counts leave out, to their own append-only Parquet sink."""
    future = receipts.where(_in_future(lenient_timestamp("date_time")))
    writer = future.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _trigger(writer, available_now, None).start(output_dir)


def start_hourly_counts(
    receipts: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 hours",
    available_now: bool = False,
) -> StreamingQuery:
    """Receipts per restaurant and business hour, each hour emitted once when
    the watermark (latest business time minus ``lateness``) passes its end.

    Rows whose business time is already behind the watermark when they
    arrive are dropped, which is what bounds the state: only open hours are
    kept.  Rows without a readable business time cannot be placed in an
    hour and are skipped.  A business time more than a day after the arrival is
    a typing error; it would close all hours before it, so these rows go to
    :func:`start_future_receipts` instead.
    """
    timed = (
        receipts.select(
            "restaurant_franchise_id", "arrived_at", lenient_timestamp("date_time").alias("business_time")
        )
        .where(F.col("business_time").isNotNull() & ~_in_future("business_time"))
        .select(
            "restaurant_franchise_id",
            local_floor("business_time", "hour").alias("hour_start"),
            event_time("business_time").alias("event"),
        )
    )
    hourly = (
        timed.withWatermark("event", lateness)
        .groupBy("restaurant_franchise_id", "hour_start", F.window("event", "1 hour"))
        .agg(F.count(F.lit(1)).alias("receipts"))
        .select("restaurant_franchise_id", "hour_start", "receipts")
    )
    writer = hourly.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _trigger(writer, available_now, None).start(output_dir)
