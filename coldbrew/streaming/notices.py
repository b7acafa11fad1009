"""One cold-drinks promotion notice per restaurant and warm day, on a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coldbrew import schemas
from coldbrew.functions import promo_flag
from coldbrew.operators.enrich import join_weather
from coldbrew.operators.prepare import prepare_receipts, prepare_weather
from coldbrew.operators.quality import restaurant_code
from coldbrew.streaming.sinks import read_batches, write_batch

NOTICE_KEYS = ["restaurant_code", "date"]
NOTICES = T.StructType(
    [
        T.StructField("restaurant_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("notified_at", T.TimestampNTZType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
    ]
)


def due_notices(receipts: DataFrame, weather: DataFrame, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """The notice that the first of ``receipts`` calls for, per restaurant and
    day above the promotion temperature.

    Receipts that arrive when their day is over call for none.  The temperature
    is the highest reading of the receipts that arrived at that first moment.
    """
    warm = join_weather(prepare_receipts(receipts, year), prepare_weather(weather, year)).where(promo_flag())
    in_time = warm.withColumn("restaurant_code", restaurant_code()).where(
        (F.col("restaurant_code") != "") & (F.to_date("arrived_at") <= F.col("date"))
    )
    moments = in_time.groupBy(*NOTICE_KEYS, "arrived_at").agg(F.max("avg_tmpr_c").alias("avg_tmpr_c"))
    first = moments.groupBy(*NOTICE_KEYS).agg(F.min(F.struct("arrived_at", "avg_tmpr_c")).alias("first"))
    return first.select(*NOTICE_KEYS, F.col("first.arrived_at").alias("notified_at"), F.col("first.avg_tmpr_c").alias("avg_tmpr_c"))


def start_notices(
    receipts: DataFrame,
    read_weather: Callable[[], DataFrame],
    root: str,
    year: int = schemas.DEFAULT_YEAR,
    available_now: bool = False,
) -> StreamingQuery:
    """Send notices for a stream of ``receipts`` in the order of their arrival.

    Each micro-batch reads the weather afresh, and skips the notices that were
    sent before.  These are remembered only until their day is over, as no later
    receipt can call for them.  All outputs lie under the id of their
    micro-batch, so one that is repeated after a failure replaces itself.
    """
    spark = receipts.sparkSession

    def send(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        remembered = read_batches(spark, f"{root}/open/{batch_id - 1}", NOTICES).drop("batch_id")
        new = due_notices(batch, read_weather(), year).join(remembered.select(*NOTICE_KEYS), NOTICE_KEYS, "left_anti")
        write_batch(new, f"{root}/notices", batch_id)
        today = batch.agg(F.max(F.to_date("arrived_at"))).first()[0]
        sent = spark.read.schema(NOTICES).parquet(f"{root}/notices/batch_id={batch_id}")
        still_open = remembered.unionByName(sent)
        if today is not None:
            still_open = still_open.where(F.col("date") >= F.lit(today))
        write_batch(still_open, f"{root}/open/{batch_id}", batch_id)
        batch.unpersist()

    writer = receipts.writeStream.foreachBatch(send).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_notices(spark: SparkSession, root: str) -> DataFrame:
    """All notices sent so far."""
    return read_batches(spark, f"{root}/notices", NOTICES).select(*NOTICES.fieldNames())
