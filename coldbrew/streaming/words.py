"""Word-count streams over received text lines.

* Per-second counts: each micro-batch aggregates its own lines by
  ``(second, word)`` and writes the result under its batch id; a second
  whose lines span micro-batches is completed by adding its partial counts
  when read.  Counts never carry over from one second to the next.
* Running totals: a stateful streaming aggregate whose state lives in the
  checkpoint, so totals survive a restart; every micro-batch writes the
  words it updated, and the latest value per word is the total.
* Socket source: lines typed into a TCP text socket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coldbrew.functions import tokens
from coldbrew.operators.words import batch_start
from coldbrew.streaming.sinks import latest_by_key, per_batch_writer, read_batches, write_batch

SECOND_COUNTS = T.StructType(
    [
        T.StructField("batch_start", T.TimestampNTZType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def _second_counts(batch: DataFrame) -> DataFrame:
    return (
        batch.select(batch_start().alias("batch_start"), F.explode(tokens("value")).alias("word"))
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def start_word_count(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = "1 second",
    available_now: bool = False,
) -> StreamingQuery:
    """Per one-second word counts of a line stream, written per micro-batch
    under its batch id (a replay replaces); runs until stopped."""
    writer = lines.writeStream.foreachBatch(per_batch_writer(output_dir, _second_counts)).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_word_count(spark: SparkSession, output_dir: str) -> DataFrame:
    """``batch_start, word, count`` from the per-micro-batch results."""
    parts = read_batches(spark, output_dir, SECOND_COUNTS)
    return parts.groupBy("batch_start", "word").agg(F.sum("count").cast("long").alias("count"))


def start_word_totals(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Running word totals across all micro-batches (update mode); the
    aggregation state is checkpointed, so a restart keeps the totals."""
    totals = (
        lines.select(F.explode(tokens("value")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_word_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current total of every word: its value in the latest batch that
    updated it."""
    return latest_by_key(read_batches(spark, output_dir, TOTALS), ["word"])


def socket_lines(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Lines read from a TCP text socket as a stream with one ``value``
    column.  The socket source cannot replay after a failure; use a file or
    message-queue source where exactly-once matters."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def start_socket_word_count(
    spark: SparkSession,
    host: str = "localhost",
    port: int = 9999,
) -> StreamingQuery:
    """The socket word count: word counts per one-second batch of a
    socket, printed per batch until stopped.  Counts start afresh in every
    micro-batch.  Every word is printed: the rows are fetched one partition at a
    time."""

    def show(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.select(F.explode(tokens("value")).alias("word"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("count"))
        )
        for row in counts.toLocalIterator():
            print(f"({row['word']},{row['count']})")

    return (
        socket_lines(spark, host, port)
        .writeStream.foreachBatch(show)
        .trigger(processingTime="1 second")
        .start()
    )
