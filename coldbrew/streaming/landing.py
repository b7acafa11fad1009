"""Loading CSV files from a landing folder into a table as they arrive.

Records that do not fit the declared schema are set aside as received, and the
rest of their file is loaded.  Consumed files are deleted, but only from a
landing folder that this run made: files in a folder that someone else named
are theirs to remove.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coldbrew import schemas
from coldbrew.session import fresh_dir
from coldbrew.sources.writers import CSV_OPTIONS
from coldbrew.streaming.sinks import read_batches, write_batch

UNREADABLE = T.StructType([T.StructField("record", T.StringType())])


@dataclass(frozen=True)
class Landing:
    """Folders of one landing job.  ``own`` says that the job made them itself."""

    root: str
    own: bool = False

    @property
    def files(self) -> str:
        return f"{self.root}/landing"

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def unreadable(self) -> str:
        return f"{self.root}/unreadable"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def new_landing(spark: SparkSession) -> Landing:
    """A landing job in a new folder under the session's work folder."""
    return Landing(fresh_dir(spark, "landing-job"), own=True)


def start_ingest(
    spark: SparkSession,
    landing: Landing,
    schema: T.StructType = schemas.RECEIPTS,
    max_files_per_trigger: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Start loading ``landing.files`` into ``landing.table``.

    A file whose header differs from ``schema`` fails the query.  A record with
    too few or too many fields, or with a number or time that cannot be read,
    goes to ``landing.unreadable``.  The checkpoint and one folder per
    micro-batch make a restart continue without losing or repeating rows.
    """
    reader = (
        spark.readStream.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("columnNameOfCorruptRecord", "_record")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .schema(T.StructType([*schema.fields, T.StructField("_record", T.StringType())]))
    )
    if landing.own:
        reader = reader.option("cleanSource", "delete")

    def store(batch: DataFrame, batch_id: int) -> None:
        # Parsed once for both outputs; Spark also needs all columns to find bad records.
        batch = batch.persist()
        bad = F.col("_record").isNotNull()
        write_batch(batch.where(bad).select(F.col("_record").alias("record")), landing.unreadable, batch_id)
        write_batch(batch.where(~bad).drop("_record"), landing.table, batch_id)
        batch.unpersist()

    writer = reader.csv(landing.files).writeStream.foreachBatch(store).option("checkpointLocation", landing.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_loaded(spark: SparkSession, landing: Landing, schema: T.StructType = schemas.RECEIPTS) -> DataFrame:
    """All rows loaded so far."""
    return read_batches(spark, landing.table, schema).drop("batch_id")


def read_unreadable(spark: SparkSession, landing: Landing) -> DataFrame:
    """``record``: the text of every record set aside so far."""
    return read_batches(spark, landing.unreadable, UNREADABLE).drop("batch_id")
