"""The cold-drinks promotion stream over the enrichment's CSV export.

The batch job exports the 22-column layout; this stream reads that folder
under the same declared schema, one file per micro-batch, oldest first, adds
``promo_cold_drinks`` and appends headered CSV.  The stream itself carries the
names of the files; each micro-batch reads its file by several tasks.  A
checkpoint records which files were consumed, and each micro-batch has an output
folder of its own, so a restart never emits a consumed file again.  Input
files are deleted after consumption only on request, for staging folders the
job owns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coldbrew import schemas
from coldbrew.operators.enrich import with_promo_flag
from coldbrew.sources.writers import CSV_OPTIONS, read_export
from coldbrew.streaming.sinks import batch_folder, drain, read_batches, write_batch

PROMOTION_OUTPUT = T.StructType(
    schemas.STREAM_CONTRACT.fields + [T.StructField("promo_cold_drinks", T.BooleanType())]
)


FILES = "path string, modificationTime timestamp, length long, content binary"


def file_stream(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int = 1,
    delete_consumed: bool = False,
) -> DataFrame:
    """The paths of the files in a folder as a stream, oldest first; their
    content is not read."""
    reader = spark.readStream.format("binaryFile").option("maxFilesPerTrigger", max_files_per_trigger).schema(FILES)
    if delete_consumed:
        reader = reader.option("cleanSource", "delete")
    return reader.load(source_dir).select("path")


def _paths(batch: DataFrame) -> list[str]:
    return [row.path for row in batch.collect()]


def start_promotion(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    threshold: float = schemas.PROMO_TEMPERATURE_C,
    max_files_per_trigger: int = 1,
    delete_consumed: bool = False,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the promotion stream; it runs until stopped.

    ``available_now`` drains the files present at start (still one file per
    micro-batch) and stops; otherwise new files are picked up as they come,
    every ``processing_time`` if given, else back to back.  The header of every
    file is checked against the declared schema, so a file written in another
    column order fails the query instead of binding values to the wrong names.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        if paths := _paths(batch):
            flagged = with_promo_flag(read_export(spark, paths, schemas.STREAM_CONTRACT), threshold)
            flagged.write.mode("overwrite").options(**CSV_OPTIONS).csv(batch_folder(output_dir, batch_id))

    files = file_stream(spark, source_dir, max_files_per_trigger, delete_consumed)
    writer = files.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(output_dir)


def read_promotion_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stream output so far as a batch table."""
    try:
        return read_export(spark, output_dir, PROMOTION_OUTPUT)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PROMOTION_OUTPUT)  # no file consumed yet


def run_promotion(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    **options,
) -> DataFrame:
    """Drain the promotion stream over ``source_dir`` and return its output."""
    drain(start_promotion(spark, source_dir, output_dir, checkpoint_dir, available_now=True, **options))
    return read_promotion_output(spark, output_dir)


FILE_BATCHES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def start_file_batches(
    spark: SparkSession,
    source_dir: str,
    report_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Consume an export folder one file per micro-batch and record, per
    micro-batch, the file it read and its data rows.

    The rows are counted by several tasks; the report is written under the batch
    id, so replays replace.  A file with nothing but a header has 0 rows.
    """

    def record(batch: DataFrame, batch_id: int) -> None:
        counts = [(path.rsplit("/", 1)[-1], read_export(spark, path, schemas.STREAM_CONTRACT).count()) for path in _paths(batch)]
        write_batch(spark.createDataFrame(counts, FILE_BATCHES), report_dir, batch_id)

    writer = file_stream(spark, source_dir).writeStream.foreachBatch(record).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_file_batches(spark: SparkSession, report_dir: str) -> DataFrame:
    """``batch_id, file_name, row_count`` recorded by :func:`start_file_batches`."""
    return read_batches(spark, report_dir, FILE_BATCHES).select("batch_id", "file_name", "row_count")
