"""Sources and sinks shared by the streaming jobs.

``foreachBatch`` is at-least-once: after a failure Spark replays the last
micro-batch with the same id.  Writing each micro-batch into its own
``batch_id=<n>`` folder with overwrite makes the replay replace, not
duplicate, so the folder holds every batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored either as
    one file or as a folder: the last character becomes a one-character
    glob, which matches the table itself."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet table (file or folder) read as an append-only stream under
    a declared schema; new files in a folder arrive as new micro-batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing a replay."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def per_batch_writer(
    root: str, transform: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` under the id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), root, batch_id)

    return write


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches written by :func:`write_batch`, with ``batch_id``.

    An empty result (no batch written yet) keeps the declared schema.
    """
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(root)
    except Exception as exc:  # no batch folder yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], full)
    return df


def latest_by_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` per key, for update-mode logs in
    which every batch carries the new value of each key it touched.  NULL
    keys form their own group."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has consumed all
    input, raising its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
