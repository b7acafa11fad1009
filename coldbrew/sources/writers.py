"""Parquet and CSV output, always replacing the target folder.

The CSV layout is the one the promotion stream declares; it is written with
white space preserved and read back under the same options, so a round trip
keeps every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options shared by the export and every reader of it (batch or stream).
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
}

_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r][^,\r]*+)?+'
#: A line that is a whole CSV record: each quoted field ends on it.  Spark skips
#: blank lines only when it reads in parts, so these don't count.
RECORD = rf"^(?![\x00-\x20]+\z){_FIELD}(?:,{_FIELD})*+\r?\z"


def write_parquet(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write ``df`` as Parquet, replacing ``path``; no directory partitioning.

    ``num_files`` redistributes the rows round-robin into that many files
    first (one shuffle); leave it ``None`` to keep the plan's partitioning,
    which avoids a shuffle and scales with the data.
    """
    if num_files is not None:
        df = df.repartition(num_files)
    df.write.mode("overwrite").parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` as the new catalog table ``table``, with equal
    keys in one of ``buckets`` files, and return the table.

    Spark groups by these keys, and joins two tables with the same layout,
    without shuffling.  Choose ``buckets`` for files of a few hundred MB.
    """
    (
        df.repartition(buckets, *keys)
        .write.bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def export_csv(df: DataFrame, path: str, max_files: int = 8) -> None:
    """Write ``df`` as headered CSV in at most ``max_files`` files, replacing ``path``.

    The rows are redistributed round-robin, so files are equally large and only
    the final write narrows to that many tasks (a ``coalesce`` would narrow the
    read and any joins before it too).  See :func:`export_stored` for a table.
    """
    _write_csv(df.repartition(max_files), path)


def export_stored(df: DataFrame, path: str, max_files: int = 8) -> None:
    """:func:`export_csv` for plain columns of a stored table.

    A table of more than ``max_files`` partitions is written as it is read,
    several partitions to a file: that reads its compressed columns, a fraction
    of the bytes that its rows take in a shuffle.  Rows whose text holds line
    breaks get files of their own, so that all others can be read in parts
    (see :func:`read_export`).
    """
    text = [name for name, kind in df.dtypes if kind == "string"]
    has_break = F.concat_ws("", *text).rlike("[\\r\\n]")
    found = df.agg(F.count("*").alias("rows"), F.count_if(has_break).alias("broken")).first()
    in_files = DataFrame.coalesce if df.rdd.getNumPartitions() > max_files else DataFrame.repartition
    if not found.broken or max_files == 1:
        _write_csv(in_files(df, max_files), path)
        return
    own = min(max(1, round(max_files * found.broken / found.rows)), max_files - 1)
    _write_csv(in_files(df.where(~has_break), max_files - own), path)
    _write_csv(in_files(df.where(has_break), own), path, "append")


def _write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read headered CSV files under their declared schema, checking each header.

    A file can be read in parts, by several tasks, if each of its lines is a
    record.  One pass over the lines finds the files for which this is not so;
    these are read whole.
    """

    def read(multi_line: bool) -> DataFrame:
        reader = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false")
        return reader.option("multiLine", multi_line).schema(schema).csv(path)

    lines = spark.read.option("lineSep", "\n").text(path)
    file = F.col("_metadata.file_path")
    whole = [row.file for row in lines.where(~F.col("value").rlike(RECORD)).select(file.alias("file")).distinct().collect()]
    rows = read(False)
    if whole:
        rows = rows.where(~file.isin(whole)).unionByName(read(True).where(file.isin(whole)))
    return rows.select(*schema.fieldNames())
