"""Reading the input tables under their declared schemas.

Inputs are Parquet tables named ``receipts``, ``weather`` and ``text_lines``
inside a caller-supplied folder.  Reads are lazy and select only the declared
columns, so Catalyst prunes unused columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coldbrew import schemas
from coldbrew.sources.writers import CSV_OPTIONS, read_export


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and check it against ``schema``.

    A missing column or a column of another type fails the read instead of
    silently turning into NULLs.  Only the declared columns are returned, in
    declared order.  The check uses file metadata only.
    """
    df = spark.read.parquet(path)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return df.select(*schema.fieldNames())


def read_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw receipts, 14 declared columns."""
    return read_declared(spark, table_path(tables_dir, "receipts"), schemas.RECEIPTS)


def read_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather readings, 4 declared columns."""
    return read_declared(spark, table_path(tables_dir, "weather"), schemas.WEATHER)


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received text lines, 3 declared columns."""
    return read_declared(spark, table_path(tables_dir, "text_lines"), schemas.TEXT_LINES)


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV under ``schema``; columns are taken by their header names.

    Text is kept as it is, with white space, quotes and line breaks; an empty
    field is NULL.  All files of a folder have their columns in one order.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if missing := set(schema.fieldNames()) - set(header):
        raise SchemaMismatch(f"{path}: missing columns {', '.join(sorted(missing))}")
    found = T.StructType([schema[c] if c in schema.fieldNames() else T.StructField(c, T.StringType()) for c in header])
    return read_export(spark, path, found).select(*schema.fieldNames())


def read_csv_inferred(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headered CSV with inferred types, or under ``schema`` when given.

    Inference scans the data once more; pass a schema in production.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)
