"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from coldbrew.session import fresh_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    This cuts the lineage (a lost executor rereads files instead of repeating
    earlier steps) and lets Spark plan later joins from measured sizes.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


#: Bytes of text that a task turns into Python objects at a time.
HELD_BYTES = 8 << 20


#: What an element of a list weighs against a byte of text.
ELEMENT_BYTES = 64


def _weights(column: pa.Array) -> np.ndarray:
    nested = pa.types.is_list(column.type)
    sizes = pc.fill_null(pc.list_value_length(column) if nested else pc.binary_length(column), 0)
    return sizes.to_numpy(zero_copy_only=False).astype(np.int64) * (ELEMENT_BYTES if nested else 1)


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in batches of about
    :data:`HELD_BYTES` of the given column of texts or lists; a row that is
    larger alone stays whole."""
    for batch in batches:
        sizes = _weights(batch.column(column))
        part = np.cumsum(sizes) // HELD_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=False):
            yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column of an Arrow batch, NULL as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def list_array(lengths: list[int], values: pa.Array) -> pa.Array:
    """An Arrow list column from the length of each list and all values."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


# Bits k and k + 32 of a hash, each counted in its own half of a 64-bit sum.
_PAIR = np.uint64(0x0000000100000001)
_LOW = np.uint64(0xFFFFFFFF)


def simhash(groups: list[np.ndarray]) -> np.ndarray:
    """One 64-bit fingerprint per group of hashes, none of them empty: a bit is
    set when more than half of the group's hashes set it."""
    hashes, sizes = np.concatenate(groups), np.array([len(group) for group in groups], np.uint64)
    starts = np.append(0, np.cumsum(sizes[:-1])).astype(np.int64)
    result = np.zeros(len(groups), np.uint64)
    for bit in range(32):
        counts = np.add.reduceat((hashes >> np.uint64(bit)) & _PAIR, starts)
        low, high = counts & _LOW, counts >> np.uint64(32)
        result |= (low * np.uint64(2) > sizes).astype(np.uint64) << np.uint64(bit)
        result |= (high * np.uint64(2) > sizes).astype(np.uint64) << np.uint64(bit + 32)
    return result
