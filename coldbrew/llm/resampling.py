"""Resampling of documents towards a target distribution.

Words and runs of words are hashed into buckets.  A bucket gains what the
target texts use it more than the documents do; a document weighs the sum of
its gains.  Random noise that depends only on the document's id is added, and
the highest scores are drawn: a sample without replacement whose chances
follow the weights, and which is the same in every run.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldbrew.llm.common import small_batches, stage, texts

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
#: Lower-cases A to Z and blanks every other ASCII character that is neither a
#: letter nor a digit; bytes of other characters stay.
WORD_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def text_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def run_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to :data:`LONGEST_RUN` words.  The checksum
    of a run continues that of the run without its last word."""
    found = sums = list(map(crc32, words))
    following = [b" " + word for word in words]
    for _ in range(LONGEST_RUN - 1):
        following = following[1:]
        sums = list(map(crc32, following, sums))
        found = found + sums
    return np.array(found, np.uint32) % BUCKETS


def bucket_counts(table: DataFrame) -> list[int]:
    """How often all texts of a table use each bucket.  Tasks add up their own
    counts first, so a task sends at most one row per bucket."""

    def run(batches):
        counts = Counter()
        for batch in small_batches(batches):
            for text in texts(batch):
                counts.update(run_buckets(text_words(text)).tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["bucket", "n"]
        )

    counts = [0] * BUCKETS
    for bucket, n in table.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: list[int], target: list[int]) -> list[int]:
    """Thousandths of the logarithm of how much more likely the target is to use
    a bucket; every bucket counts once more than it was seen."""
    of_documents, of_target = float(sum(documents) + BUCKETS), float(sum(target) + BUCKETS)
    return [
        math.floor(1000 * math.log((t + 1) * of_documents / ((s + 1) * of_target)))
        for s, t in zip(documents, target, strict=True)
    ]


def draw_noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that the seed and the id decide."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def weigh_documents(documents: DataFrame, gains: list[int], seed: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` per row of ``documents``."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def run(batches):
        table = np.array(gains, np.int64)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                words = text_words(text)
                buckets = run_buckets(words)
                weight = int(table[buckets].sum())
                rows.append((doc_id, len(words), len(buckets), weight, weight + draw_noise(doc_id, seed)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return documents.select(ids, "text").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``number``, their place in the given order from 1.

    Spark sorts by ranges, so each task numbers its own range; the sizes of the
    ranges before it, one number per task, are added afterwards."""
    place = F.monotonically_increasing_id()
    ranges = stage(rows.orderBy(*order).select("*", F.shiftright(place, 33).alias("_range"), place.alias("_place")), "sorted")
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ranges.join(F.broadcast(starts), "_range")
        .withColumn("number", F.col("_start") + inside + 1)
        .drop("_range", "_place", "_start")
    )


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` per row of ``documents``.

    Of the documents with at least :data:`LEAST_WORDS` words, ``percent`` in a
    hundred (rounded down) are drawn, the highest scores first; ``rank`` counts
    them from 1 and is NULL for all others.  Equal scores are drawn by id.  NULL
    and empty texts have no features and weigh 0.  Repeated rows are drawn one
    by one; rows without an id share one noise value.  Other columns do not
    matter, and either table may be empty.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    long_enough = F.col("n_words") >= LEAST_WORDS
    weighed = numbered(weigh_documents(documents, gains, seed), long_enough.desc(), F.desc("score"), "doc_id")
    eligible = weighed.agg(F.count_if(long_enough)).first()[0]
    drawn = long_enough & (F.col("number") <= percent * eligible // 100)
    return weighed.select("doc_id", "n_words", "n_features", "weight", "score", F.when(drawn, F.col("number")).alias("rank"))
