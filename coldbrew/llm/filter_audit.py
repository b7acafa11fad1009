"""How document filters interact when they are applied one after another.

A document is removed by the first filter of an order that it fails.  All
orders that begin with the same filters stand next to each other in the
lexicographic list of orders, so a set of failed filters is removed at a given
step in whole intervals of that list.  Documents are therefore counted once per
set of failed filters; the counts are added at the start of each interval and
taken off at its end, and running sums give the removals of every order.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldbrew.llm.common import small_batches, stage, texts

#: Filters by letter; the position of a letter is its bit in a set of failures.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer distinct words than half of all words",
    "C": "more than 2% capital letters",
    "D": "a markup symbol",
    "E": "the text of a document with a smaller id",
}
LEAST_WORDS = 200
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
COPY_BIT = 1 << list(FILTERS).index("E")


def text_failures(text: str) -> int:
    """Bits of the filters that the text fails by itself (all but E)."""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    failed = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 2 * len(text),
        len(raw) != len(raw.translate(None, SYMBOLS)),
    )
    return sum(1 << bit for bit, fails in enumerate(failed) if fails)


def filter_failures(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)`` per row of ``documents``: the source ("" if
    NULL) and the bits of all filters that the document fails.

    A NULL text counts as empty.  Of equal texts, all rows with the smallest id
    pass the filter for copies; a row without an id is a copy unless no equal
    text has one.  Only digests of texts are compared, and they meet their
    first document by digest and id, so a text with very many copies stays
    spread over tasks.
    """

    def run(batches):
        for batch in small_batches(batches):
            held = texts(batch)
            failed = pa.array([text_failures(text) for text in held], pa.int32())
            digests = pa.array([hashlib.sha256(text.encode()).digest() for text in held], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), failed, digests], ["doc_id", "part", "failed", "digest"]
            )

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    measured = stage(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), part, "text").mapInArrow(
            run, "doc_id long, part string, failed int, digest binary"
        ),
        "filter-failures",
    )
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select(
        F.col("digest").alias("first_digest"), F.col("doc_id").alias("first_id")
    )
    same = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    copied = F.when(F.col("first_digest").isNull(), COPY_BIT).otherwise(0)
    return measured.join(firsts, same, "left").select("doc_id", "part", F.col("failed").bitwiseOR(copied).alias("failed"))


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """``(failed, step, start, end)``: a document with these failures is removed
    at this step in the orders number ``start`` to ``end`` (exclusive) of the
    lexicographic list.  The start is the sum of the Lehmer digits of the steps
    so far, each times the number of orders that share them."""
    found = []

    def follow(failed: int, left: list[int], start: int) -> None:
        size = factorial(len(left) - 1)
        for digit, bit in enumerate(left):
            first = start + digit * size
            if failed >> bit & 1:
                found.append((failed, filters - len(left) + 1, first, first + size))
            else:
                follow(failed, left[:digit] + left[digit + 1 :], first)

    for failed in range(1, 1 << filters):
        follow(failed, list(range(filters)), 0)
    return found


def _by_filter(letters: str, count) -> Column:
    return F.array(*(F.coalesce(F.sum(F.when(count(1 << bit), F.col("n"))), F.lit(0)) for bit in range(len(letters))))


def audit_orders(counts: DataFrame, letters: str = "".join(FILTERS)) -> DataFrame:
    """One row per part, order of the filters and step, with what the filter of
    that step does there.

    ``counts`` holds ``(part, failed, n, good, toxic)``: how many documents of
    a part have exactly these failures, and how many of them are labelled good
    or toxic.  Result: ``kept`` documents after the step, ``removed`` by it,
    ``redundant`` ones that fail its filter but went earlier, ``unique_fails``
    of its filter alone, ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, what its filter removes in all orders together.
    """
    spark, orders = counts.sparkSession, ["".join(order) for order in permutations(letters)]
    # At most filters! rows for each set of failures, whatever the data.
    intervals = F.broadcast(
        spark.createDataFrame(removal_intervals(len(letters)), "failed int, step int, start int, end int")
    )
    measures = ("n", "good", "toxic")
    ends = F.array(
        F.struct(F.col("start").alias("rank"), *measures),
        F.struct(F.col("end").alias("rank"), *((-F.col(name)).alias(name) for name in measures)),
    )
    changes = counts.join(intervals, "failed").select("part", "step", F.inline(ends)).where(F.col("rank") < len(orders))
    totals = counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        _by_filter(letters, lambda bit: F.col("failed").bitwiseAND(F.lit(bit)) != 0).alias("fails"),
        _by_filter(letters, lambda bit: F.col("failed") == bit).alias("alone"),
    )
    steps = totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"),
        *(F.lit(0).cast("long").alias(name) for name in measures),
    )
    at_rank = changes.unionByName(steps).groupBy("part", "step", "rank").agg(*(F.sum(name).alias(name) for name in measures))
    so_far = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    removed = at_rank.select("part", "step", "rank", *(F.sum(name).over(so_far).alias(name) for name in measures))
    order = F.element_at(F.lit(orders), F.col("rank") + 1)
    earlier = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    named = removed.join(totals, "part").select(
        "*", order.alias("filter_order"), F.instr(F.lit(letters), F.substring(order, F.col("step"), F.lit(1))).alias("filter")
    )
    return named.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("n").over(earlier)).alias("kept"),
        F.col("n").alias("removed"),
        (F.element_at("fails", F.col("filter")) - F.col("n")).alias("redundant"),
        F.element_at("alone", F.col("filter")).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_orders` of :data:`FILTERS` for each source of ``documents``.

    ``labels`` has ``(doc_id, quality, toxic)``; a document is good or toxic if
    any of its labels says 1.  Repeated documents count each time; without
    documents there are no rows.  Other columns do not matter.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic")
    )
    counts = (
        filter_failures(documents)
        .join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )
    return audit_orders(stage(counts, "filter-counts"))
