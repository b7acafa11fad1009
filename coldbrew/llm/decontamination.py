"""Passages of benchmark items in documents, by SimHash windows.

Documents are compared with each item through windows of the item's size.  A
window's fingerprint is looked up by its blocks: of six blocks at least one
differs in two bits or fewer whenever the whole differs in 17 or fewer, so each
item is stored under all values that near its blocks.  The exact similarity of
the shingles, weighted by how often they occur, then decides.

Everything is DataFrame expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldbrew.llm.common import stage

SHINGLE_WORDS = 5
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
MAX_BITS = 17
_LANES = 0x0001000100010001


def with_shingles(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the hashes of all runs of five words in place of ``text``
    (none, if there are fewer words).  Words are letters and digits in lower
    case."""
    split = df.withColumn("words", F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), ""))
    runs = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(0))
    # The words of a run are brought together first: the function then depends
    # on nothing but its argument, and the text is split once.
    run = F.arrays_zip(*(F.slice("words", first, runs).alias(f"w{first}") for first in range(1, SHINGLE_WORDS + 1)))
    return split.withColumn(name, F.transform(run, lambda words: F.xxhash64(words))).drop("words", "text")


def fingerprint(name: str) -> Column:
    """SimHash of a column of at most 65,535 hashes.  Each of 16 sums counts
    four bits at once, in 16 bits of a long each."""
    lanes = range(16)
    zero = ", ".join(f"0L AS c{bit}" for bit in lanes)
    add = ", ".join(f"s.c{bit} + (shiftrightunsigned(h, {bit}) & {_LANES}L) AS c{bit}" for bit in lanes)
    majority = " | ".join(
        f"IF((shiftrightunsigned(s.c{bit}, {lane}) & 65535) * 2 > size({name}), shiftleft(1L, {lane + bit}), 0L)"
        for bit in lanes
        for lane in range(0, 64, 16)
    )
    return F.expr(f"aggregate({name}, struct({zero}), (s, h) -> struct({add}), s -> {majority})")


def shared_shingles(a: str, b: str) -> Column:
    """Size of the intersection of two columns of hashes, repeats included."""

    def count(name: str, value: Column) -> Column:
        return F.size(name) - F.size(F.array_remove(name, value))

    return F.aggregate(
        F.array_distinct(a), F.lit(0), lambda total, value: total + F.least(count(a, value), count(b, value))
    )


def _blocks(name: str, near: bool) -> Column:
    """The blocks of a fingerprint as ``(block, bits)``; with ``near``, also all
    values of a block that differ in one or two bits."""
    found = []
    for block, (start, width) in enumerate(BLOCKS):
        flips = [sum(1 << bit for bit in bits) for n in range(3 if near else 1) for bits in combinations(range(width), n)]
        bits = f"shiftrightunsigned({name}, {start}) & {(1 << width) - 1}L"
        found.append(
            f"transform(array({', '.join(map(str, flips))}), flip -> struct({block} AS block, ({bits}) ^ flip AS bits))"
        )
    return F.expr(f"concat({', '.join(found)})")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, similarity, start_word)`` for every document that
    holds a passage at least that similar to an item's text; ``start_word`` is
    where the most similar window begins.

    Similarity is the weighted Jaccard index of five-word shingles between an
    item and a window with as many words.  Windows are tried wherever they
    start with one of the item's shingles and share enough of them to reach the
    similarity.  Items and documents with fewer than five words, and those
    without text or id, match nothing.  Rows that share an id count as one.
    """
    items = with_shingles(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text"), "item")
    items = stage(items.where("item_id is not null and size(item) > 0").distinct(), "items")
    items = items.withColumn("n", F.size("item"))
    wanted = stage(items.select(F.explode("item").alias("shingle"), "n").distinct(), "item-shingles")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        "doc_id is not null and text is not null"
    )
    # The outer forms of explode() keep Spark from evaluating arrays twice, to
    # filter out empty ones; the joins drop what they add.
    shared = (
        with_shingles(documents, "hashes")
        .select("doc_id", F.posexplode_outer("hashes").alias("at", "shingle"))
        .join(wanted, "shingle")
    )
    # Of n shingles on both sides, this many are shared at the similarity.
    needed = F.ceil(F.col("n") * (2 * similarity / (1 + similarity)) - 1e-9).cast("int")
    dense = (
        shared.groupBy("doc_id", "n")
        .agg(F.array_sort(F.collect_set("at")).alias("places"))
        .withColumn("needed", needed)
        .where("size(places) >= needed")
    )
    last = F.slice("places", F.col("needed"), F.size("places") - F.col("needed") + 1)
    pairs = F.filter(
        F.arrays_zip(F.slice("places", 1, F.size(last)).alias("start"), last.alias("last")),
        lambda pair: pair["last"] < pair["start"] + F.col("n"),
    )
    starts = dense.select(F.col("doc_id").alias("of"), "n", pairs["start"].alias("starts")).where("size(starts) > 0")
    starts = stage(starts, "windows")
    windows = (
        with_shingles(documents.join(starts, documents.doc_id == starts.of), "hashes")
        .select("doc_id", "n", "hashes", F.explode_outer("starts").alias("start_word"))
        .select("doc_id", "n", "start_word", F.slice("hashes", F.col("start_word") + 1, F.col("n")).alias("window"))
        .withColumn("window_print", fingerprint("window"))
        .select("*", F.explode_outer(_blocks("window_print", near=False)).alias("at"))
        .select("*", "at.block", "at.bits")
    )
    stored = (
        items.withColumn("item_print", fingerprint("item"))
        .select("*", F.explode_outer(_blocks("item_print", near=True)).alias("at"))
        .select("item_id", "n", "item", "item_print", "at.block", "at.bits")
    )
    stored = stage(stored, "item-blocks")
    near = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= MAX_BITS
    return (
        windows.join(stored, ["n", "block", "bits"])
        .where(near)
        .select("doc_id", "item_id", "start_word", "n", shared_shingles("window", "item").alias("both"))
        .withColumn("similarity", F.col("both") / (2 * F.col("n") - F.col("both")))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start_word")).alias("place"))).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("start_word"))
        .where(F.col("similarity") >= similarity)
    )
