"""Near copies of documents by SimHash and ball hashing.

Two fingerprints at most ``max_bits`` bits apart have a common fingerprint at
most half as far from both.  Every distinct fingerprint is therefore emitted
under all fingerprints within half the distance; those that meet under one of
them are near copies of each other, without comparing any other pair.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldbrew.llm.common import simhash, stage, texts
from coldbrew.llm.components import connected_components

HASH_SEED = 42
HELD_HASHES = 1_000_000


def shingle_hashes(text: str, shingle_words: int) -> list[int]:
    """XXH64 of every run of ``shingle_words`` words of the lower-cased text
    (all words, if there are fewer), repeats included."""
    words = text.encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    digest = xxhash.xxh64_intdigest
    return [
        digest(joined[start : end - 1], HASH_SEED)
        for start, end in zip([0, *ends], ends[min(shingle_words, len(words)) - 1 :], strict=False)
    ]


def fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` per row; zero for a text without words."""

    def run(batches):
        for batch in batches:
            fingerprints = np.zeros(batch.num_rows, np.uint64)
            rows, hashes, held = [], [], 0
            for row, text in enumerate(texts(batch)):
                if found := shingle_hashes(text, shingle_words):
                    rows.append(row)
                    hashes.append(np.array(found, np.uint64))
                    held += len(found)
                if held > HELD_HASHES:
                    fingerprints[rows] = simhash(hashes)
                    rows, hashes, held = [], [], 0
            if rows:
                fingerprints[rows] = simhash(hashes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(fingerprints.view(np.int64))], ["doc_id", "fingerprint"]
            )

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return documents.select(ids, "text").mapInArrow(run, "doc_id long, fingerprint long")


def near_copy_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits.

    ``fingerprints`` holds distinct values ``fingerprint`` with a ``node`` each.
    No fingerprint is repeated, so a group is at most one ball large, and a
    chain through the group connects it.
    """
    masks = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    balls = fingerprints.select("fingerprint", "node", F.explode(F.lit(signed)).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("centre"), "fingerprint", "node"
    )
    ball = Window.partitionBy("centre").orderBy("fingerprint")
    return (
        balls.select(
            "fingerprint",
            F.col("node").alias("a"),
            F.lag("fingerprint").over(ball).alias("previous"),
            F.lag("node").over(ball).alias("b"),
        )
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("previous"))) <= max_bits)
        .select("a", "b")
    )


def near_copies(documents: DataFrame, shingle_words: int = 5, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    A component holds all documents that links of at most ``max_bits`` (an even
    number) differing bits connect, and is named by its smallest ``doc_id``.
    Texts that are NULL, empty or without words have fingerprint zero and are
    linked like any other.  Repeated rows give repeated results.  A document
    without ``doc_id`` is in the component of its fingerprint; if no document
    there has an id, its component is NULL.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both fingerprints of a pair cover half of the distance")
    each = stage(fingerprint_documents(documents, shingle_words), "fingerprints")
    distinct = stage(each.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    named = distinct.where("node is not null")
    components = connected_components(near_copy_links(named, max_bits))
    classes = distinct.join(components, "node", "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id")
    )
    return each.join(classes, each.fingerprint == classes.of).select("doc_id", "fingerprint", "component_id")
