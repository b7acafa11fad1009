"""Exact search for the vectors with the highest inner products.

Vectors are searched in blocks of neighbouring vectors.  The largest and the
smallest value of every component in a block bound what a query can score
there.  Each query visits its most promising blocks first and stops when no
other block can beat the worst of the results it has, so the results are those
of a full comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldbrew.llm.common import stage

#: Vectors that one bound covers.
BLOCK_VECTORS = 256
#: Vectors, and queries, that meet in one task.
CELL_VECTORS = 16_384
CELL_QUERIES = 16_384
#: Queries that a task compares at a time.
HELD_QUERIES = 1024
#: Doubles add and multiply whole numbers below this exactly.
EXACT = 2.0**53


def scaled_vectors(table: DataFrame, vector: str, factor: int) -> DataFrame:
    """``(vec_id, terms)``: each component times ``factor``, rounded down.
    Vectors without id, NULL, with a component that is NULL or not finite, or
    too large for a whole number of 64 bits are left out."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * factor))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * factor) < 2.0**63))
    ids = F.col("vec_id").cast("long").alias("vec_id")
    return table.where(usable & F.col("vec_id").isNotNull()).select(ids, scaled.alias("terms"))


def _matrix(terms: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows, the short ones filled up with zeros."""
    terms = terms.combine_chunks()
    lengths = terms.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(terms), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = terms.flatten().to_numpy(zero_copy_only=False)
    return rows


def neighbour_order(vectors: np.ndarray, size: int) -> np.ndarray:
    """An order in which vectors near each other share a block of ``size``:
    halves are split at the component that varies most."""
    done, left = [], [np.arange(len(vectors))]
    while left:
        rows = left.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        values = vectors[rows]
        values = values[:, np.argmax(values.max(0) - values.min(0))]
        half = size * math.ceil(len(rows) / size / 2)
        order = np.argpartition(values, half)
        left += [rows[order[half:]], rows[order[:half]]]
    return np.concatenate(done)


class Blocks:
    """Vectors with their ids, in blocks with bounds.  ``ids`` ascend, so that
    of equal scores the smallest row wins."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, size: int = BLOCK_VECTORS) -> None:
        self.ids, self.rows = ids, neighbour_order(vectors, size)
        self.vectors, self.starts = vectors[self.rows], np.arange(0, len(ids), size)
        self.size = size
        self.high = np.maximum.reduceat(self.vectors, self.starts)
        self.low = np.minimum.reduceat(self.vectors, self.starts)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the query, row and score of the ``k`` best rows of each query."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        visits = np.argsort(-bounds, axis=1, kind="stable")
        scores = np.full((len(queries), k), -np.inf if bounds.dtype == float else np.iinfo(np.int64).min)
        rows = np.full((len(queries), k), -1)
        going = np.arange(len(queries))
        for visit in range(len(self.starts)):
            block = visits[going, visit]
            # An equal score can still win by its smaller id.
            promising = (bounds[going, block] >= scores[going, -1]) | (rows[going, -1] < 0)
            going, block = going[promising], block[promising]
            for number in np.unique(block):
                here = going[block == number]
                part = slice(self.starts[number], self.starts[number] + self.size)
                self._score(here, part, query_ids, queries, scores, rows)
        query, place = np.nonzero(rows >= 0)
        return query, rows[query, place], scores[query, place]

    def _score(self, here, part, query_ids, queries, scores, rows) -> None:
        """Merges the scores of one block into the best of the queries ``here``."""
        found = queries[here] @ self.vectors[part].T
        own = self.ids[self.rows[part]] == query_ids[here, None]
        hit, column = np.nonzero(((found >= scores[here, -1:]) | (rows[here, -1:] < 0)) & ~own)
        held, place = np.nonzero(rows[here] >= 0)
        query = here[np.append(held, hit)]
        row = np.append(rows[here][held, place], self.rows[part][column])
        score = np.append(scores[here][held, place], found[hit, column])
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        first = place < scores.shape[1]
        scores[query[first], place[first]] = score[first]
        rows[query[first], place[first]] = row[first]


def search_cell(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """``(query_id, vec_id, score)`` of the ``k`` best vectors for each query.

    Scores are exact: doubles are used where they are, otherwise whole numbers
    of 64 bits.  Rows that repeat an id count once, with the smallest vector.
    """
    found = []
    if len(vectors) and len(queries):
        width = max(int(table["terms"].combine_chunks().value_lengths().to_numpy().max()) for table in (vectors, queries))
        (ids, rows), (query_ids, query_rows) = (_distinct(table, max(width, 1)) for table in (vectors, queries))
        if float(np.abs(rows).max()) * float(np.abs(query_rows).max()) * width < EXACT:
            rows, query_rows = rows.astype(float), query_rows.astype(float)
        blocks = Blocks(ids, rows)
        for start in range(0, len(query_ids), HELD_QUERIES):
            part = slice(start, start + HELD_QUERIES)
            query, row, score = blocks.best(query_ids[part], query_rows[part], k)
            found.append((query_ids[part][query], ids[row], score.astype(np.int64)))
    columns = [np.concatenate(column) for column in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _distinct(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids, rows = table["vec_id"].to_numpy(), _matrix(table["terms"], width)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*rows.T[::-1], ids))
    ids, rows = ids[order], rows[order]
    new = np.append(True, np.diff(ids) != 0)
    return ids[new], rows[new]


def best_matches(table: DataFrame, is_query: Column, vector: str = "embedding", k: int = 5, factor: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``table`` with
    ``is_query``, the ``k`` other rows with the highest inner product, fewer if
    there are no more; equal scores go to the smaller ``vec_id``.

    Components are taken times ``factor``, rounded down, and scores must fit in
    64 bits.  See :func:`scaled_vectors` for the vectors that take no part.  A
    vector that is shorter than another counts as filled up with zeros.

    All vectors are dealt by their ids into groups of about
    :data:`CELL_VECTORS`, all queries into groups of about :data:`CELL_QUERIES`.
    Every group of queries meets every group of vectors in a task of its own, so
    the size of a task does not depend on that of the table.
    """
    vectors = stage(scaled_vectors(table, vector, factor), "vectors")
    queries = stage(scaled_vectors(table.where(is_query), vector, factor), "query-vectors")
    groups = math.ceil(vectors.count() / CELL_VECTORS) or 1
    query_groups = math.ceil(queries.count() / CELL_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        group = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own)
        return rows.select("*", group, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    cells = (
        dealt(vectors, "vectors", groups, "queries", query_groups).groupBy("vectors", "queries"),
        dealt(queries, "queries", query_groups, "vectors", groups).groupBy("vectors", "queries"),
    )
    found = cells[0].cogroup(cells[1]).applyInArrow(
        lambda left, right: search_cell(left, right, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
