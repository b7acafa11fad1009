"""Vector search against a full comparison."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldbrew.llm import vector_search
from coldbrew.llm.vector_search import Blocks, best_matches


def _expected(rows, k):
    usable = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            terms = [math.floor(256 * x) for x in vector]
            usable[vec_id] = min(usable.get(vec_id, terms), terms)
    found = {}
    for query in usable:
        if query % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[query], terms, strict=False)), other) for other, terms in usable.items() if other != query)
            found |= {(query, rank): (other, -score) for rank, (score, other) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("cell", [7, 16_384])
def test_matches_a_full_comparison(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_search, "CELL_VECTORS", cell)
    monkeypatch.setattr(vector_search, "CELL_QUERIES", cell)
    pick = random.Random(2)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(4)]) for i in range(60)]
    rows += [(100 + i, [0.5, 0.5, -0.5, 0.25]) for i in range(30)]  # ties
    rows += [rows[3], (9, [0.1, 0.2, 0.3, 0.4]), (201, None), (202, []), (203, [0.1, None]), (204, [float("nan")]), (205, [float("inf")])]
    rows += [(None, [1.0]), (207, [-2.0]), (-3, [1.0, 2.0, 3.0, 4.0, 5.0])]
    table = spark.createDataFrame([(*row, 1, 0.5) for row in rows], "vec_id int, embedding array<float>, rank int, score double")
    rows = [(row.vec_id, row.embedding) for row in table.collect()]
    found = best_matches(table, F.col("vec_id") % 3 == 0).collect()
    assert {(row.query_id, row["rank"]): (row.vec_id, row.score) for row in found} == _expected(rows, 5)
    assert len(found) == len(_expected(rows, 5))


def test_few_and_no_rows_and_large_numbers(spark):
    table = spark.createDataFrame([(0, [3e6, 1.0]), (1, [3e6, 2.0])], "vec_id long, embedding array<double>")
    found = [tuple(row) for row in best_matches(table, F.lit(True)).orderBy("query_id").collect()]
    assert found == [(0, 1, 1, 768_000_000**2 + 256 * 512), (1, 1, 0, 768_000_000**2 + 256 * 512)]
    assert best_matches(table.limit(0), F.lit(True)).count() == 0


def test_blocks_out_of_reach_are_not_scored(monkeypatch):
    numbers = np.random.default_rng(1)
    centres = numbers.integers(-9, 10, (20, 8)) * 100.0
    vectors = np.repeat(centres, 50, 0) + numbers.integers(-5, 6, (1000, 8))
    blocks, scored = Blocks(np.arange(1000), vectors, 50), []
    merge = Blocks._score
    monkeypatch.setattr(Blocks, "_score", lambda self, here, part, *rest: (scored.append(len(here)), merge(self, here, part, *rest)))
    query, row, score = blocks.best(np.full(20, -1), centres, 5)
    for number in range(20):
        full = vectors @ centres[number]
        best = np.lexsort((np.arange(1000), -full))[:5]
        assert row[query == number].tolist() == best.tolist() and score[query == number].tolist() == full[best].tolist()
    assert sum(scored) < 20 * 20 / 4
