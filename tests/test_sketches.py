"""Heavy-hitter summaries keep their error bound on skewed made-up words."""

from __future__ import annotations

from collections import Counter

from coldbrew.operators.words import approx_top_words


def test_heavy_hitters_bound_with_small_capacity(spark):
    # Made-up lines: a Zipf-like vocabulary, spread over several partitions.
    words = []
    for rank in range(1, 400):
        words += [f"w{rank}"] * max(1, 4000 // rank)
    lines = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, value string").repartition(5)
    exact = Counter(words)
    n = len(words)
    support, error = 0.04, 0.02
    got = {r.word: r.est_count for r in approx_top_words(df, support, error).collect()}
    for word, count in exact.items():
        if count >= support * n:
            assert word in got
        if count < (support - error) * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= error * n
