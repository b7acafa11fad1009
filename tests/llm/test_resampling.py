"""Resampling against a plain computation with a regular expression."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from coldbrew.llm.resampling import resample

DOCUMENTS = [  # made-up texts
    *((i, f"Word{i % 7} and-more Ünïcode text_{i % 5} " * (3 + i % 4)) for i in range(60)),
    (60, None), (61, ""), (62, "..."), (63, "one"), (64, "two words"), (65, "longer text " * 100_000), (5, DUPLICATE := "repeated id " * 20), (5, DUPLICATE),
]
TARGET = [(1, "Word3 and more text"), (2, None), (2, "word5 " * 9)]


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def _expected(documents, target):
    s, t = (Counter(b for _, text in rows for b in _features(text)[1]) for rows in (documents, target))
    all_s, all_t = s.total(), t.total()
    rows = []
    for doc_id, text in documents:
        words, buckets = _features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    ranked = sorted((row for row in rows if row[1] >= 20), key=lambda row: (-row[4], row[0]))
    drawn = ranked[: 25 * len(ranked) // 100]
    return Counter([*((*row, rank) for rank, row in enumerate(drawn, 1)), *((*row, None) for row in [*ranked[len(drawn) :], *(r for r in rows if r[1] < 20)])])


def test_matches_a_plain_computation(spark):
    documents = spark.createDataFrame([(*row, 1, 2) for row in DOCUMENTS], "doc_id int, text string, rank int, number int")
    target = spark.createDataFrame(TARGET, "item_id int, text string")
    found = resample(documents, target, percent=25)
    assert Counter(map(tuple, found.collect())) == _expected(DOCUMENTS, TARGET)
    assert resample(documents.limit(0), target).count() == 0
    assert Counter(map(tuple, resample(documents, target.limit(0), percent=25).collect())) == _expected(DOCUMENTS, [])
