"""Repeated lines: edits counted against a plain table, and groups on small rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldbrew.llm import lines as lines_module
from coldbrew.llm.lines import fingerprints, may_be_within_edits, repeated_lines, within_edits, without_lines, word_votes
from corpus_pipeline import lines_stage


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], corner if x == y else 1 + min(row[j], row[j - 1])
    return row[-1]


def test_within_edits_matches_the_full_table():
    pick = random.Random(3)
    for _ in range(500):
        a, b = ([pick.choice("abc") for _ in range(pick.randrange(0, 9))] for _ in range(2))
        for allowed in range(10):
            assert within_edits(a, b, allowed) == (_distance(a, b) <= allowed)
            assert may_be_within_edits(a, b, allowed) or not within_edits(a, b, allowed)


def _edited(pick, line, edits):
    """The line with so many words replaced, at random places."""
    line = list(line)
    for place in pick.sample(range(len(line)), edits):
        line[place] = f"new{pick.randrange(10**6)}"
    return line


@pytest.mark.parametrize("words", [(8, 61), (25, 61)])
def test_lines_with_one_changed_word_are_found(spark, words):
    pick = random.Random(5)
    rows = []  # made-up lines, each with an edited copy
    for number in range(1000):
        line = [f"w{word}" for word in pick.sample(range(5000), pick.randrange(*words))]
        rows += [(2 * number, " ".join(line)), (2 * number + 1, " ".join(_edited(pick, line, 1)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    removed = {row.doc_id: row.kept_doc_id for row in repeated_lines(documents).collect()}
    assert all(number % 2 and kept == number - 1 for number, kept in removed.items())
    assert len(removed) >= 900


def test_short_lines_are_found_whichever_word_is_changed(spark):
    pick = random.Random(6)
    rows = []  # made-up lines, each with a copy in which one word is replaced, added or missing
    for number in range(600):
        line = [f"w{word}" for word in pick.sample(range(5000), pick.randrange(5, lines_module.SHORT_WORDS))]
        place, kind = pick.randrange(len(line)), number % 3
        copy = line[:place] + ["new"] * (kind < 2) + line[place + (kind != 1) :]
        rows += [(2 * number, " ".join(line)), (2 * number + 1, " ".join(copy))]
    rows += [(2000, "by ann"), (2001, "by ann lee"), (2002, "by ann may"), (2003, "on ann lee")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    removed = {row.doc_id: row.kept_doc_id for row in repeated_lines(documents).collect()}
    assert removed == {2 * number + 1: 2 * number for number in range(600)} | {2001: 2000, 2002: 2000}


def _changed_lines(pick):
    """Made-up documents of one line, half of them copies with two words replaced;
    then the same with many others."""
    lines = [[f"w{word}" for word in pick.sample(range(5000), 24)] for _ in range(100)]
    rows = [(i, " ".join(line)) for i, line in enumerate([*lines, *(_edited(pick, line, 2) for line in lines)])]
    others = [(1000 + i, " ".join(f"x{pick.randrange(10**9)}" for _ in range(24))) for i in range(20_000)]
    return rows, rows + others


def test_similar_lines_are_found_among_any_number_of_others(spark):
    few, many = (
        {tuple(row) for row in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        for rows in _changed_lines(random.Random(8))
    )
    assert few and few == many


def test_the_corpus_loses_the_same_lines_among_any_number_of_others(spark):
    few, many = (
        {row.doc_id for row in lines_stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").where("text = ''").collect()}
        for rows in _changed_lines(random.Random(9))
    )
    assert few and few == many


def test_few_unwanted_rows_are_joined_however_many_are_wanted(spark):
    rows = spark.range(3_000_000).select(F.xxhash64("id").alias("key"), "id")
    for wanted in (30_000, 300_000):
        picked = lines_module.likely_wanted(rows, "key", rows.where(F.col("id") < wanted).select("key"))
        found = picked.agg(F.count_if(F.col("id") < wanted), F.count("*")).first()
        assert found[0] == wanted and found[1] < 1.1 * wanted


def test_fingerprint_is_the_majority_of_its_words():
    numbers = np.random.default_rng(4)
    words = [numbers.integers(0, 1 << 63, n, np.uint64) for n in (1, 2, 7, 300, 40_000, 5)]
    for line, found in zip(words, fingerprints(words), strict=True):
        votes = np.unpackbits(word_votes(line)[..., None].view(np.uint8), axis=-1).astype(int).sum(1)
        majority = [np.array(votes[part] * 2 > len(line)) for part in range(8)]
        assert [int(bits.sum()) for bits in majority] == [int(part).bit_count() for part in found.view(np.uint64)]


def test_groups_among_unlike_lines_that_share_words(spark, monkeypatch):
    monkeypatch.setattr(lines_module, "KEY_BITS", 3)  # so that all lines meet in some block
    pick = random.Random(7)
    lines = []  # made-up lines of few words, so that unlike ones share many pairs
    for _ in range(80):
        line = [pick.choice("abcdefghij") for _ in range(pick.randrange(6, 16))]
        lines += [line, _edited(pick, line, 1)]
    pick.shuffle(lines)
    group = list(range(len(lines)))
    for j, b in enumerate(lines):
        for i, a in enumerate(lines[:j]):
            if _distance(a, b) <= (len(a) + len(b)) * 0.2 + 1e-9:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    documents = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    removed = {row.doc_id: row.kept_doc_id for row in repeated_lines(documents).collect()}
    assert removed == {i: first for i, first in enumerate(group) if i != first}


def test_lines_of_made_up_documents(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, f"First line, kept.\n{long}\n", 1),
        (2, f"own words here\nFIRST line kept!\n{long.replace("word7 ", "")}", 1),
        (3, None, 1),
        (4, "", 1),
        (None, "First line, kept.", 1),
        (5, "\n \n...\n", 1),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, line int")
    removed = repeated_lines(documents)
    assert sorted(map(tuple, removed.collect())) == [(2, 1, 1, 0), (2, 2, 1, 1)]
    left = {row.doc_id: row.text for row in without_lines(documents, removed).collect()}
    assert left == {1: rows[0][1], 2: "own words here", 3: None, 4: "", None: "First line, kept.", 5: rows[5][1]}
    assert repeated_lines(documents.limit(0)).count() == 0
