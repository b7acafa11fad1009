"""Repeated byte strings against a search through all of them."""

import random

from coldbrew.llm import substrings
from coldbrew.llm.substrings import without_repeated_strings

LENGTH = 50


def brute_force(rows):
    """``doc_id -> (removed, kept)`` by looking up every string."""
    first = {}
    for number, text in sorted(rows):
        raw = (text or "").encode()
        for i in range(len(raw) - LENGTH + 1):
            first.setdefault(raw[i : i + LENGTH], number)
    result = {}
    for number, text in rows:
        raw = (text or "").encode()
        covered = set()
        for i in range(len(raw) - LENGTH + 1):
            if first[raw[i : i + LENGTH]] < number:
                covered.update(range(i, i + LENGTH))
        result[number] = len(covered), bytes(b for i, b in enumerate(raw) if i not in covered)
    return result


def made_up_rows():
    """Invented texts: copies, shifted passages, repeats and odd values."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randrange(1, 8))) for _ in range(60)]
    passages = [" ".join(pick.choices(words, k=pick.randrange(5, 40))) for _ in range(12)]
    rows = []
    for number in range(120):
        parts = [pick.choice(passages) if pick.random() < 0.4 else " ".join(pick.choices(words, k=15)) for _ in range(4)]
        text = " ".join(parts)
        cut = pick.randrange(0, 30)
        rows.append((number, text[cut : len(text) - cut]))
    rows += [(200, None), (201, ""), (202, "short"), (203, "x" * 400), (204, "y" + "x" * 60), (205, "ab" * 300), (206, "ab" * 26)]
    return [*rows, (-7, rows[3][1]), (300, rows[3][1])]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    found = without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), LENGTH)
    actual = {r.doc_id: (sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in found.collect()}
    assert actual == brute_force(rows)


def test_one_line_in_most_documents(spark, monkeypatch):
    """The shared line's triggers are crowded; its phrases are split, and the
    result stays the same."""
    pick, line = random.Random(8), "this made-up notice stands in most of the documents that the test builds"
    rows = []
    for number in range(600):
        own = ["".join(pick.choices("abcdefgh ", k=pick.randrange(20, 90))) for _ in range(2)]
        rows.append((number, own[0] + line + own[1] if number % 3 else own[0]))
    rows += [(number + 1000, rows[number][1]) for number in range(0, 40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    split, seen = substrings._crowded_slots, []
    monkeypatch.setattr(substrings, "_crowded_slots", lambda *args: seen.append(split(*args)) or seen[-1])
    found = without_repeated_strings(documents, LENGTH)
    actual = {r.doc_id: (sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in found.collect()}
    assert len(seen[0])
    assert actual == brute_force(rows)


def test_extra_columns_and_empty_table(spark):
    schema = "doc_id long, text string, runs int, removed string, bucket int"
    assert without_repeated_strings(spark.createDataFrame([], schema)).collect() == []
    row = without_repeated_strings(spark.createDataFrame([(1, "kept", 2, "x", 3)], schema)).first()
    assert (row.n_bytes, row.removed, bytes(row.kept)) == (4, [], b"kept")
