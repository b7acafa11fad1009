"""Personal data in notations that the rules miss.  All addresses and numbers
here are made up for the tests."""

import random

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from coldbrew.llm.personal_data import find_personal_data, passes_luhn, personal_data, scan_documents


def made_up_card(pick):
    start = "4" + "".join(pick.choices("0123456789", k=14))
    return next(start + last for last in "0123456789" if passes_luhn(start + last))


def made_up_documents(count):
    """Each document holds one proven span of each kind between other words."""
    pick = random.Random(4)
    for number in range(count):
        words = ["".join(pick.choices("aehinorst", k=5)) for _ in range(5)]
        host = pick.choice(["example.com", "mail.example.org", "a-b.example.net"])
        address = ".".join(str(pick.randrange(256)) for _ in range(4))
        phone = f"+{pick.randrange(1, 99)} ({pick.randrange(100, 999)}) 555-{pick.randrange(1000, 9999)}"
        yield number, f"{words[0]} {words[1]}.{number}@{host} {words[2]} {address}, {words[3]} {phone} {words[4]} {made_up_card(pick)}"


HIDDEN = {
    "email": ["kim.lee (at) shop.example.com", "kim [at] example (dot) com", "kim_lee @ example.org"],
    "ip": ["10[.]20[.]30[.]40", "192 . 168 . 7 . 9"],
    "phone": ["(212) 555-0147", "212-555-0147", "0044 212 555 0147"],
    "card": ["4111 - 1111 - 1111 - 1111", "4111.1111.1111.1111"],
}
ORDINARY = ["8294846167456848", "2125550147", "12 345 678 901", "10, 20, 30, 40", "12 @ 4.99", "2023-04-15 10:30", "token 65f8700754181619a"]


def test_trees_add_other_notations_and_leave_ordinary_numbers(spark):
    rows = list(made_up_documents(400))
    hidden = [(kind, text) for kind, texts in HIDDEN.items() for text in texts]
    rows += [(1000 + i, f"write to {text} today") for i, (_, text) in enumerate(hidden)]
    rows += [(2000 + i, f"there were {text} of them") for i, text in enumerate(ORDINARY)]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert len(found) == len(rows)
    text_of = dict(rows)
    added = {n: [(s.kind, text_of[n][s.start : s.end]) for s in row.added] for n, row in found.items()}
    assert [added[1000 + i] for i in range(len(hidden))] == [[span] for span in hidden]
    assert [added[2000 + i] for i in range(len(ORDINARY))] == [[] for _ in ORDINARY]
    assert not any(added[number] for number in range(400))
    assert all([tuple(s) for s in row.found] == find_personal_data(text_of[n]) for n, row in found.items())


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, found int, row string, added int"
    assert personal_data(spark.createDataFrame([], schema)).collect() == []
    long = "word " * 300_000 + "a@example.com"
    rows = [(1, "a@example.com", 0, "x", 0)] * 2 + [(2, None, 0, "x", 0), (3, long, None, None, None)]
    found = personal_data(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id, len(r.found), len(r.added)) for r in found) == [(1, 1, 0), (1, 1, 0), (2, 0, 0), (3, 1, 0)]


def test_trees_learn_from_the_examples_of_all_documents(spark, monkeypatch):
    fit, weights = GBTClassifier.fit, []

    def weighed(trees, training):
        weights.append(training.agg(F.sum("weight")).first()[0])
        return fit(trees, training)

    monkeypatch.setattr(GBTClassifier, "fit", weighed)
    documents = spark.createDataFrame(list(made_up_documents(1200)), "doc_id long, text string")
    personal_data(documents)
    learned = scan_documents(documents).where("pmod(xxhash64(doc_id), 4) <> 0").select(F.inline("examples")).count()
    assert weights == [learned] and learned > 20_000
