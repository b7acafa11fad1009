"""The filter audit against applying every order of the filters one by one."""

from collections import Counter
from itertools import permutations

from coldbrew.llm.filter_audit import FILTERS, audit_filters, removal_intervals

WORDS = " ".join(f"w{i}" for i in range(210))
ROWS = [  # made-up documents, each with other filters that it fails
    (1, WORDS, "web"), (2, WORDS, "web"), (3, WORDS, "books"), (3, WORDS, "books"), (4, None, "web"), (5, "", None),
    (6, "same words " * 150, ""), (7, "SHOUTED # mark", "web"), (8, WORDS + " #", "web"), (9, WORDS.upper(), "books"),
    (10, "x y " * 300_000, "books"), (11, "short text", "web"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 0, None), (7, None, 1), (8, 1, 0), (None, 1, 1), (99, 1, 1)]


def _fails(doc_id, text):
    text = text or ""
    words = [word for word in text.translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if word]
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": any((other or "") == text and number < doc_id for number, other, _ in ROWS),
    }


def _expected():
    good, toxic = ({doc for doc, *flags in LABELS if flags[at] == 1} for at in (0, 1))
    parts, shapley = {part or "" for _, _, part in ROWS}, Counter()
    documents = [(doc_id, part or "", _fails(doc_id, text)) for doc_id, text, part in ROWS]
    rows = {}
    for part in parts:
        here = [(doc_id, fails) for doc_id, p, fails in documents if p == part]
        for order in permutations(FILTERS):
            left = here
            for step, name in enumerate(order, 1):
                gone = [doc_id for doc_id, fails in left if fails[name]]
                left = [(doc_id, fails) for doc_id, fails in left if not fails[name]]
                failing = sum(fails[name] for _, fails in here)
                alone = sum(fails[name] and sum(fails.values()) == 1 for _, fails in here)
                shapley[part, name] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), failing - len(gone), alone, sum(d in good for d in gone), sum(d in toxic for d in gone)
                )
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_matches_every_order_applied(spark):
    documents = spark.createDataFrame([(*row, 1, "clash") for row in ROWS], "doc_id long, text string, source string, failed int, part string")
    labels = spark.createDataFrame(LABELS, "doc_id int, quality int, toxic int")
    found = audit_filters(documents, labels).collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == _expected()
    assert audit_filters(documents.limit(0), labels).count() == 0
    assert audit_filters(documents, labels.limit(0)).count() == len(found)


def test_intervals_remove_each_failure_once_per_order():
    for failed in range(1, 16):
        ranks = Counter(rank for mask, _, start, end in removal_intervals(4) if mask == failed for rank in range(start, end))
        assert ranks == Counter(range(24))
