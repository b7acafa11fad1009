"""Text operators on small made-up documents, against plain computations."""

import json
import os
import re

import numpy as np
import xxhash

from coldbrew.llm import personal_data as pii
from coldbrew.llm.bpe import decode_documents, encode_documents
from coldbrew.llm.near_copies import near_copies
from coldbrew.llm.preferences import format_preferences
from coldbrew.llm.quality import ablation, passes, quality_ledger
from coldbrew.llm.unigram import TrieCounter, count_tokens

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"
PASSAGE = " ".join(f"w{i * i % 97}x{i}" for i in range(70))
TEXTS = [
    (5, "One two three four five six seven"),
    (3, "one two  three four five six\nseven"),
    (9, None),
    (8, ""),
    (7, "Ünïcode 's <|endoftext|> ΣΑΣ 12 words " * 3),
    (11, PASSAGE),
    (12, "before it all " + PASSAGE.replace("w9x3 ", "changed ") + " and after"),
]


def documents(spark, rows=TEXTS):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)


def test_near_copies(spark):
    found = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in near_copies(documents(spark), 3).collect()}
    for number, text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
        expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert found[number][0] == expected
    assert found[5][1] == found[3][1] == 3 and found[9][1] == found[8][1] == 8
    assert near_copies(documents(spark).limit(0), 3).count() == 0


def test_encoding_matches_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in decode_documents(encode_documents(documents(spark), path), path).collect():
        ids = library.encode(dict(TEXTS)[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_personal_data_rules():
    text = "mail a.b@c.d.org, 10.0.0.1 and 999.1.1.1 or +1 (714) 555-9345; card 4111 1111 1111 1111."
    assert [(kind, text[a:b]) for kind, a, b in pii.find_personal_data(text)] == [
        ("email", "a.b@c.d.org"), ("ip", "10.0.0.1"), ("phone", "+1 (714) 555-9345"), ("card", "4111 1111 1111 1111"),
    ]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    pick = np.random.default_rng(1)
    for _ in range(3000):
        made = "".join(pick.choice(list("ab@.- "), 14))
        assert pii.find_emails(made) == [m.span() for m in email.finditer(made)]


def test_personal_data_without_proposals(spark):
    rows = pii.personal_data(documents(spark)).collect()
    assert len(rows) == len(TEXTS) and not any(row.found or row.added for row in rows)


def test_quality_ledger(spark):
    ledger = quality_ledger(documents(spark)).cache()
    kept = {r.doc_id for r in ledger.where(passes("v1")).collect()}
    assert kept == {11, 12}
    assert {r.rule: r.n_failed for r in ablation(ledger, "v1").collect()}["few_words"] == 5


def test_token_counts(spark):
    pieces = {"▁": -3.0, "▁a": -2.0, "b": -2.5, "ab": -2.6, "▁ab": -9.0, "c": -1.0}
    counter = TrieCounter(pieces)
    counter.insert(["▁ab", "▁abc", "▁aé", "▁"])
    assert counter.counts == {"▁ab": 2, "▁abc": 3, "▁aé": 3, "▁": 1}
    rows = count_tokens(documents(spark, [(1, "ab abc"), (2, None)]), pieces).collect()
    assert [tuple(row) for row in rows] == [(1, 2, 5), (2, 0, 0)]


def test_preferences(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "Hi"), ("assistant", "Hello!"), ("assistant", None)
    turns = "array<struct<role: string, text: string>>"
    pairs = spark.createDataFrame([(1, [ask, good], [ask, bad]), (2, None, [ask])], f"pair_id long, chosen {turns}, rejected {turns}")
    first, second = format_preferences(pairs).collect()
    assert first.prompt == "<|user|>\nHi<|end|>\n" and first.n_common_turns == 1
    span = first.chosen_train[0]
    assert first.chosen[span.start : span.end] == "Hello!<|end|>\n" and json.dumps(second.chosen) == '""'
