"""Quality rules kept as a ledger of bits.

Every rule is evaluated once per document.  The ledger stores the measured
values and one bit per failed rule, so any policy (a named set of rules) and
any ablation of it is a bitwise test on the ledger, without reading texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldbrew.llm.common import texts

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: A rule's condition is true when a document fails it.  The position is the
#: rule's bit in the ledger: add new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: Versions of the filter; a document is kept if it fails none of the rules.
#: Repeated lines are measured only: line deduplication removes them and keeps
#: the rest of the document.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "symbols", "word_length"),
}


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur at least twice."""
    windows = len(words) - WINDOW_WORDS + 1
    if windows < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    combined = np.zeros(windows, np.uint64)
    for offset in range(WINDOW_WORDS):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + windows]
    order = np.argsort(combined, kind="stable")
    same = np.diff(combined[order]) == 0
    repeated = np.zeros(windows, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(repeated), 1)
    np.add.at(edges, np.flatnonzero(repeated) + WINDOW_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for one text."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - len(raw.translate(None, WHITE_SPACE))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines), len(lines) - len(set(lines)), _repeated_words(words)


def _bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def policy_mask(policy: str) -> int:
    return sum(_bit(rule) for rule in POLICIES[policy])


def quality_ledger(documents: DataFrame) -> DataFrame:
    """``(doc_id, the measures, failed_rules)`` per row of ``documents``.

    NULL and empty texts have no words and fail ``few_words``.  Each row is
    judged on its own, so repeated rows give repeated results.
    """

    def run(batches):
        for batch in batches:
            measured = np.array([measure_text(text) for text in texts(batch)], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column) for column in measured.T.copy())], ["doc_id", *MEASURES]
            )

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES)
    measured = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
    bits = [F.when(F.expr(condition), F.lit(_bit(rule))).otherwise(0) for rule, condition in RULES.items()]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``(rule, n_failed, n_only)`` with the
    documents that fail the rule, and those that fail no other rule of the
    policy (they would be kept without it).  One aggregate over the ledger."""
    mask = policy_mask(policy)
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask))
    counts = ledger.agg(
        *(F.count_if(failed.bitwiseAND(F.lit(_bit(rule))) != 0).alias(f"failed_{rule}") for rule in POLICIES[policy]),
        *(F.count_if(failed == _bit(rule)).alias(f"only_{rule}") for rule in POLICIES[policy]),
    )
    rows = [
        F.struct(F.lit(rule).alias("rule"), F.col(f"failed_{rule}").alias("n_failed"), F.col(f"only_{rule}").alias("n_only"))
        for rule in POLICIES[policy]
    ]
    return counts.select(F.inline(F.array(*rows)))
