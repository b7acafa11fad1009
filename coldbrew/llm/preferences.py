"""Formatting of preference pairs for training on chosen and rejected replies."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
RESULT = pa.schema(
    {
        "pair_id": pa.int64(),
        "n_common_turns": pa.int32(),
        "prompt": pa.string(),
        "chosen": pa.string(),
        "chosen_train": _SPANS,
        "rejected": pa.string(),
        "rejected_train": _SPANS,
    }
)


def common_turns(chosen: list[dict], rejected: list[dict]) -> int:
    """Number of leading turns that both conversations share."""
    for n, (a, b) in enumerate(zip(chosen, rejected, strict=False)):
        if a != b:
            return n
    return min(len(chosen), len(rejected))


def render(turns: list[dict], trained_role: str) -> tuple[str, list[dict]]:
    """The turns as text, and the spans that the loss covers: each text of the
    trained role with its end mark, in characters, end exclusive."""
    parts, spans, length = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        head, body = f"<|{role}|>\n", f"{text}<|end|>\n"
        if role == trained_role:
            spans.append({"start": length + len(head), "end": length + len(head) + len(body)})
        parts += [head, body]
        length += len(head) + len(body)
    return "".join(parts), spans


def format_preferences(pairs: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per pair with the shared prompt and two masked completions.

    ``pairs`` has ``pair_id`` and two lists ``chosen`` and ``rejected`` of turns
    ``(role, text)``.  The longest common prefix of turns is rendered once, as
    ``prompt``; ``chosen`` and ``rejected`` hold what follows it, and the
    ``_train`` columns the spans of them that are trained on, all else being
    masked.  Equal conversations have empty completions; a NULL conversation
    counts as one without turns, a NULL role or text as empty.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                chosen, rejected = row["chosen"] or [], row["rejected"] or []
                n = common_turns(chosen, rejected)
                prompt, _ = render(chosen[:n], trained_role)
                (good, good_spans), (bad, bad_spans) = (render(x[n:], trained_role) for x in (chosen, rejected))
                rows.append((row["pair_id"], n, prompt, good, good_spans, bad, bad_spans))
            yield pa.RecordBatch.from_pylist([dict(zip(RESULT.names, row, strict=True)) for row in rows], RESULT)

    turns = "array<struct<role: string, text: string>>"
    return pairs.select(
        F.col("pair_id").cast("long").alias("pair_id"), *(F.col(name).cast(turns) for name in ("chosen", "rejected"))
    ).mapInArrow(run, from_arrow_schema(RESULT))


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` with the turns ``(role, text)`` of each conversation
    in order; repeated rows count once.  Ties of the turn number are ordered by
    role and text."""
    turn = F.struct("turn", "role", "text")
    return (
        conversations.groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(turn)).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    )
