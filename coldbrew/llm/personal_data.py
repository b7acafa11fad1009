"""Personal data in texts: exact rules, and boosted trees for what they miss.

The rules find spans whose format alone proves them.  Generators with high
recall propose further, overlapping spans; boosted trees score these by their
format and context, and a threshold per kind, calibrated on held-out documents,
selects which are redacted too.  The trees learn from the proven spans of the
same documents: written in other notations, such as ``name (at) host``, they
are examples of what to add; written as ordinary numbers or mentions, of what
to leave alone.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coldbrew.llm.common import small_batches, stage, texts

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

NUMBER = re.compile(r"\(?[0-9][0-9 ()./-]*[0-9]")
AT = re.compile(r" ?(?:@|\(at\)|\[at\]) ?", re.IGNORECASE)
HOST = re.compile(r"[\w-]+(?:(?:\.| \. | ?(?:\(dot\)|\[dot\]) ?)[\w-]+)+", re.IGNORECASE)
PARTS = re.compile(r"[0-9]+(?: ?(?:[.,]|[(\[](?:\.|dot)[)\]]) ?[0-9]+){3}", re.IGNORECASE)
CONTEXT = 24
#: Scores are told apart in so many steps when a threshold is chosen.
SCORE_STEPS = 10_000
HINTS = (("mail", "contact"), ("ip", "host", "server"), ("card", "visa", "pay"), ("phone", "tel", "call", "fax"))

_SPAN = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_FEATURES = ("features", pa.list_(pa.float64()))
_FOUND = pa.schema(
    {
        "doc_id": pa.int64(),
        "found": pa.list_(pa.struct(_SPAN)),
        "proposed": pa.list_(pa.struct([*_SPAN, _FEATURES])),
        "examples": pa.list_(pa.struct([("label", pa.float64()), _FEATURES])),
    }
)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_emails(text: str) -> list[tuple[int, int]]:
    """Starts from each @, so that long runs without one cost nothing."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append((start, end))
        at = text.find("@", max(end, at + 1))
    return spans


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all spans that the rules prove, by start."""
    spans = [("email", *span) for span in find_emails(text)]
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 10 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def propose(text: str) -> list[tuple[str, int, int]]:
    """Overlapping spans that might be personal data, in any notation; none that
    a checksum, a range or a neighbouring letter rules out."""
    spans = []
    for at in AT.finditer(text):
        start = at.start()
        while start and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        host = HOST.match(text, at.end())
        if start < at.start() and host and re.search(r"[^\W\d_]{2,}$", host[0]):
            spans.append(("email", start, host.end()))
    for match in PARTS.finditer(text):
        numbers = NOT_DIGITS.split(match[0])
        if _stands_alone(text, match) and all(len(n) < 4 and int(n) <= 255 for n in numbers):
            spans.append(("ip", *match.span()))
    for match in NUMBER.finditer(text):
        digits = NOT_DIGITS.sub("", match[0])
        if not _stands_alone(text, match):
            continue
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
        if 10 <= len(digits) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def _stands_alone(text: str, match: re.Match[str]) -> bool:
    return not (text[match.start() - 1 : match.start()].isalnum() or text[match.end() : match.end() + 1].isalnum())


def notations(kind: str, span: str) -> tuple[list[str], list[str]]:
    """A proven span in notations that the rules miss, and what resembles it
    but is no personal data: mentions, lists, amounts, dates and plain numbers."""
    digits = NOT_DIGITS.sub("", span)
    if kind == "email":
        name, host = span.split("@")
        spelled = [host.replace(".", dot) for dot in ("(dot)", " [dot] ", " . ")]
        return (
            [f"{name} (at) {host}", f"{name}[at]{host}", f"{name} @ {host}", f"{name}(at){spelled[0]}", f"{name} [at] {spelled[1]}", f"{name} @ {spelled[2]}"],
            [f"{name} @{host}"],
        )
    if kind == "ip":
        numbers = span.split(".")
        return [dot.join(numbers) for dot in ("[.]", "(.)", " . ", "[dot]", " (dot) ")], [comma.join(numbers) for comma in (", ", ",", ". ")]
    amounts = [f"{int(digits):,}".replace(",", mark) for mark in ". "]
    if kind == "card":
        fours = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        return [mark.join(fours) for mark in (" - ", ".", "/", "  ")], amounts
    area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    country = digits[:-10] or "1"
    return (
        [f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"00{country} {area} {office} {line}", f"{country}-{area}-{office}-{line}"],
        [*amounts, digits, digits[-10:], f"20{line[:2]}-0{line[2]}-1{line[3]} 1{office[0]}", f"{digits[:5]} - {digits[5:10]}"],
    )


def examples(text: str, kind: str, start: int, end: int) -> list[tuple[float, list[float]]]:
    """Labels and features of what is proposed for a proven span, as it stands
    and rewritten: 1 for its own kind in a notation of it, else 0."""
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    right, wrong = notations(kind, text[start:end])
    result = []
    for written, real in [(text[start:end], True), *((w, True) for w in right), *((w, False) for w in wrong)]:
        made, stop = before + written + after, len(before) + len(written)
        for other, a, b in propose(made):
            if a < stop and len(before) < b:
                result.append((float(real and other == kind), describe(made, other, a, b)))
    return result


def describe(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span as numbers."""
    span, digits = text[start:end], NOT_DIGITS.sub("", text[start:end])
    before, after = text[max(0, start - CONTEXT) : start].lower(), text[end : end + 1]
    parts = [len(part) for part in NOT_DIGITS.split(span) if part]
    return [
        float(KINDS.index(kind)),
        len(span),
        len(digits),
        len(parts),
        max(parts, default=0),
        min(parts, default=0),
        parts[-1] if parts else 0,
        span.count("."),
        span.count("-"),
        span.count(" "),
        span.count("("),
        span.count("["),
        span.count(","),
        span.count("/"),
        len(set(digits)),
        float(bool(digits) and passes_luhn(digits)),
        float(before[-1:].isalnum()),
        float(after.isalnum()),
        *(float(any(hint in before for hint in hints)) for hints in HINTS),
    ]


def scan_documents(documents: DataFrame) -> DataFrame:
    """Per row the spans found by rule, the proposed ones that overlap none of
    them, and examples made from the found ones, both with their features."""

    def run(batches):
        for batch in small_batches(batches):
            rows = []
            for number, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                found = find_personal_data(text)
                covered = bytearray(len(text) if found else 0)
                for _, start, end in found:
                    covered[start:end] = b"x" * (end - start)
                proposed = [
                    {"kind": kind, "start": start, "end": end, "features": describe(text, kind, start, end)}
                    for kind, start, end in propose(text)
                    if not any(covered[start:end])
                ]
                made = [{"label": label, "features": features} for span in found for label, features in examples(text, *span)]
                spans = [dict(zip(("kind", "start", "end"), span, strict=True)) for span in found]
                rows.append({"doc_id": number, "found": spans, "proposed": proposed, "examples": made})
            yield pa.RecordBatch.from_pylist(rows, _FOUND)

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return documents.select(ids, "text").mapInArrow(run, from_arrow_schema(_FOUND))


def _thresholds(scored: np.ndarray, precision: float) -> dict[str, float]:
    """Per kind the lowest score from which on the held-out examples reach the
    precision; a kind without enough of them gets none.  ``scored`` has the
    columns kind, score, right examples and all examples, one row per score."""
    result = {}
    for number, kind in enumerate(KINDS):
        rows = scored[scored[:, 0] == number]
        rows = rows[np.argsort(-rows[:, 1])]
        right, count = np.cumsum(rows[:, 2]), np.cumsum(rows[:, 3])
        if len(good := np.flatnonzero(right >= precision * count)) and right[good[-1]] >= 20:
            result[kind] = float(rows[good[-1], 1])
    return result


def _accepted(scanned: DataFrame, precision: float) -> DataFrame | None:
    """Proposals that the trees select; None if there is nothing to learn from.

    Equal examples count as one with their number as its weight, so that all of
    them are learned from.
    """
    held_out = (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held_out")
    counted = scanned.select(held_out, F.inline("examples")).groupBy("held_out", "features", "label")
    labelled = stage(counted.agg(F.count("*").cast("double").alias("weight")), "training")
    labelled = labelled.withColumn("vector", array_to_vector("features"))
    training = labelled.where("not held_out")
    if training.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=20, maxDepth=4, stepSize=0.3, seed=1)
    model = trees.fit(training)
    score = vector_to_array("probability")[1]
    step = F.floor(score * SCORE_STEPS) / SCORE_STEPS
    scored = (
        model.transform(labelled.where("held_out"))
        .groupBy(F.col("features")[0].alias("kind"), step.alias("score"))
        .agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight"))
    )
    thresholds = _thresholds(scored.toPandas().to_numpy(), precision)
    chosen = F.lit(False)
    for kind, threshold in thresholds.items():
        chosen |= (F.col("kind") == kind) & (score >= threshold)
    proposed = scanned.select("row", F.inline("proposed")).withColumn("vector", array_to_vector("features"))
    return model.transform(proposed).where(chosen)


def _without_overlaps(spans: Column) -> Column:
    """Of overlapping spans, in order, the first."""
    return F.aggregate(
        spans,
        F.array().cast("array<struct<start:int,end:int,kind:string>>"),
        lambda kept, span: F.when(
            (F.size(kept) == 0) | (F.element_at(kept, -1)["end"] <= span["start"]), F.concat(kept, F.array(span))
        ).otherwise(kept),
    )


def personal_data(documents: DataFrame, precision: float = 0.99) -> DataFrame:
    """``(doc_id, found, added)`` per row of ``documents``: the spans ``(kind,
    start, end)`` that the rules prove, and those that the trees add to them.

    Positions count characters, the end is exclusive.  NULL and empty texts
    have no spans, and an empty table gives an empty result; repeated rows give
    repeated results.  The trees are fitted and calibrated on the examples of
    all documents; of a kind without enough examples held out to calibrate it,
    nothing is added.
    """
    scanned = stage(
        scan_documents(documents).withColumn("row", F.monotonically_increasing_id()), "personal-data"
    )
    added = _accepted(scanned, precision)
    if added is None:
        return scanned.select("doc_id", "found", F.expr("slice(found, 1, 0)").alias("added"))
    added = added.groupBy(F.col("row").alias("of")).agg(
        _without_overlaps(F.array_sort(F.collect_list(F.struct("start", "end", "kind")))).alias("spans")
    )
    kept = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.join(added, scanned.row == added.of, "left").select(
        "doc_id", "found", F.coalesce(kept, F.expr("slice(found, 1, 0)")).alias("added")
    )
