"""Removal of long byte strings that earlier documents already hold.

Documents are parsed into phrases at rolling-hash triggers.  Equal phrases
are found once, through the dictionary of distinct phrases.  Only phrases that
share a trigger but differ elsewhere are compared string by string: the strings
that start in them, the suffixes of the dictionary, are sorted by the hash of
their first bytes, which brings equal ones together in the order of documents.
A trigger that very many phrases share would fill one task; such phrases are
split into their strings before they are dealt out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldbrew.llm.common import small_batches, stage, texts
from coldbrew.llm.parsing import TRIGGER_BYTES, Powers, parse, string_hashes

#: Bytes of text whose phrases one task compares at a time.
BUCKET_BYTES = 64 << 20
#: Parts of a bucket in which strings are compared; each phrase has many.
PARTS = 8
#: Triggers are counted in this many slots for each bucket, up to the most.
#: Phrases are split in every slot with more than ``CROWDED`` times the average
#: number, and in none with less than half of that.
SLOTS, MOST_SLOTS, CROWDED = 128, 1 << 24, 16
_BLOCK = {"trigger": np.uint64, "content": np.uint64, "doc_id": np.int64, "first": np.int32, "size": np.uint8}
FOUND = "doc_id long, first int, last int, trigger long, repeated boolean"


def _repeats(content: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Which entries have the content of one with a smaller ``doc_id``."""
    order = np.lexsort((doc_id, content))
    new = np.append(True, np.diff(content[order]) != 0)[: len(order)]
    result = np.zeros(len(order), bool)
    result[order] = doc_id[order] > doc_id[order][new][np.cumsum(new) - 1]
    return result


def _phrases(ids: pa.Array, raws: list[bytes], length: int, powers: Powers) -> dict[str, np.ndarray]:
    """The phrases of a batch of texts; ``row`` is the place of their text."""
    parsed, none = [parse(raw, length, powers) for raw in raws], [np.zeros(0, np.int64)]
    counts = [len(p.first) for p in parsed]
    return {
        "trigger": np.concatenate([p.trigger for p in parsed] or none).view(np.uint64),
        "content": np.concatenate([p.content for p in parsed] or none).view(np.uint64),
        "doc_id": np.repeat(ids.to_numpy(), counts),
        "first": np.concatenate([p.first for p in parsed] or none),
        "size": np.concatenate([p.last - p.first for p in parsed] or none),
        "row": np.repeat(np.arange(len(raws)), counts),
    }


def _crowded_slots(documents: DataFrame, length: int, slots: int, phrases: int) -> np.ndarray:
    """The slots of triggers that hold far more than their share of ``phrases``,
    not counting those that one batch of texts already shows to be repeated.

    A task reports only slots with more than ``CROWDED / 2`` times its own
    average.  What it leaves out adds up to less than that many times the
    overall average, so no slot above ``CROWDED`` times the average is missed.
    """

    def run(batches):
        powers, counts = Powers(), np.zeros(slots, np.int64)
        for batch in small_batches(batches):
            found = _phrases(batch.column("doc_id"), [text.encode() for text in texts(batch)], length, powers)
            new = ~_repeats(found["content"], found["doc_id"])
            np.add.at(counts, (found["trigger"][new] % np.uint64(slots)).astype(np.int64), 1)
        slot = np.flatnonzero(counts * slots * 2 > CROWDED * counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[slot])], ["slot", "phrases"])

    counted = documents.mapInArrow(run, "slot long, phrases long").groupBy("slot").agg(F.sum("phrases").alias("phrases"))
    return np.array([row.slot for row in counted.where(F.col("phrases") * slots * 2 > CROWDED * phrases).collect()], np.uint64)


def _split(found: dict[str, np.ndarray], raws: list[bytes], length: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Each string of the given phrases as a phrase of its own, with its hash as
    trigger, and which of them repeat another."""
    parts = [
        raws[row][first : first + size + length]
        for row, first, size in zip(*(found[name].tolist() for name in ("row", "first", "size")), strict=True)
    ]
    sizes = found["size"] + 1
    hashes = string_hashes(b"".join(parts), sizes + length - 1, length)
    inside = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owner = np.repeat(found["doc_id"], sizes)
    strings = {
        "trigger": hashes,
        "content": hashes,
        "doc_id": owner,
        "first": np.repeat(found["first"], sizes) + inside,
        "size": np.zeros(len(hashes), np.int64),
    }
    return strings, _repeats(hashes, owner)


def _phrase_blocks(documents: DataFrame, length: int, buckets: int, slots: int, crowded: np.ndarray) -> DataFrame:
    """Phrases of many documents, packed column by column for each bucket of
    triggers.

    Phrases that repeat another of their batch need no comparison: they go to
    negative buckets, by document.  Phrases in crowded slots are split into
    their strings, so that a trigger that very many documents share spreads
    over all buckets.
    """

    def run(batches):
        powers = Powers()
        for batch in small_batches(batches):
            raws = [text.encode() for text in texts(batch)]
            found = _phrases(batch.column("doc_id"), raws, length, powers)
            repeated = _repeats(found["content"], found["doc_id"])
            split = ~repeated & np.isin(found["trigger"] % np.uint64(slots), crowded)
            if split.any():
                strings, again = _split({name: values[split] for name, values in found.items()}, raws, length)
                found = {name: np.concatenate([found[name][~split], strings[name]]) for name in _BLOCK}
                repeated = np.concatenate([repeated[~split], again])
            yield pack(found, repeated)

    def pack(found, repeated):
        bucket = (found["trigger"] % np.uint64(buckets)).astype(np.int64)
        bucket = np.where(repeated, -1 - found["doc_id"] % buckets, bucket)
        order = np.argsort(bucket, kind="stable")
        present, starts = np.unique(bucket[order], return_index=True)
        ends = np.append(starts[1:], len(order))[: len(starts)]
        packed = [
            pa.array([found[name][order[a:b]].astype(kind).tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
            for name, kind in _BLOCK.items()
        ]
        return pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), *packed], ["bucket", *_BLOCK])

    return documents.mapInArrow(run, "bucket int, " + ", ".join(f"{name} binary" for name in _BLOCK))


def _compare_phrases(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Phrases of one bucket that repeat one of an earlier document, and those
    whose trigger occurs with other contents too, in the first document with
    their content."""
    trigger, content, doc_id, first, size = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in _BLOCK.items()
    )
    if key[0].as_py() < 0:
        return _found(doc_id, first, size, trigger, np.ones(len(first), bool))
    order = np.lexsort((doc_id, content, trigger))
    trigger, content, doc_id = trigger[order], content[order], doc_id[order]
    new_trigger = np.append(True, trigger[1:] != trigger[:-1])
    new_content = new_trigger | np.append(True, content[1:] != content[:-1])
    group = np.cumsum(new_trigger) - 1
    repeated = doc_id > doc_id[new_content][np.cumsum(new_content) - 1]
    starts = np.flatnonzero(new_trigger)
    several = (np.bincount(group[new_content]) > 1) & (
        np.minimum.reduceat(doc_id, starts) < np.maximum.reduceat(doc_id, starts)
    )
    kept = repeated | several[group]
    return _found(doc_id[kept], first[order][kept], size[order][kept], trigger[kept], repeated[kept])


def _found(doc_id, first, size, trigger, repeated) -> pa.Table:
    columns = [doc_id, first, (first + size).astype(np.int32), trigger.view(np.int64), repeated]
    return pa.table([pa.array(column) for column in columns], ["doc_id", "first", "last", "trigger", "repeated"])


def _suffixes(documents: DataFrame, open_phrases: DataFrame, length: int) -> DataFrame:
    """The text of the phrases that need comparing, with all their strings."""
    wanted = open_phrases.groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("trigger", "first", "last")).alias("phrases")
    )

    def run(batches):
        for batch in small_batches(batches):
            found = []
            for number, text, phrases in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "phrases")), strict=True):
                raw = text.encode()
                for phrase in phrases:
                    first, last = phrase["first"], phrase["last"]
                    found.append((phrase["trigger"], number, first, raw[first : last + length]))
            columns = list(zip(*found, strict=True)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["trigger", "doc_id", "first", "phrase"]
            )

    joined = documents.join(wanted, documents.doc_id == wanted.of).select("doc_id", "text", "phrases")
    return joined.mapInArrow(run, "trigger long, doc_id long, first int, phrase binary")


def _compare_suffixes(length: int):
    def compare(table: pa.Table) -> pa.Table:
        doc_id, first = (table.column(name).to_numpy() for name in ("doc_id", "first"))
        phrases = table.column("phrase").to_pylist()
        sizes = np.array([len(phrase) - length + 1 for phrase in phrases])
        hashes = string_hashes(b"".join(phrases), np.array([len(phrase) for phrase in phrases]), length)
        owner = np.repeat(doc_id, sizes)
        inside = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = np.repeat(first.astype(np.int64), sizes) + inside
        order = np.lexsort((owner, hashes))
        hashes, owner, place = hashes[order], owner[order], place[order]
        new = np.append(True, hashes[1:] != hashes[:-1])
        repeated = owner > owner[new][np.cumsum(new) - 1]
        owner, place = owner[repeated], place[repeated]
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        # Strings that start one after the other become one run.
        begins = np.append(True, (np.diff(place) > 1) | (np.diff(owner) != 0))[: len(place)]
        ends = np.append(begins[1:], True)[: len(place)]
        columns = [owner[begins], place[begins].astype(np.int32), place[ends].astype(np.int32)]
        return pa.table([pa.array(column) for column in columns], ["doc_id", "first", "last"])

    return compare


def removed_bytes(size: int, runs: list[dict], length: int) -> list[tuple[int, int]]:
    """Maximal ranges of bytes covered by the strings that start in ``runs``."""
    ranges: list[tuple[int, int]] = []
    for first, last in sorted((run["first"], run["last"]) for run in runs):
        end = min(last + length, size)
        if ranges and first <= ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(ranges[-1][1], end)
        else:
            ranges.append((first, end))
    return ranges


def repeated_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, text, runs)`` per row of ``documents``: where strings of
    ``length`` bytes start that a document with a smaller id also has, as
    ``(first, last)`` in bytes of UTF-8, in no particular order.

    Strings do not reach from one document into the next.  NULL counts as the
    empty text.  Documents without id are left out; rows that share an id are
    one document, and must have the same text.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    documents = documents.where("doc_id is not null")
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // BUCKET_BYTES)
    slots = min(SLOTS * buckets, MOST_SLOTS)
    # A smallest hash among n neighbours lasts (n + 1) / 2 places on average.
    phrases = total * 2 // max(length - TRIGGER_BYTES + 2, 2)
    crowded = _crowded_slots(documents, length, slots, phrases)
    blocks = _phrase_blocks(documents, length, buckets, slots, crowded)
    found = stage(blocks.groupBy("bucket").applyInArrow(_compare_phrases, FOUND), "phrases")
    suffixes = _suffixes(documents, found.where("not repeated").drop("repeated"), length)
    strings = suffixes.groupBy(F.pmod("trigger", F.lit(PARTS * buckets))).applyInArrow(
        _compare_suffixes(length), "doc_id long, first int, last int"
    )
    runs = found.where("repeated").select("doc_id", "first", "last").union(strings)
    runs = runs.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    # Both joins read the texts from the same exchange.
    return documents.join(runs, documents.doc_id == runs.of, "left").select("doc_id", "text", "runs")


def without_repeated_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` per row of ``documents``: the size of
    the text, the ranges ``(start, end)`` of bytes that :func:`repeated_strings`
    covers, and the bytes that remain (a cut can fall inside a character)."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(batches):
        for batch in small_batches(batches):
            sizes, removed, kept = [], [], []
            for text, runs in zip(*(batch.column(name).to_pylist() for name in ("text", "runs")), strict=True):
                raw = text.encode()
                ranges = removed_bytes(len(raw), runs or [], length)
                edges = [0, *(edge for pair in ranges for edge in pair), len(raw)]
                sizes.append(len(raw))
                removed.append([{"start": start, "end": end} for start, end in ranges])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    schema = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    return repeated_strings(documents, length).mapInArrow(run, schema)
