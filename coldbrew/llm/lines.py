"""Duplicate and near-duplicate lines across documents.

Lines are compared in a normal form: lower case, without punctuation, words
separated by one space.  Every distinct line gets a SimHash of its distinct
words, long enough to be cut into many blocks.  Lines that share a block are candidates;
the distance of their whole fingerprints, then the edit similarity of their
texts decides.  Fingerprints of short lines differ much after a small change, so
lines are also compared when they are equal but for one word or one part.

Whether two lines are compared depends on these lines alone, not on how many
others there are.
"""

from __future__ import annotations

import string
from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldbrew.llm.common import list_array, small_batches, stage, texts
from coldbrew.llm.components import connected_components

PUNCTUATION = string.punctuation.encode()
#: Upper bound of the rows broadcast to pick the rows that a join needs.
WANTED_ROWS = 1 << 20
#: A fingerprint is kept as so many numbers of 64 bits, each two blocks.
PARTS = [f"print_{number}" for number in range(8)]
BLOCK_BITS = 32
#: Bits of a block that similar lines share.  Fewer find more of them, but among
#: millions of lines each would meet many unlike ones.
KEY_BITS = 32
#: Lines of up to so many words are compared without each one of their words,
#: longer ones without each fifth of them.
SHORT_WORDS = 20
#: Similar lines differ in fewer of the 512 bits, unlike ones mostly in more.
MAX_BITS_APART = 160
#: Words whose bits are held and added up at a time.
HELD_WORDS = 1 << 12
#: Votes are counted in bytes, for so many words of a line at a time.
COUNTED_WORDS = 255
BYTE_ONES = np.uint64(0x0101010101010101)


def _hashes(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, values), np.uint64, len(values))


def line_hashes(lines: list[bytes]) -> np.ndarray:
    """Hashes of lines as signed numbers."""
    return (_hashes(lines) ^ np.uint64(1 << 63)).view(np.int64)


def normal_lines(texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """The lines with a word of several texts: the number of the text, the number
    of the line in it, and the words in normal form."""
    plain = pa.array([text.lower().encode().translate(None, PUNCTUATION) for text in texts], pa.binary())
    lines = pc.split_pattern(plain.cast(pa.string()), "\n")
    sizes = np.diff(lines.offsets.to_numpy())
    text = np.repeat(np.arange(len(texts)), sizes)
    line = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    trimmed = pc.ascii_trim_whitespace(lines.flatten())
    filled = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    return text[filled], line[filled], pc.ascii_split_whitespace(trimmed.take(pa.array(filled)))


def joined(words: pa.ListArray) -> pa.Array:
    return pc.binary_join(words, " ").cast(pa.binary())


def remainders(line: bytes, starts: np.ndarray) -> list[bytes]:
    """What is left of a line without each of its parts, and a short line itself.
    Lines share one if a word is replaced, and short ones also if a word is added
    or missing.  ``starts`` holds the place of each word."""
    n = len(starts)
    if n < 2:
        return []
    left = [line] if n <= SHORT_WORDS else []
    if n > 2:
        cuts = starts[:: 1 if n <= SHORT_WORDS else n // 5].tolist()
        left += [line[:start] + line[end:] for start, end in pairwise(cuts)]
        left.append(line[: cuts[-1] - 1])
    return left


def _documents(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")


_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (len(PARTS), 1), np.uint64)


def word_votes(hashes: np.ndarray) -> np.ndarray:
    """The bits of a fingerprint that each word votes for, as :data:`PARTS`."""
    parts = (hashes ^ _SEEDS) * np.uint64(0xBF58476D1CE4E5B9)
    parts = (parts ^ (parts >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return parts ^ (parts >> np.uint64(32))


def _majorities(lines: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(line) for line in lines])
    votes = word_votes(np.concatenate(lines))
    place = np.arange(votes.shape[1]) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    cuts = np.flatnonzero(place % COUNTED_WORDS == 0)
    counts = np.empty((len(cuts), len(PARTS) * 8, 8), np.uint8)
    for bit in range(8):
        # Every byte of a sum counts the votes for one bit; eight shifts reach all bits.
        sums = np.add.reduceat((votes >> np.uint64(bit)) & BYTE_ONES, cuts, axis=1)
        counts[:, :, bit] = sums.T.copy().view(np.uint8)
    half = sizes[:, None, None] // 2
    if len(cuts) > len(lines):
        counts = np.add.reduceat(counts, np.flatnonzero(place[cuts] == 0), axis=0, dtype=np.int64)
    return np.packbits(counts > half.astype(counts.dtype), axis=-1)[..., 0].view(np.int64)


def fingerprints(lines: list[np.ndarray]) -> np.ndarray:
    """One row of :data:`PARTS` per line, from the hashes of its words: a bit is
    set when more than half of the words vote for it."""
    sizes = np.array([len(line) for line in lines])
    found = np.empty((len(lines), len(PARTS)), np.int64)
    for rows in (np.flatnonzero(sizes <= COUNTED_WORDS), np.flatnonzero(sizes > COUNTED_WORDS)):
        for part in np.split(rows, np.flatnonzero(np.diff(np.cumsum(sizes[rows]) // HELD_WORDS)) + 1):
            if len(part):
                found[part] = _majorities([lines[row] for row in part])
    return found


def _word_hashes(words: pa.ListArray) -> list[np.ndarray]:
    """The hashes of the distinct words of each line."""
    coded = words.flatten().dictionary_encode()
    hashes = _hashes(coded.dictionary.cast(pa.binary()).to_pylist())
    line = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy())
    uses = np.sort(line << 32 | coded.indices.to_numpy())
    distinct = uses[np.diff(uses, prepend=-1) != 0]
    ends = np.cumsum(np.bincount(distinct >> 32, minlength=len(words))).tolist()
    found = hashes[distinct & 0xFFFFFFFF]
    return [found[start:end] for start, end in pairwise([0, *ends])]


def _all_remainders(lines: list[bytes], words: pa.ListArray) -> list[list[bytes]]:
    ends = np.cumsum(pc.list_value_length(words).to_numpy())
    places = np.append(0, np.cumsum(pc.binary_length(words.flatten()).to_numpy().astype(np.int64) + 1))
    bounds = pairwise([0, *ends.tolist()])
    return [remainders(line, places[start:end] - places[start]) for line, (start, end) in zip(lines, bounds, strict=True)]


def read_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, line, form, print_0, ..., left)`` of every line with a word;
    ``form`` is a hash of the normal form, ``left`` holds its :func:`remainders`,
    lines count from zero.  A line that a task has just seen comes without its
    fingerprint and remainders."""

    def run(batches):
        for batch in small_batches(batches):
            text, line, words = normal_lines(texts(batch))
            if not len(text):
                continue
            normal = joined(words).to_pylist()
            forms = line_hashes(normal)
            new = np.sort(np.unique(forms, return_index=True)[1])
            words = words.take(pa.array(new))
            prints = np.zeros((len(forms), len(PARTS)), np.int64)
            prints[new] = fingerprints(_word_hashes(words))
            left = _all_remainders([normal[row] for row in new.tolist()], words)
            unknown, sizes = np.ones(len(forms), bool), np.zeros(len(forms), np.int64)
            unknown[new], sizes[new] = False, [len(part) for part in left]
            columns = [batch.column("doc_id").take(pa.array(text)), pa.array(line, pa.int64()), pa.array(forms)]
            columns += [pa.array(column, mask=unknown) for column in prints.T.copy()]
            columns.append(list_array(sizes, pa.array(line_hashes(list(chain.from_iterable(left))))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "form", *PARTS, "left"])

    numbers = ", ".join(f"{name} long" for name in ("doc_id", "line", "form", *PARTS))
    return _documents(documents).mapInArrow(run, f"{numbers}, left array<long>")


def read_forms(documents: DataFrame) -> DataFrame:
    """``(form, normal)``: the normal form of every line with a word."""

    def run(batches):
        for batch in small_batches(batches):
            normal = joined(normal_lines(texts(batch))[2]).unique()
            forms = pa.array(line_hashes(normal.to_pylist()))
            yield pa.RecordBatch.from_arrays([forms, normal.cast(pa.string())], ["form", "normal"])

    return _documents(documents).mapInArrow(run, "form long, normal string")


def likely_wanted(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``wanted``, before
    they move.  A table of bounded size tells so: each of its rows has a bit for
    64 slots, so that few other rows share a slot with a wanted one."""
    slot = F.pmod(column, F.lit(64 * WANTED_ROWS))
    bits = wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("part"))
    bits = bits.agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    is_wanted = (F.shiftright(slot, 6) == F.col("part")) & (F.getbit("bits", (slot % 64).cast("int")) == 1)
    return rows.join(F.broadcast(bits), is_wanted, "left_semi")


def block_keys(forms: DataFrame) -> DataFrame:
    """``(key, form)``: the number and the first :data:`KEY_BITS` bits of each block."""
    spare = BLOCK_BITS - KEY_BITS
    blocks = [
        F.shiftrightunsigned(F.shiftleft(part, shift), 64 - BLOCK_BITS + spare)
        .bitwiseOR(F.lit((2 * number + (shift > 0)) << BLOCK_BITS))
        for number, part in enumerate(PARTS)
        for shift in (0, BLOCK_BITS)
    ]
    return forms.select(F.explode(F.array(*blocks)).alias("key"), "form")


def shared_keys(keys: DataFrame) -> DataFrame:
    """``(key, form, first)`` of the keys that several forms have; ``first`` is
    the smallest of these forms."""
    repeated = stage(
        keys.groupBy("key").agg(F.min("form").alias("first"), F.max("form").alias("last")).where("first < last").drop("last"),
        "repeated-keys",
    )
    return stage(likely_wanted(keys, "key", repeated).join(repeated, "key"), "shared-keys")


def remainder_pairs(lines: DataFrame) -> DataFrame:
    """Pairs that connect all lines with a remainder in common.

    From five words on, such lines are all similar at 0.8, so each is paired with
    the first.  Shorter ones are similar only to the line that is the remainder
    itself, whose form is the key.
    """
    shared = shared_keys(lines.select(F.explode("left").alias("key"), "form"))
    pairs = shared.select("form", F.explode(F.array("first", "key")).alias("other")).where("form <> other")
    return pairs.select(F.least("form", "other").alias("a"), F.greatest("form", "other").alias("b")).distinct()


def _apart(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.{part}").bitwiseXOR(F.col(f"{b}.{part}"))) for part in PARTS), F.lit(0))


def near_pairs(pairs: DataFrame, forms: DataFrame) -> DataFrame:
    """The pairs whose fingerprints are near, each once."""
    ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left, right = (forms.select(F.col("form").alias(side), F.struct(*PARTS).alias(f"{side}_print")) for side in "ab")
    return ordered.join(left, "a").join(right, "b").where(_apart("a_print", "b_print") <= MAX_BITS_APART).select("a", "b")


def similar_groups(forms: DataFrame, lines: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """``(node, component)`` of the forms that similar forms connect.

    Each form is compared with the first one under each of its keys, which
    connects most families of similar lines with few comparisons.  Then all
    forms that share a block and are not connected yet are compared.
    """
    shared = shared_keys(block_keys(forms))
    pairs = near_pairs(shared.where("form <> first").select(F.col("form").alias("a"), F.col("first").alias("b")), forms)
    pairs = stage(pairs.union(remainder_pairs(lines)).distinct(), "line-pairs")
    links = stage(similar_pairs(pairs, documents, similarity), "line-links")
    groups = stage(connected_components(links), "line-families")
    members = shared.join(groups, shared.form == groups.node, "left").select(
        "key", "form", F.coalesce("component", "form").alias("family")
    )
    members = stage(members, "line-members")
    mixed = members.groupBy("key").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
    members = stage(members.join(mixed.select("key"), "key"), "unlike-members")
    left, right = (members.select("key", F.col("form").alias(side), F.col("family").alias(f"{side}_family")) for side in "ab")
    rest = near_pairs(left.join(right, "key").where("a_family < b_family").select("a", "b"), forms)
    rest = stage(rest.join(pairs, ["a", "b"], "left_anti"), "line-pairs")
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.union(similar_pairs(rest, holders(rest, lines, documents), similarity)))


def may_be_within_edits(a: list[str], b: list[str], allowed: int) -> bool:
    """False only if more edits than ``allowed`` are certain: each edit parts at
    most one pair of neighbouring words that both lines would share.  Long
    unlike lines, which use the same words, are told apart here at little cost."""
    if abs(len(a) - len(b)) > allowed:
        return False
    common = (Counter(pairwise(a)) & Counter(pairwise(b))).total()
    return 2 * common >= len(a) + len(b) - 3 * allowed - 2


def within_edits(a: list[str], b: list[str], allowed: int) -> bool:
    """Whether at most ``allowed`` insertions and deletions of words turn ``a``
    into ``b``.  Follows the furthest path on each diagonal, so the time grows
    with the edits and not with the product of the lengths."""
    reached = {1: 0}
    for edits in range(allowed + 1):
        for diagonal in range(-edits, edits + 1, 2):
            down = diagonal == -edits or (diagonal != edits and reached[diagonal - 1] < reached[diagonal + 1])
            i = reached[diagonal + 1] if down else reached[diagonal - 1] + 1
            j = i - diagonal
            while i < len(a) and j < len(b) and a[i] == b[j]:
                i, j = i + 1, j + 1
            if i >= len(a) and j >= len(b):
                return True
            reached[diagonal] = i
    return False


def form_texts(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """``(form, normal)`` of the forms in ``pairs``, each once."""
    wanted = stage(pairs.select(F.explode(F.array("a", "b")).alias("form")).distinct(), "wanted-lines")
    normal = likely_wanted(read_forms(documents), "form", wanted).join(wanted, "form", "left_semi")
    return stage(normal.dropDuplicates(["form"]), "line-texts")


def holders(pairs: DataFrame, lines: DataFrame, documents: DataFrame) -> DataFrame:
    """``documents`` without most of those that are not needed to read the forms in ``pairs``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("form")).distinct()
    first = lines.join(wanted, "form", "left_semi").groupBy("form").agg(F.min("doc_id").alias("doc_id"))
    return likely_wanted(_documents(documents), "doc_id", stage(first.select("doc_id").distinct(), "line-holders"))


def similar_pairs(pairs: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """The pairs with that edit similarity: one less the inserted and deleted
    words over the words of both lines."""

    def run(batches):
        for batch in small_batches(batches, "a_text"):
            kept = []
            for left, right in zip(*(batch.column(name).to_pylist() for name in ("a_text", "b_text")), strict=True):
                a, b = left.split(" "), right.split(" ")
                allowed = int((len(a) + len(b)) * (1 - similarity) + 1e-9)
                kept.append(may_be_within_edits(a, b, allowed) and within_edits(a, b, allowed))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sized = form_texts(pairs, documents).withColumn("n", F.size(F.split("normal", " ")))
    left, right = (
        sized.select(F.col("form").alias(side), F.col("normal").alias(f"{side}_text"), F.col("n").alias(f"{side}_n")) for side in "ab"
    )
    both = (
        pairs.join(left, "a")
        .join(right, "b")
        .where(F.abs(F.col("a_n") - F.col("b_n")) <= (F.col("a_n") + F.col("b_n")) * (1 - similarity) + 1e-9)
        .select("a", "b", "a_text", "b_text")
    )
    return both.mapInArrow(run, "a long, b long")


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, line, kept_doc_id, kept_line)`` for every line to remove, with
    the line that stays in its place: of all lines connected by equal or
    similar normal forms, the first by document id and line number.

    Equal lines are always found, and so are those of five words or more in which
    one word is replaced, and those of up to :data:`SHORT_WORDS` words in which one
    is added or missing.  Other changes are found if the fingerprints share a
    block, the less often the more words differ.  No pair below ``similarity`` is linked.  Lines without a word, and
    documents without id or text, are left alone.  Rows that share an id count
    as one document.
    """
    lines = stage(read_lines(documents), "lines")
    forms = lines.where(F.col(PARTS[0]).isNotNull()).groupBy("form").agg(*(F.first(part).alias(part) for part in PARTS))
    groups = similar_groups(stage(forms, "line-forms"), lines, documents, similarity)
    groups = stage(groups.select(F.col("node").alias("form"), "component"), "line-groups")
    grouped = lines.join(groups, "form", "left").select(
        "doc_id", "line", F.coalesce("component", "form").alias("group")
    )
    firsts = (
        grouped.groupBy("group")
        .agg(F.min(F.struct("doc_id", "line")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return (
        grouped.join(firsts, "group")
        .where("doc_id <> kept.doc_id or line <> kept.line")
        .select("doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"))
        .distinct()
    )


def removed_by_document(removed: DataFrame) -> DataFrame:
    """``(doc_id, lines)``: the line numbers to remove from each document."""
    return removed.groupBy("doc_id").agg(F.array_sort(F.collect_list("line")).alias("lines"))


def without_lines(documents: DataFrame, removed: DataFrame) -> DataFrame:
    """``documents`` with the given ``(doc_id, line)`` cut out of their texts;
    all columns and rows stay."""
    cuts = removed_by_document(removed).select(F.struct(F.col("doc_id").alias("id"), "lines").alias("_cut"))
    lines = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_cut.lines", i.cast("long"))), "\n")
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(kept)
    joined = documents.join(cuts, documents["doc_id"] == F.col("_cut.id"), "left")
    return joined.withColumn("text", text).drop("_cut")
