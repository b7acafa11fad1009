"""Byte-pair encoding and decoding with forced boundaries.

A merge never crosses two neighbouring bytes that occur side by side in no
token of the vocabulary.  Words are cut at such pairs, the fragments are
encoded independently, and their tokens are joined.  Fragments are short and
repeat often, so most of them are encoded once per task.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.models import BPE

from coldbrew.llm.common import list_array, small_batches, texts

WORD_END = "</w>"
MAX_CACHED_WORDS = 200_000


def _byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte: itself if it is printable, else
    the next free one from code point 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


class WordEncoder(dict):
    """Token ids by word, computed when a word is first looked up.

    ``model`` is the parsed JSON file of a word-level BPE tokenizer: lower
    case, white space dropped, word ends marked.
    """

    def __init__(self, model: dict):
        super().__init__()
        self.vocabulary = model["model"]["vocab"]
        merges = [tuple(pair) for pair in model["model"]["merges"]]
        # The same merges for fragments inside a word and for those that end it.
        self.inside = BPE(self.vocabulary, merges)
        self.ending = BPE(self.vocabulary, merges, end_of_word_suffix=WORD_END)
        plain = {token.removesuffix(WORD_END) for token in self.vocabulary}
        self.joined = {token[i : i + 2] for token in plain for i in range(len(token) - 1)}
        self.alphabet = _byte_alphabet()
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        words = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(words.replace(r"\s", r"\p{White_Space}"))

    def fragments(self, word: str) -> list[str]:
        """The word in the byte alphabet, cut at every forced boundary."""
        plain = word.isascii() and word.isprintable()
        symbols = word if plain else word.encode().decode("latin-1").translate(self.alphabet)
        if self.joined.issuperset(map(add, symbols, symbols[1:])):
            return [symbols]
        cuts = [i for i in range(1, len(symbols)) if symbols[i - 1 : i + 1] not in self.joined]
        return [symbols[a:b] for a, b in zip([0, *cuts], [*cuts, len(symbols)], strict=True)]

    def __missing__(self, word: str) -> tuple[int, ...]:
        *inner, last = self.fragments(word)
        ids = [token.id for fragment in inner for token in self.inside.tokenize(fragment)]
        ids += [token.id for token in self.ending.tokenize(last)]
        self[word] = found = tuple(ids)
        return found

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text.  The strings of special tokens in the
        text become those tokens."""
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        ids, start = [], 0
        for match in chain(self.special_pattern.finditer(text), [None]):
            part = text[start : match.start() if match else None]
            # Lower case letter by letter: a final sigma has no form of its own.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            ids.extend(chain.from_iterable(map(self.__getitem__, self.words.findall(part))))
            if match:
                ids.append(self.special[match[0]])
                start = match.end()
        return ids


def _model_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    """One encoder for all tasks of a Python process, with the words it knows."""
    return WordEncoder(json.loads(model))


@lru_cache(maxsize=1)
def _token_strings(model: str) -> pa.Array:
    """The string of each token, by id."""
    parsed = json.loads(model)
    strings = {number: token for token, number in parsed["model"]["vocab"].items()}
    strings |= {token["id"]: token["content"] for token in parsed["added_tokens"]}
    return pa.array([strings.get(number) for number in range(max(strings, default=-1) + 1)], pa.string())


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, token_ids)`` per row of ``documents``, over whole texts.

    NULL and empty texts give an empty list; repeated rows give repeated
    results.  ``tokenizer_file`` is read once, where the job is started; its
    size does not depend on the documents.
    """
    model = documents.sparkSession.sparkContext.broadcast(_model_text(tokenizer_file))

    def run(batches):
        encoder = _encoder(model.value)
        for batch in small_batches(batches):
            encoded = [np.array(encoder.encode(text), np.int32) for text in texts(batch)]
            values = np.concatenate(encoded) if encoded else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), list_array([len(ids) for ids in encoded], pa.array(values))],
                ["doc_id", "token_ids"],
            )

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return documents.select(ids, "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, token_ids, decoded)`` from ``(doc_id, token_ids)``: the
    tokens' strings, special ones included, joined by one space (the form that
    a tokenizer file without a decoder asks for).  NULL lists count as empty."""
    model = encoded.sparkSession.sparkContext.broadcast(_model_text(tokenizer_file))

    def run(batches):
        strings = _token_strings(model.value)
        for batch in batches:
            ids = batch.column("token_ids")
            tokens = strings.take(pc.list_flatten(ids))
            decoded = pc.binary_join(list_array(pc.fill_null(pc.list_value_length(ids), 0), tokens), " ")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, decoded], ["doc_id", "token_ids", "decoded"]
            )

    return encoded.select("doc_id", "token_ids").mapInArrow(
        run, "doc_id long, token_ids array<int>, decoded string"
    )
