"""Token counts under a unigram vocabulary, by dynamic programming on a trie.

The best segmentation of a word's first letters does not depend on what
follows.  The distinct words of a batch are visited in sorted order, which is
the depth-first order of their trie: the scores of the branch shared with the
previous word are kept, and only the letters below it are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldbrew.llm.common import small_batches, texts

WORD_START = "▁"
MAX_CACHED_WORDS = 200_000


def load_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with log-probabilities.

    A file of merges orders its pieces by frequency but stores no
    probabilities; by Zipf's law that of the n-th piece is taken as 1 / n, up
    to a constant factor.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usable = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(usable))))
    ranked = sorted(usable, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(ranked)}


class TrieCounter:
    """Tokens in the most probable segmentation of words.

    A letter that starts no usable piece costs ``unknown`` (below every piece)
    and counts one token per UTF-8 byte.  Of equally probable segmentations
    the one with fewer tokens counts.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def insert(self, words: Iterable[str]) -> None:
        """Count every new word; terminal counts are stored by word."""
        if len(self.counts) > MAX_CACHED_WORDS:
            self.counts.clear()
        branch = ""
        best = [(0.0, 0)]  # by letters read: score, and minus the tokens
        get, longest = self.pieces.get, self.longest
        for word in sorted({word for word in words if word not in self.counts}):
            shared = 0
            for a, b in zip(branch, word, strict=False):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                score, tokens = best[end - 1]
                top = (score + self.unknown, tokens - len(word[end - 1].encode()))
                for start in range(max(0, end - longest), end):
                    if (piece := get(word[start:end])) is not None:
                        score, tokens = best[start]
                        if (found := (score + piece, tokens - 1)) > top:
                            top = found
                best.append(top)
            branch = word
            self.counts[word] = -best[-1][1]


def count_tokens(documents: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` per row of ``documents``.

    Words are what white space separates, each with a word-start mark in
    front.  NULL and empty texts have no tokens; repeated rows give repeated
    results.  ``pieces`` is a vocabulary, whose size does not depend on the
    documents.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        counter = TrieCounter(vocabulary.value)
        for batch in small_batches(batches):
            n_words, n_tokens = [], []
            split = [[WORD_START + word for word in text.split()] for text in texts(batch)]
            counter.insert(word for words in split for word in words)
            for words in split:
                n_words.append(len(words))
                n_tokens.append(sum(map(counter.counts.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return documents.select(ids, "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
