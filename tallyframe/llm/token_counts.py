"""Token counts by byte-pair merging, without making the tokens."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe
from tallyframe.llm.storage import read_documents
from tallyframe.llm.words import split_words, strings, sums, text_chunks

REMEMBERED = 600_000


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when the lowest-ranked adjacent pair, the leftmost first, is merged until none is left.

    The symbols form a doubly linked list.  A heap holds the ranked pairs by
    rank and position; a popped pair counts only if both its symbols are
    still what they were when it was pushed.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    left = n
    while heap:
        _, i, a, b = heappop(heap)
        j = after[i]
        if symbols[i] != a or j >= n or symbols[j] != b:
            continue
        symbols[i], symbols[j] = merged, _ = a + b, None
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (merged, symbols[k]) in ranks:
                heappush(heap, (ranks[merged, symbols[k]], i, merged, symbols[k]))
        h = before[i]
        if h >= 0 and (symbols[h], merged) in ranks:
            heappush(heap, (ranks[symbols[h], merged], h, symbols[h], merged))
    return left


class WordCounter:
    """Tokens of single words; the counts of pieces are remembered up to a bound and then built anew."""

    def __init__(self, path: str):
        self.vocabulary = bpe.load(path)
        self.known: dict[str, int] = {}

    def __call__(self, word: str) -> int:
        known, total = self.known, 0
        for piece in self.vocabulary.pieces(word):
            n = known.get(piece)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[piece] = self.count(piece)
            total += n
        return total

    def count(self, piece: str) -> int:
        if piece in self.vocabulary.special:
            return 1
        return merged_length([*piece[:-1], piece[-1] + self.vocabulary.end], self.vocabulary.merges)


@lru_cache(maxsize=1)
def _counter(path: str) -> WordCounter:
    """One for each Python process, kept from task to task."""
    return WordCounter(path)


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row.

    A NULL or empty text has 0 bytes and 0 tokens.  Repeated rows stay
    repeated.  Special strings inside a text count as one token, as the
    vocabulary's own library has it.  Only the two columns are read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _counter(vocabulary_path)
        for chunk in text_chunks(batches):
            codes, offsets, words = split_words(chunk["text"])
            each = np.fromiter(map(tokens, strings(words)), np.int64, len(words))
            n_tokens = sums(each[codes], offsets)
            n_bytes = pc.fill_null(pc.binary_length(chunk["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([chunk["id"], n_bytes, pa.array(n_tokens), pa.array(n_tokens > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence of 2048 tokens."""
    return count_tokens(read_documents(spark, folder), bpe.tokenizer_file(tokenizer_dir, "word_bpe_49k.json"))
