"""Byte-pair encoding and decoding by dynamic programming over prefixes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe
from tallyframe.llm.automaton import SuffixAutomaton
from tallyframe.llm.storage import read_documents
from tallyframe.llm.words import split_words, strings, text_chunks

REMEMBERED = 250_000
END = "\n"  # stands for the end-of-word mark: never part of a piece


class PrefixEncoder:
    """Exact ids of single pieces.

    The last token of every prefix is unique: among the tokens that end the
    prefix, it is the one that merging would leave standing next to the last
    token of what comes before it.  A suffix automaton of the vocabulary
    gives the tokens that end at each position, longest first.
    """

    def __init__(self, path: str):
        v = self.vocabulary = bpe.load(path)
        self.text = {i: t for t, i in v.ids.items()} | {i: t for t, i in v.special.items()}
        self.made = {v.ids[a + b]: (rank, v.ids[a], v.ids[b]) for (a, b), rank in v.merges.items()}
        self.rank = {(v.ids[a], v.ids[b]): rank for (a, b), rank in v.merges.items()}
        marked = {t[: -len(v.end)] + END if t.endswith(v.end) else t: i for t, i in v.ids.items()}
        self.automaton = SuffixAutomaton(marked)
        self.ending = self.automaton.ending(marked)
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens gives just these two.

        Undo the merges of both sides from the last to the first.  Whenever
        the two symbols that then meet have a merge that comes before those
        which used them up, merging would have crossed the border.
        """
        key = left, right
        if (known := self.fits.get(key)) is not None:
            return known
        left_used = right_used = len(self.rank)
        atom = (-1, 0, 0)
        while True:
            across = self.rank.get((left, right))
            if across is not None and across < left_used and across <= right_used:
                fits = False
                break
            of_left, of_right = self.made.get(left, atom), self.made.get(right, atom)
            if of_left[0] < 0 and of_right[0] < 0:
                fits = True
                break
            if of_left[0] > of_right[0]:
                left_used, _, left = of_left
            else:
                right_used, right, _ = of_right
        if len(self.fits) >= 2 * REMEMBERED:
            self.fits.clear()
        self.fits[key] = fits
        return fits

    def encode(self, piece: str) -> tuple[int, ...]:
        if piece in self.vocabulary.special:
            return (self.vocabulary.special[piece],)
        step, ending, compatible = self.automaton.step, self.ending, self.compatible
        last, begin = [-1], [0]
        state = length = 0
        for i, symbol in enumerate(piece + END, 1):
            state, length = step(state, length, symbol)
            token = start = -1
            for size, candidate in ending(state, length):
                before = last[i - size]
                if i == size or before >= 0 and compatible(before, candidate):
                    token, start = candidate, i - size
                    break
            last.append(token)
            begin.append(start)
        out, i = [], len(piece) + 1
        while i:
            out.append(last[i])
            i = begin[i]
        return tuple(out[::-1])

    def word(self, word: str) -> tuple[int, ...]:
        known, out = self.known, ()
        for piece in self.vocabulary.pieces(word):
            ids = known.get(piece)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[piece] = self.encode(piece)
            out += ids
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> PrefixEncoder:
    """One for each Python process, kept from task to task."""
    return PrefixEncoder(path)


def encode_texts(docs: DataFrame, vocabulary_path: str, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids, decoded)`` for every row, or with ``digest`` the SHA-256 of both instead.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value.
    ``decoded`` is the text the ids stand for: the vocabulary drops white
    space and letter case, and has no decoder, so tokens are joined by one
    space and keep their end-of-word mark.  A NULL or empty text has no
    tokens.  Repeated rows stay repeated.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_path)
        text_of = encoder.text.__getitem__
        for chunk in text_chunks(batches):
            codes, offsets, words = split_words(chunk["text"])
            each = list(map(encoder.word, strings(words)))
            packed = [np.array(ids, "<u4").tobytes() for ids in each]
            spelled = [" ".join(map(text_of, ids)) for ids in each]
            full = np.fromiter(map(bool, each), bool, len(each))  # not so for a word of white space beyond ASCII
            columns: tuple[list, ...] = ([], [], [])
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = codes[a:b][full[codes[a:b]]].tolist()
                ids = b"".join(map(packed.__getitem__, own))
                decoded = " ".join(map(spelled.__getitem__, own))
                columns[0].append(len(ids) // 4)
                columns[1].append(sha256(ids).hexdigest() if digest else ids)
                columns[2].append(sha256(decoded.encode()).hexdigest() if digest else decoded)
            yield pa.RecordBatch.from_arrays(
                [chunk["id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string() if digest else pa.binary()), pa.array(columns[2], pa.string())],
                ["id", "n_tokens", *names],
            )

    names = ["ids_sha256", "decoded_sha256"] if digest else ["ids", "decoded"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, {names[0]} {'string' if digest else 'binary'}, {names[1]} string"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def encoded_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return encode_texts(read_documents(spark, folder), bpe.tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), digest=True)
