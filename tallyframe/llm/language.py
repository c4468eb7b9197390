"""Language identification by cross-parsing.

A text is cut into the fewest phrases that all occur in labelled text of one
language.  Text of the same language needs fewer phrases than text of
another, and a phrase costs about as many bits as it takes to point into the
labelled text.  The language with the lowest cost per character wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.automaton import SuffixAutomaton
from tallyframe.llm.storage import apart, read_documents, together
from tallyframe.llm.words import frees_memory, split_words, strings, sums, text_chunks

UNKNOWN = "und"
#: Bounds of the labelled sample: pieces kept of each language, on average, and characters in a piece.
PIECES, PIECE = 150, 250


def _pieces(shares: dict[str, float]):
    @frees_memory
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces of running text, drawn at random but alike in every run; whole words, and a short text as it is."""
        from xxhash import xxh3_64_intdigest

        for chunk in text_chunks(batches):
            out = []
            for lang, text in zip(chunk["lang"].to_pylist(), strings(chunk["text"])):
                count = -(-len(text) // PIECE)
                for at in np.flatnonzero(np.random.default_rng(xxh3_64_intdigest(text)).random(count) < shares[lang]).tolist():
                    words = text[at * PIECE : (at + 1) * PIECE].lower().split()
                    out.append((lang, " ".join(words[at > 0 : len(words) - (at < count - 1)])))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*out)], ["lang", "piece"])

    return pieces


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", pieces: int = PIECES) -> dict[str, str]:
    """A sample of running text of every language, in lower case.

    Each language gives about ``pieces`` pieces of :data:`PIECE` characters,
    drawn from all of its labelled text, or all its text if there is no more.
    Copies of a piece count once.  Rows whose text or language is NULL teach
    nothing, and neither does text without words.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = rows.groupBy("lang").agg(F.sum(F.ceil(F.length("text") / PIECE)).alias("n")).collect()  # one row for each language
    shares = {lang: pieces / max(n, 1) for lang, n in sizes}
    out: dict[str, list[str]] = {}
    for lang, piece in sorted(rows.mapInArrow(_pieces(shares), "lang string, piece string").where("piece <> ''").distinct().collect()):
        out.setdefault(lang, []).append(piece)
    return {lang: " ".join(own) for lang, own in out.items()}


class Parser:
    """Phrase costs of single words under each language's labelled text."""

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in sample]
        self.automata = [SuffixAutomaton([f" {text} "]) for _, text in sample]
        self.bits = np.array([log2(len(text) + 2) for _, text in sample])

    def phrases(self, word: str) -> list[int]:
        """Phrases for each language, then the characters and whether there is a letter."""
        text = f" {word.lower()} "
        return [*(a.phrases(text) for a in self.automata), len(word) + 1, any(map(str.isalpha, word))]


def _predict(sample: dict[str, str], with_text: bool):
    languages = tuple(sorted(sample.items()))

    @frees_memory
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(languages)  # built in a fraction of a second; kept, it would fill idle Python processes
        names, width = np.array([*parser.languages, UNKNOWN], object), len(parser.languages)
        for chunk in text_chunks(batches):
            codes, offsets, words = split_words(chunk["text"])
            each = np.array(list(map(parser.phrases, strings(words))), np.int64).reshape(-1, width + 2)
            totals = np.stack([sums(each[:, i][codes], offsets) for i in range(width + 2)], axis=1)
            known = (totals[:, -1] > 0) & (width > 0)
            cost = totals[:, :width] * parser.bits / np.maximum(totals[:, width : width + 1], 1)
            best = np.where(known, cost.argmin(axis=1) if width else 0, width)
            ordered = np.sort(np.column_stack([cost, np.full(len(cost), np.inf)]), axis=1)
            score = np.where(known, 1 - ordered[:, 0] / np.maximum(ordered[:, min(1, width)], 1e-9), 0.0)
            columns = {"row": chunk["row"], "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(np.clip(score, 0, 1))}
            yield pa.RecordBatch.from_pydict(columns | ({"text": chunk["text"]} if with_text else {}))

    return parse


def predict(docs: DataFrame, sample: dict[str, str], text_col: str = "text", with_text: bool = False) -> DataFrame:
    """``(row, lang_pred, score)`` for every row, ``row`` being its other columns; ``with_text`` adds ``text``.

    Phrases end with words, so each distinct word of a chunk is parsed once.
    ``score`` is how much cheaper the winner is than the next language, 0 to
    1; with one language learned it is 1.  A text that is NULL or has no
    letter, or any text if nothing was learned, gets ``und`` and 0.  Ties go
    to the language first in the alphabet.
    """
    rows = apart(docs, text_col)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double" + ", text string" * with_text
    return rows.mapInArrow(_predict(sample, with_text), schema)


def keep_known(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with the language found in ``lang_col``, learned from the labels there; texts without a language go."""
    found = predict(docs, learn(docs, text_col, lang_col), text_col, with_text=True).where(F.col("lang_pred") != UNKNOWN)
    return together(found.withColumn("row", F.col("row").withField(f"`{lang_col}`", F.col("lang_pred"))), docs.columns, text_col)


def held_out(id_col: str = "doc_id") -> Column:
    """One document in three is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of two documents in three."""
    docs = read_documents(spark, folder)
    sample = learn(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text"), sample).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
