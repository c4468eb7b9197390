"""License notices in documents, found with a bounded number of typing errors.

A notice with at most ``k`` errors has at least one of any ``k + 1`` pieces
of it unchanged.  So each notice is cut into that many pieces, the pieces are
searched as they are, and only around a piece that is found does the regex
library look for the whole notice and count its errors.

Texts are compared as words: A-Z in lower case, and whatever stands between
words as one space.  Line breaks, comment signs and punctuation inside a
notice are therefore no errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import apart, read_documents
from tallyframe.llm.words import text_chunks


class Notice(NamedTuple):
    """Words that stand for a license, and how many characters may be inserted, missing or different."""

    label: str
    phrase: str
    errors: int


#: The names of licenses that are counted where they stand without any error.  One letter off, "mit" is another word.
NAMES = (
    Notice("mit", "mit license", 0),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
)
#: Sentences by which licenses are granted.
NOTICES = (
    *NAMES,
    Notice("agpl", "gnu affero general public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 5),
    Notice("bsl", "boost software license version 1 0", 2),
    Notice("cc-by", "licensed under cc by 4 0", 1),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 1),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", 1),
    Notice("creative-commons", "licensed under a creative commons", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 4),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("unlicense", "free and unencumbered software released into the public domain", 4),
)
#: What stands for each byte of a text: digits, a-z and bytes of other characters for themselves, A-Z for a-z, the rest for a space.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def pieces(notice: Notice) -> list[tuple[int, bytes]]:
    """``errors + 1`` pieces of the phrase, about equally long, and where each begins."""
    phrase = notice.phrase.encode()
    cuts = [len(phrase) * i // (notice.errors + 1) for i in range(notice.errors + 2)]
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=None)
def _pattern(notice: Notice) -> regex.Pattern:
    """The phrase as whole words with a bounded number of errors, the best match first."""
    return regex.compile(rf"(?b)(?<=\x20)(?:{regex.escape(notice.phrase, literal_spaces=True)}){{e<={notice.errors}}}(?=\x20)")


class Words(NamedTuple):
    """Texts as lower-case words, each with one space before and after it and no text within reach of the next."""

    line: bytes
    starts: np.ndarray
    first: np.ndarray


def normalise(texts: pa.Array) -> Words:
    """The words of all texts in one line; ``starts`` are those of words, ``first`` each text's first word and, last, their number."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = b"" if data is None else data.to_pybytes()[int(ends[0]) : int(ends[-1])]
    letters = np.frombuffer(raw.translate(_BYTES), np.uint8)
    bounds = ends - ends[0]
    real = letters != 32
    begins = real.copy()
    begins[1:] &= ~real[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(real))]
    begins[inner] = real[inner]  # a text's first byte begins a word whatever the text before ends with
    at = np.flatnonzero(begins)
    first = np.searchsorted(at, bounds)
    # Before each word stands a space, and a line break besides where a text begins: no match reaches across it.
    gaps = np.ones(len(at) + 1, np.int64)
    gaps[first[:-1][np.diff(first) > 0]] = 3
    sizes = np.add.reduceat(real.astype(np.int64), at) if len(at) else np.zeros(0, np.int64)
    starts = np.cumsum(gaps[:-1] + np.concatenate(([0], sizes[:-1]))) if len(at) else np.zeros(0, np.int64)
    line = np.full(int(starts[-1] + sizes[-1]) + 1 if len(at) else 0, 32, np.uint8)
    kept = np.flatnonzero(real)
    word = np.repeat(np.arange(len(at)), sizes)
    line[np.arange(len(kept)) + (starts - (np.cumsum(sizes) - sizes))[word]] = letters[kept]
    line[starts[gaps[:-1] == 3] - 2] = 10
    return Words(line.tobytes(), starts, first)


def _places(line: bytes, notice: Notice) -> np.ndarray:
    """Where the notice would begin, by every piece of it that is found."""
    out = []
    for offset, piece in pieces(notice):
        at = line.find(piece)
        while at >= 0:
            out.append(at - offset)
            at = line.find(piece, at + 1)
    return np.unique(np.array(out, np.int64))


def find_notices(words: Words, notices: Sequence[Notice] = NOTICES) -> list[tuple[int, int, int, int]]:
    """``(first word, last word, notice, errors)`` of every notice; words count over the whole line."""
    line, starts, _ = words
    found = []
    for number, notice in enumerate(notices):
        phrase = f" {notice.phrase} ".encode()
        places = _places(line, notice)
        exact = np.array([line.startswith(phrase, p - 1) if p > 0 else False for p in places.tolist()], bool)
        own, last = np.searchsorted(starts, places[exact]), notice.phrase.count(" ")
        found += [(w, w + last, number, 0) for w in own.tolist()]
        # A piece that occurs twice in an exact notice also points a few characters off, which is settled with it.
        near = [np.searchsorted(places[exact], places + d) for d in (-notice.errors, notice.errors + 1)]
        rest = places[near[0] == near[1]]
        for group in np.split(rest, np.flatnonzero(np.diff(rest) > 2 * notice.errors) + 1) if len(rest) else []:
            a = line.rfind(b" ", 0, max(int(group[0]) - notice.errors, 1))
            b = line.find(b" ", int(group[-1]) + len(notice.phrase) + notice.errors)
            a, b = max(a, 0), len(line) if b < 0 else b + 1
            window = line[a:b].decode()
            for m in _pattern(notice).finditer(window):
                if "\n" not in m[0]:
                    begin, end = (a + len(window[:x].encode()) for x in m.span())
                    w = np.searchsorted(starts, [begin, end], side="right") - 1
                    found.append((int(w[0]), int(w[1]), number, sum(m.fuzzy_counts)))
    return sorted(set(found))


def _scan(notices: Sequence[Notice], names: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = normalise(chunk["text"])
            n_words = np.diff(words.first)
            rows = [[0, None, None, "", "", 0.0, []] for _ in range(chunk.num_rows)]
            labels: dict[int, tuple[set, set]] = {}
            for first, last, number, errors in find_notices(words, notices):
                text = int(np.searchsorted(words.first, first, side="right")) - 1
                row, (base, every) = rows[text], labels.setdefault(text, (set(), set()))
                notice, start = notices[number], first - int(words.first[text])
                every.add(notice.label)
                if number < names and not errors:
                    base.add(notice.label)
                    row[0] += 1
                    row[1] = start if row[1] is None else row[1]
                    row[2] = start
                row[5] = max(row[5], 1 - errors / len(notice.phrase))
                row[6].append({"label": notice.label, "first_word": start, "last_word": last - int(words.first[text]), "errors": errors})
            for text, own in labels.items():
                rows[text][3:5] = [",".join(sorted(x)) for x in own]
            span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32())])
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(
                [chunk["row"], pa.array(n_words), *columns],
                ["row", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"],
            )

    return scan


def scan_licenses(docs: DataFrame, names: Sequence[Notice] = NAMES, notices: Sequence[Notice] = NOTICES[len(NAMES) :], text_col: str = "text") -> DataFrame:
    """``(row, n_words, n_base, first_word, last_word, base_labels, labels, score, notices)`` for every row.

    ``row`` holds the other columns of the input, whatever their names.
    ``notices`` lists every finding: its license, first and last word (from
    0) and errors.  ``n_base`` counts the places where one of ``names``
    stands without an error, ``first_word`` and ``last_word`` are the first
    word of the first and of the last such place, and ``base_labels`` their
    licenses.  ``labels`` are those of all findings.  ``score`` is the share
    of the best finding's characters that agree, 0 without any.

    A NULL text is empty and has no words.  Repeated rows stay repeated, and
    an empty table gives none.  A very long text is searched in one piece, in
    time that grows with its length.
    """
    rows = apart(docs, text_col)
    schema = (
        f"row {rows.schema['row'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<label: string, first_word: long, last_word: long, errors: int>>"
    )
    return rows.mapInArrow(_scan((*names, *notices), len(names)), schema)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or grants, and where."""
    found = scan_licenses(read_documents(spark, folder).select("doc_id", "text"))
    spans = F.transform("notices", lambda n: F.concat_ws(":", n["label"], n["first_word"], n["last_word"], n["errors"]))
    return found.select("row.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", F.array_join(spans, ",").alias("spans"))
