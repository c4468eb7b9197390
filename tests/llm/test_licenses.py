"""License notices against a plain search of words, and with typing errors."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from llm.conftest import ODD_TEXTS
from tallyframe.llm.licenses import NOTICES, pieces, scan_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def plain_search(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, n) for i in range(len(words)) for n, phrase in NAMES.items() if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places}))


def test_names_equal_a_plain_search(documents):
    draw = random.Random(1)
    parts = ["mit", "MIT", "license", "License", "apache", "general", "public", "é", "漢", "2", "x"]
    texts = [*ODD_TEXTS, "mit", "license. MIT", "the MIT\n# License", "mit license " * 9_000]
    texts += ["".join(draw.choice(parts) + draw.choice([" ", "\n", "-", " (", "", "\x00"]) for _ in range(draw.randint(1, 60))) for _ in range(500)]
    docs = documents(texts).withColumn("labels", F.lit("clash")).withColumn("notices", F.lit(0)).coalesce(2)
    rows = {r.row.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_search(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert scan_licenses(documents([])).count() == 0


def test_notices_are_found_with_as_many_errors_as_they_may_have(documents):
    draw, texts, wanted = random.Random(2), [], []
    for notice in NOTICES:
        for errors in range(notice.errors + 1):
            phrase = list(notice.phrase)
            letters = [i for i, c in enumerate(phrase) if c != " " and i not in (0, len(phrase) - 1)]
            for i in draw.sample(letters, errors):
                phrase[i] = "é"
            texts.append(f"before\n{''.join(phrase).replace(' ', ', ')}. After")
            wanted.append((notice.label, errors, notice.phrase.count(" ") + 1))
    rows = {r.row.doc_id: r for r in scan_licenses(documents(texts)).collect()}
    for i, (label, errors, words) in enumerate(wanted):
        assert (label, 1, words, errors) in [tuple(n) for n in rows[i].notices]


def test_other_texts_have_no_notice(documents):
    texts = ["limit license", "an it license", "apache helicopters need a license", "the general public has no license", "all rights reserved"]
    assert [r.labels for r in scan_licenses(documents(texts)).collect()] == [""] * len(texts)


def test_pieces_make_up_the_phrase():
    for notice in NOTICES:
        assert b"".join(p for _, p in pieces(notice)).decode() == notice.phrase and len(pieces(notice)) == notice.errors + 1
