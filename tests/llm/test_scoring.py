"""Word counts of the language model against a plain count, and its fit to text it has not seen."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from llm.conftest import ODD_TEXTS
from tallyframe.llm import scoring
from tallyframe.llm.scoring import document_scores, exchange, score_documents


def test_base_scores_equal_a_plain_count(documents, prose):
    texts = [*ODD_TEXTS, "The THE the É é", *(prose(i % 7, 20 + i) for i in range(30))]
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) + ["\n"] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 5 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in score_documents(documents(texts), F.col("doc_id") % 5 == 0).collect()}
    for i, own in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isfinite(r.score) and r.score < 0


def test_no_documents_and_nothing_to_learn(documents):
    assert score_documents(documents([]), F.lit(False)).count() == 0
    only = score_documents(documents(["a b"]), F.lit(True)).first()
    assert (only.n_tokens, only.n_known, only.train_tokens) == (3, 0, 0) and math.isclose(only.base_score, 0, abs_tol=1e-9)


def test_exchange_finds_words_used_alike():
    # Words 0-2 are followed by words 3-7 and those by 0-2.
    counts = np.zeros((8, 8), int)
    counts[:3, 3:] = counts[3:, :3] = 10
    of = exchange(counts, 8, 2)
    assert len(set(of[:3])) == len(set(of[3:])) == 1 and of[0] != of[3]


def test_classes_fit_unseen_text_better_than_word_counts(spark, sf_dir):
    base, score = document_scores(spark, sf_dir).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_words_beyond_the_most_frequent_have_classes(documents, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", 2)
    # Words a0-a9 stand where a does, b0-b9 where b does.
    texts = ["a b " * 20 + f"a{i % 10} b a b{i % 10} a b " * 5 for i in range(60)]
    rows = {r.doc_id: r.score for r in score_documents(documents([*texts, "a1 b2 a3 b4 a5 b6", "a1 a3 a5 b2 b4 b6"]), F.col("doc_id") >= 60).collect()}
    assert rows[60] > rows[61] + 1


def test_neighbours_are_sent_for_words_without_a_class_only():
    # "a b x a b y" as a block; a and b are frequent, of classes 0 and 1, class 2 is that of rare words and 3 that of text boundaries.
    words, codes = np.array([10, 20, 30, 40], np.uint64), np.array([0, 1, 2, 0, 1, 3])
    block = {"block": 7, "held": [False], "sizes": np.array([6], np.int32).tobytes(), "codes": scoring.to_planes(codes), "words": words.tobytes()}
    (sent,) = scoring._neighbours(words[:2], np.arange(4), 1)([pa.RecordBatch.from_pylist([block])])
    row = sent.to_pylist()[0]
    assert np.frombuffer(row["words"], np.uint64).tolist() == [10, 20, 30, 40]
    assert np.frombuffer(row["met"], np.int32).tolist() == [0, 0, 2, 2]
    assert np.frombuffer(row["slots"], np.int16).tolist() == [1, 4 + 0, 1, 4 + 3] and np.frombuffer(row["n"], np.int32).tolist() == [1] * 4
