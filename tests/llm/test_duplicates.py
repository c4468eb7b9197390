"""Repeated passages, near-duplicate documents and embeddings against brute force."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from llm.conftest import ODD_TEXTS
from tallyframe.llm import components, near_duplicates, storage, vectors
from tallyframe.llm.components import connected_components
from tallyframe.llm.near_duplicates import keep_first_of_class, near_duplicate_classes, shingle_sets, signatures
from tallyframe.llm.repeats import _index_rows, _parse, common_seeds, remove_repeats, without_repeats
from tallyframe.llm.vectors import close_pairs, linked_vectors


def brute_repeats(texts):
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = set()
        for i in range(len(words) - 19):
            run = tuple(words[i : i + 20])
            if run in seen:
                covered |= set(range(i, i + 20))
            seen.add(run)
        kept = " ".join(w for i, w in enumerate(words) if i not in covered)
        out.append((len(words), len(covered), sha256(kept.encode()).hexdigest()))
    return out


def test_repeated_spans_equal_a_plain_search(documents, prose):
    a, b = prose(1, 60), prose(2, 45)
    texts = [*ODD_TEXTS, a, b, a, f"{prose(3, 30)} {a[30:200]} {b}", f"{b} {b}", f"{a[:150]} x {a[150:]}", "q " * 50]
    docs = documents(texts).orderBy(F.desc("doc_id")).repartition(3).withColumn("id", F.lit("clash")).withColumn("spans", F.lit(0))
    got = {r.row.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, digest=True).collect()}
    assert [got[i] for i in range(len(texts))] == brute_repeats(texts)
    left = without_repeats(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()}[len(ODD_TEXTS)] == a
    assert remove_repeats(documents([])).count() == 0


def test_rows_with_one_id_or_none_do_not_remove_each_other(documents, prose):
    a = prose(4, 40)
    assert [r.n_removed for r in remove_repeats(documents([(1, a), (1, a), (None, a)])).collect()] == [0, 0, 0]


def test_factors_cover_what_occurs_earlier_and_reach_as_far_as_their_source():
    draw = np.random.default_rng(5)
    for letters in (2, 5, 40):
        runs = draw.integers(0, letters, 400).astype(np.uint64)
        ids = np.sort(draw.integers(0, 12, 400))
        starts = (np.arange(400) - np.searchsorted(ids, ids)).astype(np.int32)
        begin, lengths, new = _parse(runs, ids, starts)
        first = {}
        for i, run in enumerate(runs.tolist()):
            first.setdefault(run, i)
        covered = np.concatenate([np.arange(a, a + n) for a, n in zip(begin, lengths)])
        assert sorted(covered) == [i for i in range(400) if first[int(runs[i])] < i]
        assert sorted([*covered, *new]) == list(range(400))
        for a, n in zip(begin, lengths):
            source = first[int(runs[a])]
            assert (runs[a : a + n] == runs[source : source + n]).all() and ids[a] == ids[a + n - 1] and ids[source] == ids[source + n - 1]
            last = a + n == 400 or source + n == 400 or ids[a + n] != ids[a] or ids[source + n] != ids[source]
            assert last or runs[a + n] != runs[source + n]


def test_a_line_in_a_third_of_all_texts_spreads_over_the_index(documents, prose):
    line = " ".join(prose(9, 19).split()[:19])
    texts = [f"{prose(2 * i, 40)} {line if i % 3 == 0 else ''} {prose(2 * i + 1, 40)}" for i in range(3000)]
    rows = documents(texts).selectExpr("doc_id AS id", "text")
    index = rows.mapInArrow(_index_rows(400, common_seeds(rows)), "block int, ids binary, starts binary, sizes binary, hashes binary")
    sizes = sorted(r.n for r in index.groupBy("block").agg((F.sum(F.length("hashes")) / 8).alias("n")).collect())
    assert len(sizes) == 400 and sizes[-1] < 10 * sizes[200]


def test_near_duplicates_share_a_class(documents, prose):
    a, b = prose(1, 200).split(), prose(2, 200).split()
    edited = [" ".join(a[:i] + ["new"] + a[i + 1 :]) for i in range(5, 60, 5)]
    half = " ".join(a[:100] + b[:100])
    texts = [" ".join(a), *edited, " ".join(b), half, "two words", "two  words", "other words", None, ""]
    docs = documents(texts)
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    n = len(edited) + 1
    assert {classes[i] for i in range(n)} == {0}
    assert [classes[i] for i in range(n, n + 7)] == [n, n + 1, n + 2, n + 2, n + 4, n + 5, n + 6]
    kept = keep_first_of_class(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, n, n + 1, n + 2, n + 4, n + 5, n + 6]
    assert near_duplicate_classes(documents([])).count() == 0


def test_a_pair_is_found_among_many_documents_with_one_passage(documents, prose):
    passage = prose(7, 204)
    texts = [f"{passage} {prose(1000 + i, 20 if i in (700, 1400) else 100)}" for i in range(2000)]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(texts)).collect()}
    assert classes == {i: i for i in range(2000)} | {1400: 700}


def test_repeated_lines_do_not_change_the_signature(prose):
    line, rest = prose(5, 20), prose(6, 80)
    owner, shingles, _ = shingle_sets(pa.array([f"{line} {line} {rest}", f"{line} " * 50 + rest]))
    first, second = signatures(owner, shingles, 2)
    assert (first == second).all()


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (3, 4), (100, 90)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 90}


def test_components_do_not_depend_on_which_links_arrive_together(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "1")
    try:
        links = [(i, i + 1) for i in range(12)] + [(99, i) for i in range(20, 40)] + [(i, 50) for i in range(51, 70)]
        found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    finally:
        spark.conf.set(size, before)
    assert found == {i: 0 for i in range(1, 13)} | {i: 20 for i in [*range(21, 40), 99]} | {i: 50 for i in range(51, 70)}


def test_near_copies_are_joined_with_few_intermediate_tables(documents, prose, monkeypatch):
    written = []

    def materialise(df, name):
        written.append(name)
        return storage.materialise(df, name)

    monkeypatch.setattr(near_duplicates, "materialise", materialise)
    monkeypatch.setattr(components, "materialise", materialise)
    a = prose(1, 100).split()
    copies = [" ".join(a[:i] + [f"new{i}"] + a[i + 1 :]) for i in range(60)]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents([*copies, *copies, prose(2, 100)])).collect()}
    assert classes == {i: 0 for i in range(120)} | {120: 120}
    assert len(written) <= 16


def test_error_bounds_lose_no_pair():
    draw = np.random.default_rng(1)
    x = draw.standard_normal((300, 16))
    x[150:] = x[:150] + draw.standard_normal((150, 16)) * draw.uniform(0.2, 0.8, (150, 1))
    x /= np.linalg.norm(x, axis=1)[:, None]
    assert set(zip(*map(np.ndarray.tolist, close_pairs(x, x, 0.9)))) == set(zip(*map(np.ndarray.tolist, np.nonzero(x @ x.T >= 0.9))))


def test_linked_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.standard_normal((60, 24))
    x[20:40] = x[:20] + 0.05 * draw.standard_normal((20, 24))
    x[40:50] = x[0]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(x.tolist() + odd)] + [(0, x[0].tolist())]
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == 67
    assert [found[i].n_links for i in range(60)] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i].component_id == np.flatnonzero(near[i]).min() for i in range(60))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(60, 67))
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_no_pair_at_the_threshold_is_missed(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 300)
    draw = np.random.default_rng(3)
    x, y = draw.standard_normal((2, 1500, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(axis=1)[:, None] * x
    y /= np.linalg.norm(y, axis=1)[:, None]
    both = np.concatenate([x, 0.901 * x + np.sqrt(1 - 0.901**2) * y])
    near = both @ both.T >= 0.9
    table = spark.createDataFrame(list(enumerate(both.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in linked_vectors(table).collect()}
    assert [found[i] for i in range(3000)] == (near.sum(axis=1) - 1).tolist()


def test_vectors_are_sent_a_few_times_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 50)
    written = {}

    def materialise(df, name):
        written[name] = storage.materialise(df, name)
        return written[name]

    sizes = lambda tile: pa.table({"id": [0], "links": [tile.num_rows], "root": [0]})
    monkeypatch.setattr(vectors, "_compare", lambda *settings: sizes)
    monkeypatch.setattr(vectors, "materialise", materialise)
    x = np.random.default_rng(4).standard_normal((4000, 32))
    linked_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<float>"))
    assert written["vector-links"].agg(F.sum("links")).first()[0] <= 16 * len(x)
