"""Clusters of integer vectors against a plain calculation."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from tallyframe.llm.clusters import add_products, cluster_vectors

VECTORS = "vec_id long, embedding array<double>"


def plain_clusters(vectors, count, rounds):
    ids = sorted(vectors, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in ids[:count]]
    for turn in range(rounds + 1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for i, v in vectors.items()}
        if turn < rounds:
            for k in range(len(centres)):
                if own := [vectors[i] for i in vectors if near[i][1] == k]:
                    centres[k] = [sum(x) // len(own) for x in zip(*own)]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    inertia = [sum(d for d, k in near.values() if k == c) for c in range(len(centres))]
    return {i: (k, d, inertia[k], sum(inertia), digests[k]) for i, (d, k) in near.items()}


def test_clusters_equal_a_plain_calculation(spark):
    draw = np.random.default_rng(1)
    rows = draw.standard_normal((400, 6)) + draw.integers(-3, 4, (400, 1))
    rows[50:80] = rows[0]  # equal vectors, and equally near ones
    rows[80:90] *= 100_000
    rows[390:] = np.round(rows[390:])
    bad = [None, [], [1.0] * 5, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e300] * 6]
    table = [(i, v) for i, v in enumerate(rows.tolist() + bad)] + [(None, [0.0] * 6)]
    integers = {i: [int(np.floor(256 * x)) for x in v] for i, v in enumerate(rows.tolist())}
    for count in (1, 7, 40):
        docs = spark.createDataFrame(table, VECTORS).repartition(5)
        found = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(docs, count, 3, dimensions=6).collect()}
        assert found == plain_clusters(integers, count, 3)


def test_few_vectors_and_none(spark):
    rows = [(i, [float(i), 0.5]) for i in range(3)]
    found = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(spark.createDataFrame([*rows, rows[0]], VECTORS), 10, dimensions=2).collect()}
    assert len(found) == 3 and {x[1] for x in found.values()} == {0}
    assert cluster_vectors(spark.createDataFrame([], VECTORS), dimensions=2).count() == 0


def test_only_changes_are_multiplied_and_large_values_are_exact():
    vectors = np.array([[(1 << 27) - 1, -5], [3, 1 << 26]])
    products = np.zeros((2, 3), np.int64)
    before = np.zeros((3, 2), np.int64)
    for now in (np.array([[1 << 26, 7], [0, 0], [5, 5]]), np.array([[1 << 26, 8], [0, 0], [5, 5]])):
        add_products(products, vectors, now - before)
        before = now
        assert products.tolist() == [[sum(int(a) * int(b) for a, b in zip(v, c)) for c in now] for v in vectors]
