"""Near-duplicate embeddings by quantised products with error bounds.

Each vector belongs to the cell of its nearest pivot, a vector of the table.
It is also compared with every other cell that can hold a vector close enough
to it; an exact bound rules out the rest, so no pair is missed.  Vectors are
compared in tiles of 8-bit products.  The quantisation error of each vector is known, so a product tells for most pairs
for certain whether the cosine reaches the threshold; the others are computed
again in double precision.  Tiles are large, as each vector is sent once for
every tile that it is part of.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tallyframe.llm.components import connected_components
from tallyframe.llm.storage import materialise

COSINE = 0.9
#: The fewest vectors worth a side of a tile, those compared at once, and the most pivots; larger cells take more tiles.
TILE, STRIP, PIVOTS = 2048, 2048, 1024
#: Sides that all vectors make at least, so that there are tiles for many tasks, and the most bytes of vectors in one.
SIDES, SIDE_BYTES = 8, 32 << 20


def _read(kind: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Valid vectors as bytes of ``kind``, and a key that equal vectors share."""
        from xxhash import xxh3_128_digest

        for batch in batches:
            out = []
            for i, values in zip(batch["id"].to_pylist(), batch["vector"].to_numpy(zero_copy_only=False)):
                x = np.asarray([] if values is None else values, np.float64)
                if 0 < np.abs(x).max(initial=0.0) < np.inf:  # neither zero nor with a NULL, NaN or infinite component
                    out.append((i, xxh3_128_digest(x.tobytes()), x.astype(kind).tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.binary(), pa.binary()])], ["id", "key", "vector"])

    return read


def unit_vectors(vectors: list[bytes], kind: str) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    x = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    x /= np.abs(x).max(axis=1)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def cells_in_reach(units: np.ndarray, pivots: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """``(home, reach)``: each unit vector's nearest pivot, and which cells may hold vectors whose cosine with it is at least ``least``.

    A vector ``x`` of cell ``c`` is no nearer to pivot ``h`` than to ``c``, so
    ``<x, h - c> <= 0``.  If ``y`` is close to ``x``, then ``<y, h - c> <=
    |y - x| |h - c|``, and ``|y - x|`` is at most ``sqrt(2 - 2 least)``.
    """
    near = units @ pivots.T
    home = near.argmax(axis=1)
    apart = np.linalg.norm(pivots, axis=1) ** 2
    apart = np.sqrt(np.maximum(apart[:, None] + apart - 2 * pivots @ pivots.T, 0))
    ahead = near[np.arange(len(units)), home][:, None] - near
    return home, ahead <= sqrt(max(2 - 2 * least, 0)) * apart[home] + 1e-7


def _cells(pivots: list[bytes], kind: str, least: float):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells of each vector, its own first; of two cells in reach of each other the later one visits the earlier."""
        of_size: dict[int, np.ndarray] = {n: unit_vectors([p for p in pivots if len(p) == n], kind) for n in set(map(len, pivots))}
        for whole in batches:
            for start in range(0, whole.num_rows, STRIP):
                batch = whole.slice(start, STRIP)
                vectors = batch["vector"].to_pylist()
                sizes, cells = np.array(list(map(len, vectors))), [[0]] * len(vectors)
                for n in set(sizes.tolist()) & set(of_size):
                    at = np.flatnonzero(sizes == n)
                    home, reach = cells_in_reach(unit_vectors([vectors[i] for i in at], kind), of_size[n], least)
                    for i, h, near in zip(at.tolist(), home.tolist(), reach):
                        cells[i] = [h, *np.flatnonzero(near[:h]).tolist()]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["copies"], batch["vector"], pa.array(cells, pa.list_(pa.int32()))], ["id", "copies", "vector", "cells"])

    return cells


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(values, scale, error)``: 8-bit integers, what one of them stands for, and the length of the rounding error."""
    scale = np.abs(units).max(axis=1) / 127
    values = np.rint(units / scale[:, None]).astype(np.int8)
    return values, scale, np.linalg.norm(units - values * scale[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors whose cosine is at least ``least``.

    With ``x'`` the quantised ``x``: ``|<x,y> - <x',y'>| <= |x-x'| + |x'| |y-y'|``.
    Two more components add that bound to the product, which then is the most
    that the cosine can be.  ``slack`` covers rounding in single precision.
    """
    (q, s, e), (r, t, f) = quantise(left), quantise(right)
    rows = np.column_stack([q * s[:, None], e, 1 + e]).astype(np.float32)
    columns = np.column_stack([r * t[:, None], np.ones(len(f)), f]).astype(np.float32)
    slack = 2e-7 * (left.shape[1] + 4)
    most = rows @ columns.T
    i, j = np.divmod(np.flatnonzero(most >= np.float32(least - slack)), len(right))
    unsure = np.flatnonzero(most[i, j] - 2 * (e[i] + (1 + e[i]) * f[j]) < least + slack)
    good = np.ones(len(i), bool)
    for k in range(0, len(unsure), 1 << 16):
        some = unsure[k : k + (1 << 16)]
        good[some] = np.einsum("ij,ij->i", left[i[some]], right[j[some]]) >= least
    return i[good], j[good]


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, the smallest position known to be linked with each, after the links between ``i`` and ``j``."""
    while len(apart := np.flatnonzero(root[i] != root[j])):
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _compare(kind: str, least: float):
    def compare(tile: pa.Table) -> pa.Table:
        """For each vector its links in this tile, and the smallest vector that links lead to."""
        tile = tile.sort_by("id")
        ids, copies, vectors = tile["id"].to_numpy(), tile["copies"].to_numpy(), tile["vector"]
        part, (a, b) = tile["part"].to_numpy(), (tile["low"][0].as_py(), tile["high"][0].as_py())
        rows, columns = np.flatnonzero(part == a), np.flatnonzero(part == b)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(rows), STRIP):
            own = rows[start : start + STRIP]
            left = unit_vectors(vectors.take(own).to_pylist(), kind)
            for first in range(start if a == b else 0, len(columns), STRIP):
                other = columns[first : first + STRIP]
                i, j = close_pairs(left, unit_vectors(vectors.take(other).to_pylist(), kind), least)
                i, j = own[i], other[j]
                if a == b:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    links += (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
                    root = join_roots(root, i, j)
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    return compare


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = COSINE) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every vector.

    ``n_links`` counts the other vectors with a cosine of at least ``least``,
    ``component_id`` is the smallest id that links lead to.  Equal vectors are
    compared once and counted as often as they occur.  A cell's own vectors
    and its visitors are cut into parts of an eighth of all vectors, or of
    :data:`SIDE_BYTES` if that is less, and each pair of parts is a tile.  Vectors without any closeness among them
    are all compared with each other.

    Vectors that are NULL, empty or zero, or that have a NULL or non-finite
    component, are alone; so are vectors of another length.  Of rows that
    repeat an id one counts.  Rows without an id are left out.  Ids must be
    integers.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    kind = "<f4" if isinstance(vectors.schema[vector_col].dataType.elementType, FloatType) else "<f8"
    valid = rows.mapInArrow(_read(kind), "id long, key binary, vector binary").groupBy("id").agg(F.min(F.struct("key", "vector")).alias("v"))
    valid = materialise(valid.select("id", "v.key", "v.vector"), "valid-vectors")
    groups = valid.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first(F.length("vector")).alias("size"))
    groups = materialise(groups, "equal-vectors")
    number, volume = groups.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    side = max(TILE, ceil(number / SIDES))
    wanted = min(max(ceil(number / side), ceil(volume / SIDE_BYTES)), PIVOTS)
    chosen = groups.orderBy(F.xxhash64("first"), "first").limit(wanted).select(F.col("first").alias("id"))
    pivots = [bytes(vector) for (vector,) in valid.join(chosen, "id").select("vector").collect()]
    distinct = valid.join(groups.select(F.col("first").alias("id"), "copies"), "id").select("id", "copies", "vector")
    placed = materialise(distinct.mapInArrow(_cells(pivots, kind, least), "id long, copies long, vector binary, cells array<int>"), "vector-cells")

    cell = ["size", "cell"]
    entries = placed.select("id", "copies", "vector", F.length("vector").alias("size"), F.posexplode("cells").alias("at", "cell")).withColumn("own", F.col("at") == 0)
    counts = entries.groupBy(*cell).agg(F.count_if("own").alias("owners"), F.count_if(~F.col("own")).alias("visitors"))
    crowded = materialise(counts.where("owners > 0 AND owners + visitors > 1"), "cells")
    # A cell's own parts count from 0 up, those of its visitors from -1 down.
    most = F.least(F.lit(side), F.ceil(F.lit(SIDE_BYTES) / F.col("size")))
    parts, visits = (F.ceil(F.col(c) / most).cast("int") for c in ("owners", "visitors"))
    part = F.when(F.col("own"), F.pmod(F.xxhash64("id"), parts)).otherwise(-1 - F.pmod(F.xxhash64("id"), visits)).cast("int")
    tiles = (
        entries.join(crowded, cell)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.when(F.col("own"), -visits).otherwise(0), parts - 1)))
        .select("id", "copies", "vector", *cell, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    compared = materialise(
        tiles.groupBy(*cell, "low", "high").applyInArrow(_compare(kind, least), "id long, links long, root long"), "vector-links"
    )
    copies = valid.join(groups, "key").select("id", "first", "copies")
    links = compared.select(F.col("id").alias("a"), F.col("root").alias("b")).union(copies.select("id", "first"))
    counts = compared.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    counted = copies.join(counts, "first", "left").select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (
        rows.select("id")
        .distinct()
        .join(counted, "id", "left")
        .join(connected_components(links), "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Direct links, component and verdict of every embedding."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
