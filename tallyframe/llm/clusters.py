"""Centroid clustering of embeddings in whole numbers, with dot products that are kept from round to round.

The table between rounds holds, for each vector, its exact dot product with
every centroid.  When a centroid moves, only the components that changed are
multiplied, and the products are added to those on record; most centroids
soon change in few components or in none.  All sums are of integers, so the
result does not depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import remove_own, shared_path

CENTROIDS, ROUNDS, DIMENSIONS, SCALE = 40, 5, 64, 256
#: Components of this size and more are out of range: squared distances of smaller ones fit 64 bits.
LIMIT = 1 << 27
STATE = "id long, vector binary, products binary, cluster int, distance long"


def pack(values: np.ndarray) -> list[bytes]:
    """Each row as little-endian integers of the smallest size that holds them all; :func:`unpack` tells it from the length."""
    top = int(np.abs(values).max(initial=0))
    kind = next(k for k in ("<i2", "<i4", "<i8") if top <= np.iinfo(k).max)
    return [row.tobytes() for row in values.astype(kind)]


def unpack(column: pa.Array, width: int) -> np.ndarray:
    """The rows of :func:`pack` as 64-bit integers; rows of different sizes may stand together."""
    rows = column.to_numpy(zero_copy_only=False)
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    out = np.empty((len(rows), width), np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        out[at] = np.frombuffer(b"".join(rows[at]), f"<i{size // width}").reshape(-1, width)
    return out


def _read(dimensions: int, scale: int, centroids: int):
    """Vectors as integers, with products of 0: all centroids begin at the origin and move to their first place."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), dimensions), False))
            if not batch.num_rows:
                continue
            flat = pc.fill_null(batch["vector"].flatten().cast(pa.float64()), float("nan"))
            scaled = np.floor(flat.to_numpy(zero_copy_only=False).reshape(-1, dimensions) * scale)
            valid = (np.abs(scaled) < LIMIT).all(axis=1)  # false for NaN as well
            if valid.any():
                vectors = scaled[valid].astype(np.int64)
                none = [bytes(2 * centroids)] * len(vectors)
                yield pa.RecordBatch.from_arrays([batch["id"].filter(pa.array(valid)), pa.array(pack(vectors)), pa.array(none)], ["id", "vector", "products"])

    return read


def add_products(products: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> None:
    """Add to ``products`` those of ``vectors`` with each centroid's changed components, in place and exactly."""
    columns = np.ascontiguousarray(vectors.T)
    # Below 2 ** 53 all sums are whole numbers in double precision too, where products are many times faster.
    if int(np.abs(columns).max(initial=0)) * int(np.abs(change).max(initial=0)) * columns.shape[0] < 1 << 53:
        columns, change = columns.astype(np.float64), change.astype(np.float64)
    for c, moved in enumerate(change):
        at = np.flatnonzero(moved)
        if len(at):
            products[:, c] += (moved[at] @ columns[at]).astype(np.int64)


def _assign(centroids: np.ndarray, change: np.ndarray):
    lengths = (centroids**2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest centroid of each vector; of equally near ones the first."""
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, products = unpack(batch["vector"], centroids.shape[1]), unpack(batch["products"], len(centroids))
            add_products(products, vectors, change)
            distances = (vectors**2).sum(axis=1)[:, None] - 2 * products + lengths
            nearest = distances.argmin(axis=1)
            columns = [pa.array(pack(products)), pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(nearest)), nearest])]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], *columns], ["id", "vector", "products", "cluster", "distance"])

    return assign


def _totals(count: int, dimensions: int):
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each cluster that the task has: its vectors and their sum."""
        n, total = np.zeros(count, np.int64), np.zeros((count, dimensions), np.int64)
        for batch in batches:
            if batch.num_rows:
                cluster, vectors = batch["cluster"].to_numpy(), unpack(batch["vector"], dimensions)
                n += np.bincount(cluster, minlength=count)
                order = np.argsort(cluster, kind="stable")
                found, begin = np.unique(cluster[order], return_index=True)
                total[found] += np.add.reduceat(vectors[order], begin)
        own = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(n[own]), pa.array(total[own].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    return totals


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's componentwise mean; a centroid without vectors stays."""
    dimensions = centroids.shape[1]
    parts = state.select("cluster", "vector").mapInArrow(_totals(len(centroids), dimensions), "cluster int, n long, total array<long>")
    sums = [F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(dimensions)]
    out = centroids.copy()
    for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *sums).collect():  # one row for each centroid at most
        out[cluster] = [x // n for x in total]
    return out


def cluster_vectors(
    vectors: DataFrame,
    centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    Components are rounded down to whole ``1 / scale``.  The first centroids
    are the vectors whose ``seed:id`` has the smallest SHA-256.  In each
    round every vector goes to the nearest centroid (squared Euclidean
    distance, the smaller number of equal ones), and centroids move to the
    mean of their vectors, rounded down; then vectors are assigned once more.

    ``distance`` is squared, ``cluster_inertia`` and ``inertia`` its sum over
    the cluster and over all vectors (NULL where that exceeds 64 bits), and
    ``centroid_sha256`` a digest of the centroid's components as decimals
    joined by commas.

    Left out are rows without an id, and vectors that are NULL, have another
    number of components, or have one that is NULL, not finite or out of range
    (2 ** 27 and more after scaling).  Rows that repeat an id are vectors of
    their own.  With fewer vectors than ``centroids`` each begins as one; no
    vectors give no rows.  Ids must be integers.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.mapInArrow(_read(dimensions, scale, centroids), "id long, vector binary, products binary")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(rank, "vector").limit(centroids).select("vector").toArrow()["vector"].combine_chunks()
    now = unpack(first, dimensions) if len(first) else np.zeros((0, dimensions), np.int64)
    if len(now) < centroids:  # the width of the products follows the number of centroids
        usable = rows.mapInArrow(_read(dimensions, scale, len(now)), "id long, vector binary, products binary")

    state, path, before = usable, None, np.zeros_like(now)
    for turn in range(rounds + 1 if len(now) else 0):
        written = shared_path(vectors, "cluster-products")
        state.mapInArrow(_assign(now, now - before), STATE).write.parquet(written)
        if path:
            remove_own(spark, path)
        path, state = written, spark.read.schema(STATE).parquet(written)
        if turn < rounds:
            before, now = now, _means(state, now)
            state = state.select("id", "vector", "products")
    if not len(now):
        state = spark.createDataFrame([], STATE)

    inertia = state.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()  # one row for each centroid at most
    total = sum(x.inertia for x in inertia) if all(x.inertia is not None for x in inertia) else None
    total = total if total is not None and total < 1 << 63 else None
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in now.tolist()]
    about = [(x.cluster, x.inertia, total, digests[x.cluster]) for x in inertia]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = state.select(F.col("id").alias(id_col), "cluster", "distance").join(F.broadcast(table), "cluster")
    return found.select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centre and the spread of the whole."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
