"""Table writes: new tables, partitioned tables that reruns replace, quarantines
and key-based merges.

Tables are Parquet folders addressed by path, so they work on any Hadoop file
system the cluster mounts.  Loads add to what a table holds, and a repeated
load changes nothing: rows are compared with the partitions they fall into,
or replace whole partitions by dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableExists(RuntimeError):
    """Raised when a table that must be new already exists."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def save_new_table(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = (), *, name: str | None = None
) -> None:
    """Write ``df`` as a new table; fail without writing if it already exists.

    The table is addressed by ``path``, by catalog ``name``, or both (a named
    table stored at ``path``).
    """
    spark = df.sparkSession
    if name is not None and spark.catalog.tableExists(name):
        raise TableExists(f"table already exists: {name}")
    if path is not None and path_exists(spark, path):
        raise TableExists(f"table already exists: {path}")
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name is None:
        writer.save(path)
    else:
        if path is not None:
            writer = writer.option("path", path)
        writer.saveAsTable(name)


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], cluster_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write ``df`` into the table at ``path``, replacing only the partitions it holds.

    Rerunning with the same input rewrites the same partitions with the same
    rows, so the table ends up identical.  With ``cluster_by`` the rows are
    first range-partitioned by the partition columns and those keys, so each
    task writes one or two table partitions instead of a file into every
    partition (tasks x partitions small files), and a large partition still
    spreads over many tasks.  With ``mode`` "append" no row is replaced.
    """
    if cluster_by:
        df = df.repartitionByRange(*[F.col(c) for c in (*partition_by, *cluster_by)])
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, written from ``rows`` or rows like them; it may hold none."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_partitions(table: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """The rows of ``table`` whose partition ``column`` is one of ``values``, NULL included; None stands for all."""
    if values is None:
        return table
    wanted = F.col(column).isin([v for v in values if v is not None])
    return table.filter(wanted | F.col(column).isNull() if None in values else wanted)


def add_rows(rows: DataFrame, path: str, partition_by: str, cluster_by: Sequence[str]) -> None:
    """Append to the table at ``path`` those of the distinct ``rows`` that it does not hold yet.

    Earlier deliveries keep their rows, also in partitions that a later one
    shares, and a repeated delivery adds nothing.  Only the partitions that
    ``rows`` fall into are compared.
    """
    if path_exists(rows.sparkSession, path):
        touched = [r[0] for r in rows.select(partition_by).distinct().collect()]
        rows = rows_not_in(rows, in_partitions(read_back(rows, path), partition_by, touched), rows.columns)
    write_partitions(rows, path, [partition_by], cluster_by, mode="append")


def write_quarantine(df: DataFrame, path: str, reason: object = None) -> None:
    """Add the rejected rows of a load to the quarantine table at ``path``; rows it holds already are not added again.

    ``reason`` is a Column (or literal) stating why each row was set aside.
    """
    out = df if reason is None else df.withColumn("reason", reason if not isinstance(reason, str) else F.lit(reason))
    if path_exists(df.sparkSession, path):
        out = rows_not_in(out, read_back(out, path), out.columns)
    out.write.mode("append").parquet(path)


def read_keyed(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """The rows of a table that :func:`replace_rows` writes."""
    return read_back(rows, path).filter(F.col(keys[0]).isNotNull())


def replace_rows(rows: DataFrame, path: str, partition_by: str, keys: Sequence[str]) -> None:
    """Write ``rows`` into the table at ``path`` in place of those with the same ``keys``, whatever partition holds them.

    Rows of other keys stay, and a repeated delivery gives the same table.
    Only the partitions that held or get one of the keys are rewritten.  One
    that has lost all its rows is replaced by a row without a key;
    :func:`read_keyed` leaves it out.  Keys must not be NULL.
    """
    from tallyframe.session import checkpoint_dir

    if path_exists(rows.sparkSession, path):
        checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint()
        table = read_keyed(rows, path, keys)
        before = table.join(rows.select(*keys).distinct(), list(keys), "left_semi").select(partition_by)
        touched = [r[0] for r in before.union(rows.select(partition_by)).distinct().collect()]
        merged = rows_not_in(in_partitions(table, partition_by, touched), rows, keys).unionByName(rows).checkpoint()
        filled = {r[0] for r in merged.select(partition_by).distinct().collect()}
        emptied = rows.sparkSession.createDataFrame([(v,) for v in touched if v not in filled], rows.select(partition_by).schema)
        rows = merged.unionByName(emptied, allowMissingColumns=True)
    write_partitions(rows, path, [partition_by], cluster_by=keys)


#: Partition column of merged tables; the number of buckets follows, so it is stored with the table.
BUCKET_OF = "key_bucket_of_"


def with_bucket(rows: DataFrame, target: str, keys: Sequence[str], buckets: int) -> tuple[DataFrame, str, bool]:
    """``rows`` with the hash bucket of their key, that column's name, and whether the table at ``target`` has rows.

    A table keeps the number of buckets it was created with; ``buckets`` only
    counts for a new one.
    """
    fs, pattern = _fs_and_path(rows.sparkSession, f"{target}/{BUCKET_OF}*")
    found = fs.globStatus(pattern)
    name = found[0].getPath().getName().split("=")[0] if found else f"{BUCKET_OF}{buckets}"
    number = int(name.removeprefix(BUCKET_OF))
    return rows.withColumn(name, F.pmod(F.xxhash64(*keys), F.lit(number)).cast("int")), name, bool(found)


def rows_not_in(rows: DataFrame, others: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows without an equal one, NULLs included, among ``others``."""
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns]
    return rows.alias("a").join(others.alias("b"), same, "left_anti")


def merge_by_key(
    updates: DataFrame, target: str, keys: Sequence[str], buckets: int = 64
) -> None:
    """Upsert ``updates`` into the table at ``target`` by ``keys``.

    Matched rows take the new values, new keys are inserted, and keys absent
    from ``updates`` stay; a NULL key is a key like any other.  The table is
    partitioned by a hash bucket of the key.  Rows that the table already
    holds are set aside first: only the buckets of changed rows are read and
    rewritten, and if nothing changed no file is touched.  ``buckets`` is the
    number for a new table; choose it so that one bucket stays quick to
    rewrite.  Merged rows are materialised in the reliable checkpoint folder
    before they replace their buckets.
    """
    from tallyframe.session import checkpoint_dir

    spark = updates.sparkSession
    incoming, bucket, exists = with_bucket(updates, target, keys, buckets)
    if not exists:
        write_partitions(incoming, target, [bucket], cluster_by=keys)
        return
    checkpoint_dir(spark)
    current = spark.read.parquet(target)
    changed = rows_not_in(incoming, current, current.columns).checkpoint(eager=True)
    if changed.isEmpty():
        return
    touched = current.join(changed.select(bucket).distinct(), bucket, "left_semi")
    merged = rows_not_in(touched, changed, keys).unionByName(changed).checkpoint(eager=True)
    write_partitions(merged, target, [bucket], cluster_by=keys)
