"""Session settings the reports rely on, and the shared folders jobs write to.

Every job calls :func:`prepare` first.  It pins the session time zone to UTC
(inputs are wall-clock ``timestamp_ntz`` values, but date arithmetic on
zoned values must never depend on the machine) and makes sure a reliable
checkpoint folder exists for jobs that cut lineage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tallyframe.output.dir"
#: Just under the 4 MiB of text that the text operators handle at once.
BATCH_BYTES = 4_000_000


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings every report assumes and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def small_batches(spark: SparkSession) -> None:
    """Let rows move to Python in batches of :data:`BATCH_BYTES`.

    Spark's own bound is 64 MB, which each running task holds several times, in
    the JVM outside its heap and in Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over all of the session's shuffle partitions.

    Adaptive execution joins small partitions by their compressed size, which
    may be a tenth of what sorts and hash tables then hold in memory.  It
    leaves these partitions as they are.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` for tables with few repeats: no task first collects the distinct rows of its whole input file."""
    return spread(rows, *rows.columns).distinct()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  A local session without
    that setting gets a folder under its warehouse directory; on a cluster
    that directory may lie on one machine only, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    target = configured or f"{_warehouse(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write when the caller names no location."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return (configured or f"{_warehouse(spark)}/tallyframe").rstrip("/")


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of ``job`` under :func:`output_root`."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
