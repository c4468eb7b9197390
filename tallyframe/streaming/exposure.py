"""Streaming first exposure per user and arm of one experiment flag.

Flag event files are read as a stream; every micro-batch computes the
batch's first exposure per (user, arm) and merges it into the result table
by taking the earlier date.  Taking a minimum is idempotent, so a batch
replayed after a restart changes nothing, and events that arrive after a
later event of the same user still lower the start date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.experiments import DEFAULT_FLAG, EXPERIMENT_FIRST_EXPOSURE_SQL, experiment_first_exposure
from tallyframe.session import checkpoint_dir, fresh_run_dir, prepare
from tallyframe.sources.schemas import FLAG_EVENTS
from tallyframe.sources.sinks import with_bucket, write_partitions
from tallyframe.sources.tables import stream_path

BUCKETS = 64


def merge_earliest(batch_first: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Upsert first exposures into ``target`` by (user, arm), keeping the earliest date.

    Only the hash buckets of the keys in the batch are read, merged,
    materialised in the checkpoint folder and rewritten, range-clustered by
    bucket and key so a large bucket is written by many tasks.
    """
    spark = batch_first.sparkSession
    incoming, bucket, exists = with_bucket(batch_first, target, ["user_id", "arm"], buckets)
    if exists:
        checkpoint_dir(spark)
        touched = incoming.select(bucket).distinct()
        current = spark.read.parquet(target).join(touched, bucket, "left_semi")
        incoming = (
            current.unionByName(incoming.select(*current.columns))
            .groupBy(bucket, "user_id", "arm", "experiment_group")
            .agg(F.min("experiment_start").alias("experiment_start"))
            .checkpoint(eager=True)
        )
    write_partitions(incoming, target, [bucket], cluster_by=["user_id", "arm"])


def stream_experiment_first_exposure(
    spark: SparkSession, source_dir: str, target_dir: str, flag: str
) -> DataFrame:
    """First exposure per user and numeric non-zero arm of ``flag``, fed continuously."""
    prepare(spark)
    table = f"{target_dir}/first_exposure"
    stream = spark.readStream.schema(FLAG_EVENTS).parquet(stream_path(source_dir, "flag_events"))

    def merge_batch(batch: DataFrame, _epoch: int) -> None:
        merge_earliest(experiment_first_exposure(batch, flag), table)

    query = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{target_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = experiment_first_exposure(spark.createDataFrame([], FLAG_EVENTS), flag).schema
    return spark.read.schema(schema).parquet(table).select("user_id", "arm", "experiment_group", "experiment_start")


STREAM_EXPERIMENT_FIRST_EXPOSURE_SQL = EXPERIMENT_FIRST_EXPOSURE_SQL


def stream_experiment_first_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = fresh_run_dir(spark, "stream_experiment_first_exposure")
    return stream_experiment_first_exposure(spark, data_dir, target, DEFAULT_FLAG)
