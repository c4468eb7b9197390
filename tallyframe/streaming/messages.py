"""Incremental, restartable message loads and per-ticket daily counts.

Message files are read with Structured Streaming's file source, which
records in its checkpoint which files were processed: a rerun picks up only
new files and a restart resumes where the last committed batch ended.  Each
micro-batch is written with ``foreachBatch`` in an idempotent way: copies
already in the table (same ``message_id``, hence the same message date) are
removed by an anti join against just the date partitions the batch touches,
so replaying a batch after a failure never doubles a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import day_of
from tallyframe.functions.text import starts_with, whole_number
from tallyframe.plans import rules
from tallyframe.session import fresh_run_dir, prepare
from tallyframe.sources.schemas import TICKET_MESSAGES
from tallyframe.sources.sinks import in_partitions, path_exists, read_back, write_partitions
from tallyframe.sources.tables import stream_path

MESSAGE_COLUMNS = [f.name for f in TICKET_MESSAGES.fields]


def author_kind(author_id: Column) -> Column:
    """``agent`` for ids starting with 5, ``customer`` for 6, otherwise ``unknown``."""
    return (
        F.when(starts_with(author_id, rules.AGENT_PREFIX), F.lit("agent"))
        .when(starts_with(author_id, rules.CUSTOMER_PREFIX), F.lit("customer"))
        .otherwise(F.lit("unknown"))
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``author_kind``, ``author_num`` and the partition column ``message_date``."""
    return messages.select(
        *MESSAGE_COLUMNS,
        author_kind(F.col("author_id")).alias("author_kind"),
        whole_number("author_id").alias("author_num"),
        day_of("message_created_at").alias("message_date"),
    )


def message_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The files of the message table in ``source_dir`` as a stream; all that are there make one batch."""
    return spark.readStream.schema(TICKET_MESSAGES).parquet(stream_path(source_dir, "ticket_messages"))


def _append(rows: DataFrame, table: str, dates: list | None) -> None:
    """Append the messages that ``table`` does not hold on ``dates``, clustered so that a task writes into a few dates."""
    if path_exists(rows.sparkSession, table):
        held = in_partitions(read_back(rows, table), "message_date", dates).select("message_id")
        rows = rows.join(held, "message_id", "left_anti")
    write_partitions(rows, table, ["message_date"], ["message_id"], mode="append")


def append_new_messages(batch: DataFrame, table: str, quarantine: str | None = None) -> list | None:
    """Append the batch's messages not yet in ``table``; return the dates touched, or None for all after a first load.

    A first load reads its files once and keeps no copy of them.  The
    quarantine (rows whose author id is not a whole number) is taken from the
    table after it was written, and both skip rows they already hold, so a
    batch that is replayed after a failure at any point ends with each row
    once.
    """
    rows, dates = classify_messages(batch), None
    if path_exists(batch.sparkSession, table):
        dates = [r[0] for r in rows.select("message_date").distinct().collect()]
    _append(rows.dropDuplicates(["message_id"]), table, dates)
    if quarantine is not None:
        reason = F.when(F.col("author_id").isNull(), F.lit("missing_author")).otherwise(F.lit("unreadable_author"))
        bad = in_partitions(read_back(rows, table), "message_date", dates).filter(F.col("author_num").isNull())
        _append(bad.withColumn("reason", reason), quarantine, dates)
    return dates


def load_ticket_messages(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load new message files into ``<target>/messages``, once per message.

    Picks up only files not loaded before (progress lives in
    ``<target>/_progress``), appends to a table partitioned by message date,
    and sets rows with unreadable author ids aside in ``<target>/quarantine``.
    Late messages land in their own date partition like any other.
    """
    prepare(spark)
    table, quarantine = f"{target_dir}/messages", f"{target_dir}/quarantine"
    query = (
        message_stream(spark, source_dir)
        .writeStream.foreachBatch(lambda batch, _epoch: append_new_messages(batch, table, quarantine))
        .option("checkpointLocation", f"{target_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = classify_messages(spark.createDataFrame([], TICKET_MESSAGES))
    return read_back(rows, table).select(*MESSAGE_COLUMNS, "author_kind", "author_num")


LOAD_TICKET_MESSAGES_SQL = """
SELECT DISTINCT *,
       CASE WHEN author_id LIKE '5%' THEN 'agent' WHEN author_id LIKE '6%' THEN 'customer' ELSE 'unknown' END AS author_kind,
       TRY_CAST(author_id AS BIGINT) AS author_num
FROM ticket_messages
"""


def load_ticket_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ticket_messages(spark, data_dir, fresh_run_dir(spark, "load_ticket_messages"))


def daily_message_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages per ticket and day, by agent, customer and other authors."""
    kind = author_kind(F.col("author_id"))
    return messages.groupBy("ticket_id", F.col("message_date").alias("date_")).agg(
        F.count(F.when(kind == "agent", F.lit(1))).alias("agent_messages"),
        F.count(F.when(kind == "customer", F.lit(1))).alias("customer_messages"),
        F.count(F.when(kind == "unknown", F.lit(1))).alias("other_messages"),
    )


def refresh_counts(batch: DataFrame, seen: str, counts: str) -> None:
    """Record the batch's new messages, then recount the days they fall on.

    Counts of a touched day are recomputed from the recorded messages of
    that day and replace the day's partition, so late rows update their own
    day and a replayed batch yields the same counts.
    """
    dates = append_new_messages(batch, seen)
    recorded = in_partitions(read_back(classify_messages(batch), seen), "message_date", dates)
    write_partitions(daily_message_counts(recorded), counts, ["date_"], ["ticket_id"])


def stream_agent_message_counts(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Streaming count of agent, customer and other messages per ticket and day.

    Progress is kept in ``<target>/_progress``; results live in
    ``<target>/counts`` partitioned by day and are updated as late data
    arrives.
    """
    prepare(spark)
    seen, counts = f"{target_dir}/seen", f"{target_dir}/counts"
    query = (
        message_stream(spark, source_dir)
        .writeStream.foreachBatch(lambda batch, _epoch: refresh_counts(batch, seen, counts))
        .option("checkpointLocation", f"{target_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = daily_message_counts(classify_messages(spark.createDataFrame([], TICKET_MESSAGES)))
    return read_back(rows, counts).select("ticket_id", "date_", "agent_messages", "customer_messages", "other_messages")


STREAM_AGENT_MESSAGE_COUNTS_SQL = """
SELECT ticket_id, CAST(message_created_at AS DATE) AS date_,
       CAST(count(*) FILTER (WHERE author_id LIKE '5%') AS BIGINT) AS agent_messages,
       CAST(count(*) FILTER (WHERE author_id LIKE '6%') AS BIGINT) AS customer_messages,
       CAST(count(*) FILTER (WHERE author_id IS NULL OR NOT (author_id LIKE '5%' OR author_id LIKE '6%')) AS BIGINT)
         AS other_messages
FROM (SELECT DISTINCT * FROM ticket_messages) GROUP BY 1, 2
"""


def stream_agent_message_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_agent_message_counts(spark, data_dir, fresh_run_dir(spark, "stream_agent_message_counts"))
