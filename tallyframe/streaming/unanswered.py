"""Streaming watch for customer messages that no agent answers in time.

A watermark would drop replies that arrive late, and with them take back
nothing.  So the stream keeps its messages in a table by date instead, and
each batch judges the customer messages anew whose answer may have come with
it: those of the dates it touches, and of the day or so before.  A batch that
is replayed after a failure writes the same rows again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import starts_with
from tallyframe.plans import rules
from tallyframe.plans.support import is_agent_reply
from tallyframe.session import fresh_run_dir, prepare
from tallyframe.sources.schemas import TICKET_MESSAGES
from tallyframe.sources.sinks import in_partitions, read_back, write_partitions
from tallyframe.streaming.messages import append_new_messages, classify_messages, message_stream

WATCHED = "message_id long, ticket_id long, author_id string, message_created_at timestamp_ntz, deadline_at timestamp_ntz, answered boolean, message_date date"


def judge_messages(customers: DataFrame, messages: DataFrame, hours: int) -> DataFrame:
    """``customers`` with ``deadline_at`` and whether an agent's reply among ``messages`` came by then.

    Time is cut into slots of ``hours``.  A reply in time is in the message's
    own slot or in the next: the latest reply of the one, or the earliest of
    the other, settles it.  Each ticket and slot is one row to join with,
    however many replies it has.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("message_created_at"))
    slot = F.floor(micros / F.lit(hours * 3_600_000_000))
    replies = messages.filter(is_agent_reply(F.col("author_id"), F.col("message_body"), F.col("type")))
    ends = replies.groupBy("ticket_id", slot.alias("slot")).agg(F.max("message_created_at").alias("latest"), F.min("message_created_at").alias("earliest"))
    none = F.lit(None).cast("timestamp_ntz")
    in_reach = (
        ends.select("ticket_id", "slot", "latest", none.alias("next"))
        .union(ends.select("ticket_id", F.col("slot") - 1, none, "earliest"))
        .groupBy("ticket_id", "slot")
        .agg(F.max("latest").alias("latest"), F.min("next").alias("next"))
    )
    deadline = F.col("message_created_at") + F.make_dt_interval(hours=F.lit(hours))
    answered = (F.col("latest") >= F.col("message_created_at")) | (F.col("next") <= F.col("deadline_at"))
    return (
        customers.withColumns({"slot": slot, "deadline_at": deadline})
        .join(in_reach, ["ticket_id", "slot"], "left")
        .withColumn("answered", F.coalesce(answered, F.lit(False)))
        .select("message_id", "ticket_id", "author_id", "message_created_at", "deadline_at", "answered", "message_date")
    )


def refresh_watch(batch: DataFrame, seen: str, watched: str, hours: int) -> None:
    """Record the batch's new messages, then judge all customer messages that they may answer.

    Answered messages stay in the table with a mark: a date whose last open
    message is answered late is then rewritten like any other.
    """
    dates = append_new_messages(batch, seen)
    reach = -(-hours // 24)
    judged = after = None
    if dates is not None:
        judged = sorted({d - timedelta(days=k) for d in dates for k in range(reach + 1)})
        after = sorted({d + timedelta(days=k) for d in judged for k in range(reach + 1)})
    recorded = read_back(classify_messages(batch), seen)
    customers = in_partitions(recorded, "message_date", judged).filter(starts_with("author_id", rules.CUSTOMER_PREFIX))
    rows = judge_messages(customers, in_partitions(recorded, "message_date", after), hours)
    write_partitions(rows, watched, ["message_date"], ["message_id"])


def stream_unanswered_messages(spark: SparkSession, source_dir: str, target_dir: str, hours: int = 24) -> DataFrame:
    """Customer messages without an agent's reply on the same ticket within ``hours``, fed continuously.

    Progress is kept in ``<target>/_progress``, messages in ``<target>/seen``
    and the verdicts in ``<target>/watched``, both by date.  Messages whose
    deadline is later than the latest message of all are still waiting and
    not returned.  The result does not depend on the order of arrival.
    """
    prepare(spark)
    seen, watched = f"{target_dir}/seen", f"{target_dir}/watched"
    query = (
        message_stream(spark, source_dir)
        .writeStream.foreachBatch(lambda batch, _epoch: refresh_watch(batch, seen, watched, hours))
        .option("checkpointLocation", f"{target_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    recorded = read_back(classify_messages(spark.createDataFrame([], TICKET_MESSAGES)), seen)
    latest = recorded.agg(F.max("message_created_at")).first()[0]
    rows = spark.read.schema(WATCHED).parquet(watched).filter(~F.col("answered") & (F.col("deadline_at") <= F.lit(latest).cast("timestamp_ntz")))
    return rows.drop("answered", "message_date")


STREAM_UNANSWERED_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT * FROM ticket_messages),
r AS (SELECT ticket_id, message_created_at AS t FROM m
      WHERE author_id LIKE '5%' AND message_body IS NOT NULL AND type NOT IN ('note', 'note_and_reopen')),
c AS (SELECT message_id, ticket_id, author_id, message_created_at, message_created_at + INTERVAL 24 HOUR AS deadline_at
      FROM m WHERE author_id LIKE '6%' AND message_created_at + INTERVAL 24 HOUR <= (SELECT max(message_created_at) FROM m))
SELECT * FROM c WHERE NOT EXISTS (FROM r WHERE r.ticket_id = c.ticket_id AND r.t BETWEEN c.message_created_at AND c.deadline_at)
"""


def stream_unanswered_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_unanswered_messages(spark, data_dir, fresh_run_dir(spark, "stream_unanswered_messages"))
