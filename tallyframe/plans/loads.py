"""Batch loads of the raw support and experiment tables into clean tables:
deduplication, normalisation, quarantines and key-based merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import day_of, month_start
from tallyframe.functions.text import normalised_code
from tallyframe.session import distinct_rows, fresh_run_dir, prepare
from tallyframe.sources.sinks import add_rows, merge_by_key, read_back, write_quarantine
from tallyframe.sources.tables import read_table


def clean_agent_shifts(agent_shifts: DataFrame) -> DataFrame:
    """Roster rows with lower-cased emails and trimmed, upper-cased codes, repeats collapsed."""
    return distinct_rows(
        agent_shifts.select("date", F.lower("agent_email").alias("agent_email"), normalised_code("shift_type").alias("shift_type"))
    )


def load_agent_shifts(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Add the cleaned roster rows that are new to ``<target>/roster``, partitioned by month."""
    prepare(spark)
    roster = clean_agent_shifts(read_table(spark, source_dir, "agent_shifts", strict=True))
    path = f"{target_dir}/roster"
    by_month = roster.withColumn("roster_month", month_start("date"))
    add_rows(by_month, path, "roster_month", ["agent_email"])
    return read_back(by_month, path).select("date", "agent_email", "shift_type")


LOAD_AGENT_SHIFTS_SQL = """
SELECT DISTINCT date, lower(agent_email) AS agent_email, nullif(upper(trim(shift_type)), '') AS shift_type
FROM agent_shifts
"""


def load_agent_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_agent_shifts(spark, data_dir, fresh_run_dir(spark, "load_agent_shifts"))


def split_calendar_events(calendar_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct calendar entries, split into accepted ones and those ending before they start."""
    distinct = distinct_rows(calendar_events)
    reversed_ = F.col("end_at") < F.col("start_at")
    return distinct.filter(~reversed_), distinct.filter(reversed_)


def load_calendar_events(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Add the distinct calendar entries that are new to ``<target>/events`` by month; reversed ones to quarantine."""
    prepare(spark)
    raw = read_table(spark, source_dir, "calendar_events", strict=True)
    accepted, rejected = split_calendar_events(raw)
    write_quarantine(rejected, f"{target_dir}/quarantine", F.lit("ends_before_start"))
    path = f"{target_dir}/events"
    by_month = accepted.withColumn("start_month", month_start("start_at"))
    add_rows(by_month, path, "start_month", ["email"])
    return read_back(by_month, path).select(*raw.columns)


LOAD_CALENDAR_EVENTS_SQL = """
SELECT DISTINCT * FROM calendar_events WHERE NOT end_at < start_at
"""


def load_calendar_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_calendar_events(spark, data_dir, fresh_run_dir(spark, "load_calendar_events"))


def split_task_logs(task_logs: DataFrame, support_tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct task logs (action lower-cased) of known tasks, and logs of unknown tasks.

    Whether a task is known depends only on ``task_id``, which is part of
    every duplicate's key, so each side is split off first and deduplicated
    after: the quarantine side only deduplicates the (few) unknown logs
    instead of a second full pass over every log.  Tasks grow with their
    logs, so their ids are merged with them and never held whole in memory.
    """
    known = support_tasks.select(F.col("id").alias("task_id")).hint("merge")

    def deduped(df: DataFrame) -> DataFrame:
        return distinct_rows(df).withColumn("action", F.lower("action"))

    return (
        deduped(task_logs.join(known, "task_id", "left_semi")),
        deduped(task_logs.join(known, "task_id", "left_anti")),
    )


def load_task_logs(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Add the logs of known tasks that are new to ``<target>/logs``, partitioned by log date."""
    prepare(spark)
    logs = read_table(spark, source_dir, "task_logs", strict=True)
    accepted, unknown = split_task_logs(logs, read_table(spark, source_dir, "support_tasks"))
    write_quarantine(unknown, f"{target_dir}/quarantine", F.lit("unknown_task"))
    path = f"{target_dir}/logs"
    by_date = accepted.withColumn("log_date", day_of("created"))
    add_rows(by_date, path, "log_date", ["task_id"])
    return read_back(by_date, path).select(*logs.columns)


LOAD_TASK_LOGS_SQL = """
SELECT task_id, author_email, created, lower(action) AS action, extra_info
FROM (SELECT DISTINCT * FROM task_logs) WHERE task_id IN (SELECT id FROM support_tasks)
"""


def load_task_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_task_logs(spark, data_dir, fresh_run_dir(spark, "load_task_logs"))


def split_flag_events(flag_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct flag events with a user, and the rows without one."""
    return (
        distinct_rows(flag_events.filter(F.col("user_id").isNotNull())),
        flag_events.filter(F.col("user_id").isNull()),
    )


def dedupe_flag_events(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Add the flag events that are new to ``<target>/events`` by event date; rows without a user to quarantine."""
    prepare(spark)
    raw = read_table(spark, source_dir, "flag_events", strict=True)
    events, no_user = split_flag_events(raw)
    write_quarantine(no_user, f"{target_dir}/quarantine", F.lit("no_user"))
    path = f"{target_dir}/events"
    by_date = events.withColumn("event_date", day_of("event_at"))
    add_rows(by_date, path, "event_date", ["user_id"])
    return read_back(by_date, path).select(*raw.columns)


DEDUPE_FLAG_EVENTS_SQL = """
SELECT DISTINCT * FROM flag_events WHERE user_id IS NOT NULL
"""


def dedupe_flag_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_flag_events(spark, data_dir, fresh_run_dir(spark, "dedupe_flag_events"))


def merge_agents_directory(spark: SparkSession, agents: DataFrame, target: str) -> DataFrame:
    """Upsert the agent directory into the table at ``target``, one row per login."""
    prepare(spark)
    merge_by_key(agents.dropDuplicates(["login"]).select("login", "email", "end_date"), target, ["login"])
    return read_back(agents, target).select("login", "email", "end_date")


MERGE_AGENTS_DIRECTORY_SQL = """
SELECT DISTINCT login, email, end_date FROM agents
"""


def merge_agents_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{fresh_run_dir(spark, 'merge_agents_directory')}/agents"
    return merge_agents_directory(spark, read_table(spark, data_dir, "agents"), target)


def task_snapshot(support_tasks: DataFrame) -> DataFrame:
    """A task snapshot with upper-cased states and lower-cased types, one row per id."""
    return support_tasks.select(
        "id", F.lower("type").alias("type"), F.upper("state").alias("state"), "resolver_id", "resolved_at"
    ).dropDuplicates(["id"])


def upsert_support_tasks(spark: SparkSession, support_tasks: DataFrame, target: str) -> DataFrame:
    """Upsert a task snapshot into the task table at ``target`` keyed by id."""
    prepare(spark)
    merge_by_key(task_snapshot(support_tasks), target, ["id"])
    return read_back(task_snapshot(support_tasks), target).select("id", "type", "state", "resolver_id", "resolved_at")


UPSERT_SUPPORT_TASKS_SQL = """
SELECT id, lower(type) AS type, upper(state) AS state, resolver_id, resolved_at FROM support_tasks
"""


def upsert_support_tasks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{fresh_run_dir(spark, 'upsert_support_tasks')}/tasks"
    return upsert_support_tasks(spark, read_table(spark, data_dir, "support_tasks"), target)
