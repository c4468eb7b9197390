"""Plans whose tasks hold a small part of a large table in memory, whatever its size."""

from __future__ import annotations

import re

from tallyframe.plans.loads import split_task_logs
from tallyframe.plans.support import agent_meeting_hours_by_day, agent_shift_hours, task_credits, ticket_credits
from tallyframe.plans.tickets import ticket_backlog_daily
from tallyframe.sources.tables import read_table


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_task_logs_meet_tasks_without_a_broadcast_and_are_dealt_before_repeats_go(spark, small_dir):
    for rows in split_task_logs(read_table(spark, small_dir, "task_logs"), read_table(spark, small_dir, "support_tasks")):
        plan = plan_of(rows)
        assert "Broadcast" not in plan
        assert "Aggregate" not in plan[plan.index("REPARTITION_BY_NUM") :]


def test_ticket_days_are_dealt_by_ticket_and_meet_tickets_without_a_broadcast(spark, small_dir):
    plan = plan_of(ticket_backlog_daily(read_table(spark, small_dir, "tickets"), read_table(spark, small_dir, "ticket_messages")))
    assert "Broadcast" not in plan and "REPARTITION_BY_NUM" in plan


def test_ticket_credits_are_shared_in_small_partitions(spark, small_dir):
    plan = plan_of(ticket_credits(*(read_table(spark, small_dir, t) for t in ("tickets", "ticket_messages", "admins"))))
    assert "REPARTITION_BY_NUM" in plan


def test_task_credits_hours_and_meetings_are_dealt_over_all_partitions(spark, small_dir):
    for job, key, tables in (
        (task_credits, "task_id", ("support_tasks", "task_logs", "gusers")),
        (ticket_credits, "ticket_id", ("tickets", "ticket_messages", "admins")),
        (agent_shift_hours, "date", ("agent_shifts", "agents")),
        (agent_meeting_hours_by_day, "date_", ("calendar_events", "agents")),
    ):
        lines = plan_of(job(*(read_table(spark, small_dir, t) for t in tables))).splitlines()
        dealt = [line for line in lines if re.search(rf"hashpartitioning\(.*\b{key}#", line)]
        assert dealt and all("REPARTITION_BY_NUM" in line for line in dealt), job.__name__
