"""Cases worked out by hand for the activity, roster, ticket and order reports.

Names, emails and message texts are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import MagicMock

import pytest

from tallyframe.plans import commerce, experiments, support, tickets
from tallyframe.session import checkpoint_dir
from tallyframe.sources.schemas import (
    ADMINS,
    AGENT_SHIFTS,
    AGENTS,
    CALENDAR_EVENTS,
    FLAG_EVENTS,
    GUSERS,
    PRINT_ITEMS,
    PRINT_ORDERS,
    SUPPORT_TASKS,
    TASK_LOGS,
    TICKET_MESSAGES,
    TICKETS,
)

T = datetime
ANN, BOB = "ann@corp.test", "bob@corp.test"


def day(n):
    return date(2024, 1, n)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted(expected, key=repr)


def orders(spark, made):
    registered = T(2023, 1, 1)
    return spark.createDataFrame(
        [(i, merchant, None if cost is None else Decimal(cost), at, None, registered, 1, None) for i, (merchant, cost, at) in enumerate(made)],
        PRINT_ORDERS,
    )


def test_running_sales_go_on_over_months_without_a_price(spark):
    made = [(1, "10.00", T(2024, 1, 1)), (1, None, T(2024, 1, 31, 23)), (1, None, T(2024, 2, 1)), (1, "5.50", T(2024, 4, 1)), (2, "1.00", T(2024, 1, 1))]
    ten, none = Decimal("10.00"), Decimal("0.00")
    same(commerce.merchant_cumulative_sales(orders(spark, made)), [
        (1, date(2024, 1, 1), 2, ten, ten),
        (1, date(2024, 2, 1), 1, none, ten),
        (1, date(2024, 4, 1), 1, Decimal("5.50"), Decimal("15.50")),
        (2, date(2024, 1, 1), 1, Decimal("1.00"), Decimal("1.00")),
    ])


def test_cost_bands_hold_both_their_ends(spark):
    costs = ["0.00", "50.00", "50.01", "100.00", "100.01", "200.00", "500.01", None, "-1.00"]
    found = commerce.order_cost_bands(orders(spark, [(1, c, T(2024, 1, 1)) for c in costs])).collect()
    assert [tuple(r)[:2] for r in found] == [("0-50", 2), ("50-100", 2), ("100-200", 2), ("500+", 1)]
    assert [r.perc_of_all for r in found] == pytest.approx([2 / 7, 2 / 7, 2 / 7, 1 / 7])


def test_items_without_an_order_are_counted_with_repeats(spark):
    items = spark.createDataFrame([(0, 1, 5, None), (99, 1, 3, None), (99, 1, 3, None), (99, 1, None, True), (98, 1, None, None)], PRINT_ITEMS)
    same(commerce.orphan_order_items(items, orders(spark, [(1, "1.00", T(2024, 1, 1))])), [(99, 3, 6), (98, 1, None)])


def test_only_activity_after_the_last_day_counts(spark):
    agents = spark.createDataFrame([("ann", ANN, day(5)), ("ann", ANN, day(5)), ("bob", BOB, None)], AGENTS)
    shifts = spark.createDataFrame([(day(5), ANN, "D"), (day(6), ANN, "D"), (day(6), "Ann@Corp.test", "N"), (day(6), BOB, "D")], AGENT_SHIFTS)
    logs = spark.createDataFrame([(1, ANN, at, "note", None) for at in (T(2024, 1, 5, 23, 59), T(2024, 1, 6))], TASK_LOGS)
    # The first meeting runs into the day after, but begins on the last day.
    meetings = [(T(2024, 1, 5, 23, 30), T(2024, 1, 6, 1)), (T(2024, 1, 7), T(2024, 1, 7, 1))]
    events = spark.createDataFrame([(ANN, "x", a, b, None, None) for a, b in meetings], CALENDAR_EVENTS)
    same(support.activity_after_leaving(agents, shifts, logs, events), [
        ("ann", "shift", day(6), 2), ("ann", "task_log", day(6), 1), ("ann", "meeting", day(7), 1)
    ])


def test_busy_minutes_count_overlaps_once(spark):
    late, inside = (T(2024, 1, 1, 23), T(2024, 1, 2, 0, 30)), (T(2024, 1, 1, 23, 30), T(2024, 1, 1, 23, 45))
    made = [(*late, "accepted", "confirmed"), (*inside, "accepted", "confirmed"), (*inside, "accepted", "confirmed")]
    made += [(T(2024, 1, 2, 1), T(2024, 1, 2, 1), "accepted", "confirmed")]  # no length
    made += [(T(2024, 1, 2, 2), T(2024, 1, 2, 3), *state) for state in (("declined", "confirmed"), ("accepted", "cancelled"), (None, None))]
    events = spark.createDataFrame([(ANN, "x", *m) for m in made], CALENDAR_EVENTS)
    same(support.agent_busy_minutes_per_day(events), [(ANN, day(1), 60.0, 3), (ANN, day(2), 30.0, 1)])


def test_entries_are_cut_at_every_midnight(spark):
    start, end, short = T(2024, 1, 1, 23, 0, 30), T(2024, 1, 3), T(2024, 1, 4, 10)
    made = [(start, end), (short, T(2024, 1, 4, 10, 15)), (end, start)]
    events = spark.createDataFrame([(ANN, "x", a, b, None, None) for a, b in made], CALENDAR_EVENTS)
    same(support.calendar_minutes_per_day(events), [
        (ANN, "x", start, day(1), start, T(2024, 1, 2), 59.5, True),
        (ANN, "x", start, day(2), T(2024, 1, 2), end, 1440.0, True),
        (ANN, "x", short, day(4), short, T(2024, 1, 4, 10, 15), 15.0, False),
    ])


def test_workload_has_zeros_where_a_measure_is_missing(spark):
    shifts = spark.createDataFrame([("ann", day(5), 7.5), ("ann", day(5), 4.0), ("eve", day(5), 7.5)], "login string, date date, shift_hours double")
    meetings = spark.createDataFrame([("ann", day(5), 0.5), ("ann", day(5), 0.25), ("ann", day(6), 1.0)], "login string, date_ date, meetings_hours double")
    credits = spark.createDataFrame([("ann", day(7), 1), ("ann", day(7), 1), ("ann", None, 1)], "login string, date_ date, productivity int")
    made = [
        (1, "51", "comment", "hello", 5), (1, "51", "comment", "hello", 5), (2, "51", "note", "internal", 5),
        (3, "51", "comment", None, 5), (4, "61", "comment", "question", 5), (5, "51", "comment", "bye", 7), (6, "59", "comment", "unknown", 7),
    ]
    messages = spark.createDataFrame([(i, 1, who, kind, body, T(2024, 1, d, 9)) for i, who, kind, body, d in made], TICKET_MESSAGES)
    admins = spark.createDataFrame([(51, ANN), (61, BOB)], ADMINS)
    agents = spark.createDataFrame([("ann", ANN, None), ("ann", ANN, day(9)), ("bob", BOB, None)], AGENTS)
    same(support.agent_daily_workload(shifts, meetings, messages, admins, credits, agents), [
        ("ann", day(5), 11.5, 0.75, 1, 0), ("ann", day(6), 0.0, 1.0, 0, 0), ("ann", day(7), 0.0, 0.0, 1, 2), ("ann", None, 0.0, 0.0, 0, 1)
    ])


def test_grid_keeps_weeks_and_agents_without_activity(spark):
    agents = spark.createDataFrame([("ann", ANN, None), ("bob", BOB, None)], AGENTS)
    admins = spark.createDataFrame([(51, ANN)], ADMINS)
    # The range runs from a Wednesday to the Monday after.
    sent = [(1, T(2024, 1, 2, 23, 59)), (2, T(2024, 1, 3)), (2, T(2024, 1, 3)), (3, T(2024, 1, 8, 23, 59)), (4, T(2024, 1, 9))]
    messages = spark.createDataFrame([(i, 1, "51", "comment", "x", at) for i, at in sent], TICKET_MESSAGES)
    logs = spark.createDataFrame([(1, "ANN@corp.test", T(2024, 1, 7), "note", None)] * 2, TASK_LOGS)
    same(support.agent_weekly_activity_grid(agents, admins, messages, logs, day(3), day(8)), [
        ("ann", day(1), 1, 2), ("ann", day(8), 1, None), ("bob", day(1), None, None), ("bob", day(8), None, None)
    ])


def test_log_actions_ignore_case_and_domain(spark):
    made = [(1, "Ann@Corp.test", "Note"), (1, "ann@desk.test", "note"), (2, ANN, "NOTE"), (3, "system", "close")]
    logs = spark.createDataFrame([(i, who, T(2024, 1, 1), action, None) for i, who, action in made], TASK_LOGS)
    same(support.task_log_actions_daily(logs), [("ann", day(1), "note", 3, 2), ("system", day(1), "close", 1, 1)])


def test_closed_tasks_need_a_known_resolver(spark):
    made = [(1, "resolved", None), (2, "REJECTED", 8), (3, "RESOLVED", 7), (4, "OPEN", None), (5, None, None)]
    tasks = spark.createDataFrame([(i, "task_1", state, who, None) for i, state, who in made], SUPPORT_TASKS)
    same(support.tasks_unknown_resolver(tasks, spark.createDataFrame([(7, ANN)], GUSERS)), [
        (1, "task_1", "resolved", None, "no_resolver"), (2, "task_1", "REJECTED", 8, "unknown_resolver")
    ])


def test_roster_codes_are_known_in_any_case_but_not_trimmed(spark):
    made = [(ANN, "n"), (ANN, "W1"), (ANN, " N"), (ANN, "OFF"), ("Ann@corp.test", "OFF"), (BOB, None)]
    shifts = spark.createDataFrame([(day(1), who, code) for who, code in made], AGENT_SHIFTS)
    same(support.unknown_shift_codes(shifts), [(" N", 1, 1), ("OFF", 2, 1), (None, 1, 1)])


def test_latest_message_is_a_whole_row(spark):
    ten = T(2024, 1, 1, 10)
    last, alone = (3, 1, None, "note", None, ten), (4, 2, "61", "comment", "x", ten)
    made = [(1, 1, "51", "comment", "z", T(2024, 1, 1, 9)), last, last, (2, 1, "61", "comment", "y", ten), alone]
    same(tickets.latest_message_per_ticket(spark.createDataFrame(made, TICKET_MESSAGES)), [last, alone])


def test_tickets_start_with_their_first_message(spark):
    known = spark.createDataFrame([(1, "Email"), (2, "email"), (3, None), (4, "chat")], TICKETS)
    made = [(1, 1, "61", 2), (2, 1, "51", 1), (3, 2, "52", 1), (4, 3, None, 3)]
    messages = spark.createDataFrame([(i, t, who, "comment", "x", T(2024, 1, d, 23)) for i, t, who, d in made], TICKET_MESSAGES)
    same(tickets.ticket_volume_daily(known, messages), [(day(1), "email", 2, 1), (day(3), None, 1, 0)])


def test_enrolment_begins_with_the_first_exposure_of_a_label(spark):
    made = [(1, 3, "1"), (1, 2, " 1.0 "), (1, 4, "2"), (1, 3, "3"), (2, 1, "0"), (3, 9, "1"), (None, 1, "1"), (4, 1, "on")]
    events = spark.createDataFrame([(who, T(2024, 1, d, 23), "AB_PROMPT", arm) for who, d, arm in made] + [(5, T(2024, 1, 1), "OTHER", "1")], FLAG_EVENTS)
    same(experiments.experiment_daily_enrollment(events, "AB_PROMPT", day(4)), [
        (day(2), 1, "Control"), (day(3), 1, "Control"), (day(4), 1, "Control"), (day(3), 1, "Test"), (day(4), 1, "Test")
    ])


def test_a_cluster_must_name_its_shared_folder():
    session = MagicMock()
    session.sparkContext.master = "spark://head:7077"
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.getConf().get.return_value = None
    session.conf.get.side_effect = lambda key, default="file:/srv/warehouse": default
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_not_called()
