"""One small case per report rule, with results worked out by hand.

Names, emails and message texts are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tallyframe.plans import commerce, support, tickets
from tallyframe.sources.schemas import AGENT_SHIFTS, GUSERS, PRINT_ITEMS, PRINT_ORDERS, SUPPORT_TASKS, TASK_LOGS, TICKET_MESSAGES, TICKETS

T = datetime
JAN, FEB, APR = date(2024, 1, 1), date(2024, 2, 1), date(2024, 4, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def orders(spark):
    """Merchant 1: two orders in January, three in February, one in April; merchant 2: one before it registered."""
    made = [
        (1, 1, T(2024, 1, 3, 8), T(2024, 1, 3, 9, 30, 59), 2, " DHL "),
        (2, 1, T(2024, 1, 31, 23, 59), None, 1, "dhl"),
        (3, 1, T(2024, 2, 1), T(2024, 2, 1, 0, 30), 1, "dhl"),
        (4, 1, T(2024, 2, 2), T(2024, 2, 2, 2), None, None),
        (5, 1, T(2024, 2, 3), None, 2, "UPS"),
        (6, 1, T(2024, 4, 5), None, None, None),
        (7, 2, T(2024, 1, 9), None, None, None),
    ]
    registered = {1: T(2024, 1, 2, 23), 2: T(2024, 2, 10)}
    return spark.createDataFrame([(i, m, Decimal(1), at, done, registered[m], ch, by) for i, m, at, done, ch, by in made], PRINT_ORDERS)


def test_month_over_month_compares_neighbouring_months_only(spark):
    assert rows(commerce.merchant_month_over_month(orders(spark))) == [
        (1, JAN, 2, None, None), (1, FEB, 3, 2, 50.0), (1, APR, 1, None, None), (2, JAN, 1, None, None)
    ]


def test_first_order_lag_counts_calendar_days(spark):
    assert rows(commerce.merchant_first_order_lag(orders(spark))) == [
        (1, T(2024, 1, 2, 23), T(2024, 1, 3, 8), T(2024, 4, 5), 1, 6, 3),
        (2, T(2024, 2, 10), T(2024, 1, 9), T(2024, 1, 9), -32, 1, 1),
    ]


def test_cohorts_keep_orders_before_registration(spark):
    assert rows(commerce.merchant_cohort_retention(orders(spark))) == [
        (JAN, 0, 1, 1), (JAN, 1, 1, 1), (JAN, 3, 1, 1), (FEB, -1, 1, 1)
    ]


def test_primary_channel_prefers_the_smallest_of_equals(spark):
    # Merchant 1 has each of the channels 1, 2 and NULL twice.
    assert rows(commerce.merchant_primary_channel(orders(spark))) == [(1, 1, 2, 6), (2, None, 1, 1)]


def test_carrier_hours_ignore_case_and_spaces(spark):
    # 90 and 30 whole minutes for dhl, 120 for the orders without a carrier.
    assert rows(commerce.carrier_fulfilment_hours(orders(spark))) == [("dhl", 2, 1.0), (None, 1, 2.0)]


def test_provider_reports_by_month_and_overall(spark):
    items = spark.createDataFrame(
        [(1, 9, 1, True), (1, 9, 2, False), (2, 9, 1, None), (3, 9, 4, True), (4, 9, 4, False), (6, 9, None, True), (99, 9, 4, True), (1, 0, 7, True), (1, None, 7, True)],
        PRINT_ITEMS,
    )
    # Order 99 is unknown: it has no month, but its items count for the provider as a whole.
    assert rows(commerce.provider_monthly_scorecard(orders(spark), items)) == [
        (9, JAN, Decimal("1.50"), Decimal("25.00"), " DHL ", T(2024, 1, 31, 23, 59)),
        (9, FEB, Decimal("1.25"), Decimal("50.00"), "dhl", T(2024, 2, 2)),
        (9, APR, None, None, None, T(2024, 4, 5)),
    ]
    assert rows(commerce.provider_monthly_reprint_rate(orders(spark), items)) == [
        (9, JAN, 4, Decimal("25.00")), (9, FEB, 8, Decimal("50.00")), (9, APR, None, None)
    ]
    # 90 + 30 + 120 minutes over three orders; 9 of 16 items are reprints.
    assert rows(commerce.provider_scorecard(orders(spark), items)) == [(9, Decimal("1.33"), Decimal("56.25"), "dhl")]


def messages(spark):
    made = [
        (1, 1, "51", "comment", "too early", T(2024, 1, 1, 9)),
        (2, 1, "61", "comment", "hello", T(2024, 1, 1, 10)),
        (2, 1, "61", "comment", "hello", T(2024, 1, 1, 10)),
        (3, 1, "51", "note", "internal", T(2024, 1, 1, 10, 1)),
        (4, 1, "52", "comment", None, T(2024, 1, 1, 10, 2)),
        (5, 1, "52", "comment", "reply", T(2024, 1, 1, 10, 2, 30)),
        (6, 2, "61", "comment", "nobody answers", T(2024, 1, 2)),
        (7, 3, "51", "comment", "no customer", T(2024, 1, 2)),
        (8, 3, None, "comment", "no author", T(2024, 1, 2)),
        (9, 4, "61", "comment", "unknown ticket", T(2024, 1, 2)),
    ]
    return spark.createDataFrame(made, TICKET_MESSAGES)


def test_first_response_skips_notes_and_empty_replies(spark):
    known = spark.createDataFrame([(1, None), (2, None), (3, None)], TICKETS)
    assert rows(tickets.ticket_first_response_minutes(messages(spark), known)) == [
        (1, T(2024, 1, 1, 10), T(2024, 1, 1, 10, 2, 30), 2.5), (2, T(2024, 1, 2), None, None)
    ]


def test_participants_and_copies_count_a_message_once(spark):
    assert rows(tickets.ticket_participants(messages(spark))) == [
        (1, ["51", "52", "61"], 3, 5), (2, ["61"], 1, 1), (3, ["51"], 1, 2), (4, ["61"], 1, 1)
    ]
    assert rows(tickets.redelivered_messages(messages(spark))) == [(2, 1, T(2024, 1, 1, 10), 2)]


def test_task_credits_from_tasks_reviews_and_awaiting_logs(spark):
    day = T(2024, 1, 5, 23, 59)
    tasks = spark.createDataFrame(
        [(1, "task_1", "RESOLVED", 7, day), (2, "task_2", "OPEN", 7, day), (3, "uar", "RESOLVED", 7, day), (4, "task_1", "REJECTED", 7, None)],
        SUPPORT_TASKS,
    )
    team = spark.createDataFrame([(7, "ann@corp.test")], GUSERS)
    log = [
        (1, "ann@desk.test", "note", "Awaiting docs"),  # already credited for the task
        (1, "bob@desk.test", "note", "still AWAITING"),
        (2, "system", "note", "awaiting"),
        (2, "ann@corp.test", "note", "awaiting"),
        (3, "bob@corp.test", "assign", "BO-Compliance team"),
        (3, "bob@corp.test", "assign", "elsewhere"),
        (3, "bob@corp.test", "resolve", None),
        (3, "bob@corp.test", "resolve", None),
        (9, "bob@corp.test", "note", "awaiting"),  # unknown task
    ]
    logs = spark.createDataFrame([(i, who, day, action, info) for i, who, action, info in log], TASK_LOGS)
    d = date(2024, 1, 5)
    assert rows(support.task_credits(tasks, logs, team).select("login", "date_", "task_id", "type", "productivity")) == sorted(
        [("ann", d, 1, "task_1", 1), ("ann", None, 4, "task_1", 1), ("bob", d, 1, "task_1", 1), ("ann", d, 2, "task_2", 1), *[("bob", d, 3, "uar", 1)] * 3],
        key=repr,
    )


def test_roster_conflicts_compare_cleaned_codes(spark):
    d = date(2024, 1, 5)
    shifts = [(d, "A@x.test", " d1"), (d, "a@x.test", "D1 "), (d, "b@x.test", "D1"), (d, "B@x.test", None), (d, "c@x.test", "N"), (d, "c@x.test", "D1"), (d, "c@x.test", "n")]
    assert rows(support.roster_conflicts(spark.createDataFrame(shifts, AGENT_SHIFTS))) == [
        ("b@x.test", d, ["D1"], True, 2), ("c@x.test", d, ["D1", "N"], False, 3)
    ]
