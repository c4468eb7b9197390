"""Hand-computed cases of the reports, on small inputs built here.

The inputs include NULLs, repeats, ties and edge times on purpose.  Names,
emails and message texts are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tallyframe.plans import commerce, experiments, support, tickets
from tallyframe.sources.schemas import (
    AGENT_SHIFTS,
    AGENTS,
    CALENDAR_EVENTS,
    FLAG_EVENTS,
    PRINT_ITEMS,
    PRINT_ORDERS,
    TICKET_MESSAGES,
    TICKETS,
    ADMINS,
    USER_PERMISSIONS_GRANTED,
)

T = datetime


def _orders(spark, rows):
    return spark.createDataFrame(rows, PRINT_ORDERS)


def _order(oid, merchant, cost, when, channel=1, fulfilled=None, carrier=None):
    return (oid, merchant, None if cost is None else Decimal(cost), when, fulfilled, T(2022, 1, 1), channel, carrier)


def test_monthly_sales_skips_empty_months(spark):
    df = _orders(spark, [_order(1, 7, "10.10", T(2024, 1, 3)), _order(2, 7, "20.25", T(2024, 1, 9)),
                         _order(3, 7, "5.00", T(2024, 3, 1))])
    out = sorted(tuple(r) for r in commerce.monthly_sales(df).collect())
    assert out == [(date(2024, 1, 1), Decimal("30.35"), 2, 1), (date(2024, 3, 1), Decimal("5.00"), 1, 1)]


def test_merchant_sales_counts_order_cost_once_per_item_row(spark):
    orders = [_order(i, 1, "10.00", T(2024, 1, 1)) for i in range(6)] + [_order(10 + i, 2, "1.00", T(2024, 1, 1)) for i in range(5)]
    items = [(i, 3, 1, False) for i in range(6) for _ in range(2)] + [(10 + i, 3, 1, None) for i in range(5)]
    out = commerce.merchant_sales(_orders(spark, orders), spark.createDataFrame(items, PRINT_ITEMS)).collect()
    assert [tuple(r) for r in out] == [(1, Decimal("120.00"), 12, 6)]


def test_order_merchant_context_ranks_the_previous_month(spark):
    rows = []
    oid = 0
    for merchant, n in (("A", 3), ("B", 3), ("C", 1)):
        for _ in range(n):
            oid += 1
            rows.append(_order(oid, ord(merchant), "1.00", T(2024, 1, 10)))
    rows.append(_order(100, ord("C"), "1.00", T(2024, 2, 5)))
    rows.append(_order(101, ord("A"), "1.00", T(2024, 3, 5)))
    out = {r.order_id: r for r in commerce.order_merchant_context(_orders(spark, rows)).collect()}
    assert out[100].prev_month_merchant_rank == 3 and out[100].prev_month_primary_channel == 1
    assert out[101].prev_month_merchant_rank is None
    assert tuple(out[100].merchant_active_for) == (2, 1, 4)


def test_provider_scorecard_hours_rate_and_carrier(spark):
    orders = _orders(spark, [
        _order(1, 1, "1.00", T(2024, 1, 1, 10), fulfilled=T(2024, 1, 1, 11, 30, 59), carrier="X"),
        _order(2, 1, "1.00", T(2024, 1, 1, 10), fulfilled=T(2024, 1, 1, 10, 30)),
    ])
    items = spark.createDataFrame([(1, 9, 1, True), (1, 9, 2, False), (2, 9, 5, None), (2, 0, 5, True)], PRINT_ITEMS)
    out = [tuple(r) for r in commerce.provider_scorecard(orders, items).collect()]
    assert out == [(9, Decimal("1.00"), Decimal("12.50"), "X")]


def test_provider_scorecard_table_must_be_new(spark, sf_dir, scratch):
    target = f"{scratch}/scorecard-once"
    first = commerce.provider_scorecard_job(spark, sf_dir, target)
    assert first.count() > 0
    try:
        commerce.provider_scorecard_job(spark, sf_dir, target)
    except Exception as err:
        assert "exists" in str(err)
    else:
        raise AssertionError("a second save must fail")


def test_stock_tickers_have_no_word_boundary(spark):
    # A made-up message body.
    body = "buy $AAPL and $MANU, sell $U or $IBM; $QRTZX and $100 too, $ alone"
    df = spark.createDataFrame([(1, 1, None, "comment", body, T(2024, 1, 1)), (2, 1, None, "comment", None, T(2024, 1, 1))],
                               TICKET_MESSAGES)
    out = [r.stock_ticker for r in tickets.stock_tickers(df).collect()]
    assert out == ["AAPL", "MANU", "U", "IBM", "QRTZ", "100"]


def test_description_ids_keep_text_up_to_the_next_marker(spark):
    rows = [(1, 1, None, "c", "x ID 42 ID 7", T(2024, 1, 1)), (2, 1, None, "c", "no marker", T(2024, 1, 1)),
            (3, 1, None, "c", None, T(2024, 1, 1))]
    out = {r.message_id: r.extracted_id for r in tickets.description_ids(spark.createDataFrame(rows, TICKET_MESSAGES)).collect()}
    assert out == {1: "42 ", 2: "", 3: None}


def test_numeric_flag_values_filters_and_extracts(spark):
    values = ["V2", "1.5", " 1", "v2", "on", None, "-", "12a"]
    rows = [(1, T(2024, 1, 1), "AB_PROMPT", v) for v in values] + [(1, T(2024, 1, 1), "ab_prompt", "1"), (1, T(2024, 1, 1), "ABXPAY", "3")]
    out = experiments.numeric_flag_values(spark.createDataFrame(rows, FLAG_EVENTS)).collect()
    assert sorted((r.feature_flag_value, r.digits[0]) for r in out) == [(" 1", "1"), ("1.5", "1"), ("3", "3"), ("V2", "2")]
    assert all(r.strings is None for r in out)


def test_meeting_codes_follow_rule_order_and_ignore_case(spark):
    titles = ["PR-x", "pr -x", "Poc - y", "121—z", "MT- all hands", "o-f", "All Hands", " PR-x", "lunch", None]
    rows = [("a@x.test", t, T(2024, 1, 1, 10), T(2024, 1, 1, 11), "accepted", "confirmed") for t in titles]
    out = [(r.summary, r.meeting_code) for r in support.meeting_code_classification(spark.createDataFrame(rows, CALENDAR_EVENTS)).collect()]
    assert out == [("PR-x", "PR"), ("pr -x", "PR"), ("Poc - y", "POC"), ("MT- all hands", "MT"), ("o-f", "O"), ("All Hands", "AH")]


def test_agent_shift_hours_carry_from_night_shift(spark):
    agents = spark.createDataFrame([("ann", "ann@corp.test", date(2024, 12, 31)), ("ann", "ann@corp.test", date(2024, 12, 31)),
                                    ("bob", "bob@corp.test", None)], AGENTS)
    shifts = spark.createDataFrame([
        (date(2024, 1, 1), "ann@corp.test", "n"), (date(2024, 1, 2), "ann@corp.test", "M"),
        (date(2024, 1, 3), "ann@corp.test", " N"), (date(2024, 1, 1), "bob@corp.test", "M"),
    ], AGENT_SHIFTS)
    out = sorted((r.date, r.shift_type, r.shift_hours) for r in support.agent_shift_hours(shifts, agents).collect())
    assert out == [(date(2024, 1, 1), "n", Decimal("3.5")), (date(2024, 1, 2), "M", Decimal("11.5")),
                   (date(2024, 1, 3), " N", Decimal("0.0"))]
    days = support.shift_hours_with_carry_days(shifts, agents).collect()
    assert {(r.login, r.date): r.shift_hours for r in days}[("ann", date(2024, 1, 4))] == Decimal("4.0")


def test_ticket_credit_shares_sum_to_the_ticket_weight(spark, sf_dir):
    from tallyframe.sources.tables import read_table

    msgs = read_table(spark, sf_dir, "ticket_messages")
    credits = support.ticket_credits(read_table(spark, sf_dir, "tickets"), msgs, read_table(spark, sf_dir, "admins"))
    weights = support.ticket_weights(read_table(spark, sf_dir, "tickets"), msgs)
    admins = read_table(spark, sf_dir, "admins").select(F.col("admin_id").cast("string").alias("author_id"))
    unknown_author = (
        msgs.filter(F.col("author_id").startswith("5")).join(admins, "author_id", "left_anti").select("ticket_id").distinct()
    )
    sums = credits.groupBy("ticket_id").agg(F.sum("productivity").alias("s")).join(weights, "ticket_id")
    bad = sums.join(unknown_author, "ticket_id", "left_anti").filter(F.abs(F.col("s") - F.col("weight")) > 1e-9)
    assert sums.count() > 0 and bad.count() == 0


def test_experiment_permissions_ignore_events_before_enrolment(spark):
    flags = spark.createDataFrame([(1, T(2024, 1, 2, 9), "AB_PROMPT", "2")], FLAG_EVENTS)
    perms = spark.createDataFrame([
        (1, T(2024, 1, 1, 8), "authorized", "granted", "granted"),
        (1, T(2024, 1, 4, 9), "authorized", None, "denied"),
        (1, T(2024, 1, 4, 17), "authorized", "granted", "denied"),
    ], USER_PERMISSIONS_GRANTED)
    out = experiments.experiment_permissions_daily(flags, perms, "AB_PROMPT", date(2024, 1, 5)).orderBy("date_").collect()
    assert [(r.date_.day, r.experiment_group, r.ad_tracking, r.contacts_permission) for r in out] == [
        (2, "Test", 0, 0), (3, "Test", 0, 0), (4, "Test", 1, 1), (5, "Test", 1, 1)]


def _brute_permissions(flags: list, perms: list, as_of: date, seed: bool) -> set:
    def arm(value):
        try:
            return Decimal(value.strip())
        except Exception:
            return None

    starts = {}
    for user, at, flag, value in flags:
        a = arm(value) if flag == "AB_PROMPT" and user is not None and value is not None else None
        if a is None or a == 0:
            continue
        key = (user, "Control" if a == 1 else "Test")
        starts[key] = min(starts.get(key, at.date()), at.date())
    latest = {}
    for user, at, ads, contacts, notes in perms:
        if user is None:
            continue
        state = (at, int(ads == "authorized"), int(contacts == "granted"), int(notes == "granted"))
        latest[(user, at.date())] = max(latest.get((user, at.date()), state), state)
    out = set()
    for (user, group), start in starts.items():
        day, state = start, (0, 0, 0)
        while day <= as_of:
            if day == start:
                if seed:
                    days = [d for (u, d) in latest if u == user and d <= start]
                    state = latest[(user, max(days))][1:] if days else (0, 0, 0)
                else:
                    state = latest[(user, day)][1:] if (user, day) in latest else (0, 0, 0)
            elif (user, day) in latest:
                state = latest[(user, day)][1:]
            out.add((day, user, group, *state))
            day += pd.Timedelta(days=1).to_pytimedelta()
    return out


def test_experiment_permissions_match_brute_force(spark):
    # Made-up users: one in both arms, one enrolled after the end date, one without permission events.
    flags = [
        (1, T(2024, 1, 2, 9), "AB_PROMPT", " 2 "), (1, T(2024, 1, 3, 9), "AB_PROMPT", "1"),
        (1, T(2024, 1, 1, 9), "AB_PROMPT", "0"), (2, T(2024, 1, 4, 23, 59), "AB_PROMPT", "3"),
        (3, T(2024, 1, 1, 0), "AB_PROMPT", "x"), (4, T(2024, 1, 9), "AB_PROMPT", "2"),
        (5, T(2024, 1, 6, 12), "AB_PROMPT", "2"), (None, T(2024, 1, 2), "AB_PROMPT", "2"),
        (2, T(2024, 1, 1), "OTHER", "1"), (6, T(2024, 1, 5), "AB_PROMPT", None),
    ]
    perms = [
        (1, T(2023, 12, 30, 8), "authorized", "granted", "granted"),
        (1, T(2024, 1, 3, 9), "authorized", None, "denied"),
        (1, T(2024, 1, 3, 9), "denied", "granted", "denied"),
        (1, T(2024, 1, 5, 17), "denied", "denied", "granted"),
        (1, T(2024, 1, 9, 1), "authorized", "granted", "granted"),
        (2, T(2024, 1, 4, 23, 59, 59), "authorized", "granted", None),
        (2, T(2024, 1, 2), None, "granted", "granted"),
        (None, T(2024, 1, 3), "authorized", "granted", "granted"),
        (4, T(2024, 1, 8), "authorized", "granted", "granted"),
    ]
    flags_df = spark.createDataFrame(flags, FLAG_EVENTS)
    perms_df = spark.createDataFrame(perms, USER_PERMISSIONS_GRANTED)
    as_of = date(2024, 1, 8)
    for seed in (False, True):
        out = experiments.experiment_permissions_daily(flags_df, perms_df, "AB_PROMPT", as_of, seed_from_history=seed)
        got = [tuple(r) for r in out.collect()]
        assert len(got) == len(set(got))
        assert set(got) == _brute_permissions(flags, perms, as_of, seed)


def _brute_filled(events: pd.DataFrame, as_of: date) -> set:
    out = set()
    events = events[events.user_id.notna()]
    for (user, flag), g in events.groupby(["user_id", "feature_flag_type"]):
        day = g.event_at.min().date()
        prev = None
        first = True
        while day <= as_of:
            upto = g[(g.event_at < pd.Timestamp(day) + pd.Timedelta(days=1)) & g.feature_flag_value.notna()]
            value = None
            if len(upto):
                last = upto[upto.event_at == upto.event_at.max()]
                value = max(last.feature_flag_value)
            out.add((int(user), flag, day, value, first or value != prev))
            prev, first = value, False
            day += pd.Timedelta(days=1).to_pytimedelta()
    return out


def test_flag_value_daily_filled_matches_brute_force(spark):
    rows = [
        (1, T(2024, 1, 1, 9), "F", None), (1, T(2024, 1, 3, 9), "F", "a"), (1, T(2024, 1, 3, 9), "F", "b"),
        (1, T(2024, 1, 5, 1), "F", "b"), (1, T(2024, 1, 6, 1), "F", None), (1, T(2024, 1, 7, 1), "F", "a"),
        (2, T(2024, 1, 4, 9), "G", "x"), (2, T(2024, 1, 4, 9), "G", "x"), (None, T(2024, 1, 1), "F", "z"),
        (3, T(2024, 1, 9, 9), "F", "late"),
    ]
    df = spark.createDataFrame(rows, FLAG_EVENTS)
    as_of = date(2024, 1, 8)
    got = {(r.user_id, r.feature_flag_type, r.date_, r.value, r.changed)
           for r in experiments.flag_value_daily_filled(df, as_of).collect()}
    want = _brute_filled(pd.DataFrame(rows, columns=[f.name for f in FLAG_EVENTS.fields]), as_of)
    assert got == want


def test_ticket_status_and_reply_checks(spark):
    tickets_df = spark.createDataFrame([(1, "automated"), (2, None), (3, "Automated")], TICKETS)
    msgs = spark.createDataFrame([
        (10, 1, "6001", "comment", "hi", T(2024, 1, 1, 9)),
        (11, 1, "5001", "close", "done", T(2024, 1, 1, 10)),
        (11, 1, "5001", "close", "done", T(2024, 1, 1, 10)),
        (12, 2, "5001", "note", "internal", T(2024, 1, 1, 9)),
        (13, 2, "5001", "open", None, T(2024, 1, 2, 9)),
    ], TICKET_MESSAGES)
    status = {r.ticket_id: (r.status, r.messages_count) for r in tickets.ticket_status(tickets_df, msgs).collect()}
    assert status == {1: ("closed", 2), 2: ("open", 2), 3: ("open", 0)}
    silent = {r.ticket_id: (r.messages_count, r.customer_messages) for r in tickets.tickets_without_agent_reply(tickets_df, msgs).collect()}
    assert silent == {2: (2, 0), 3: (0, 0)}
    admins = spark.createDataFrame([(5001, "agent.one@corp.test")], ADMINS)
    credit = support.ticket_credits(tickets_df, msgs, admins).collect()
    assert [(r.ticket_id, r.login, r.productivity) for r in credit] == [(1, "agent.one", 1.0)]


def test_corrected_variants(spark):
    orders = [_order(i, 1, "10.00", T(2024, 1, 1)) for i in range(6)]
    items = [(i, 3, 1, False) for i in range(6) for _ in range(2)]
    fixed = commerce.merchant_sales(_orders(spark, orders), spark.createDataFrame(items, PRINT_ITEMS), corrected=True)
    assert [tuple(r) for r in fixed.collect()] == [(1, Decimal("60.00"), 12, 6)]
    flags = spark.createDataFrame([(1, T(2024, 1, 2, 9), "AB_PROMPT", "2")], FLAG_EVENTS)
    perms = spark.createDataFrame([(1, T(2024, 1, 1, 8), "authorized", "granted", "granted"),
                                   (1, T(2024, 1, 4, 9), "authorized", None, "denied")], USER_PERMISSIONS_GRANTED)
    out = experiments.experiment_permissions_daily(flags, perms, "AB_PROMPT", date(2024, 1, 5), seed_from_history=True)
    assert [r.ad_tracking for r in out.orderBy("date_").collect()] == [1, 1, 1, 1]


def test_named_scorecard_table_must_be_new(spark, sf_dir, scratch):
    name = "provider_scorecard_once"
    first = commerce.provider_scorecard_job(spark, sf_dir, f"{scratch}/named-scorecard", table_name=name)
    assert first.count() == spark.table(name).count() > 0
    try:
        commerce.provider_scorecard_job(spark, sf_dir, table_name=name)
    except Exception as err:
        assert "exists" in str(err)
    else:
        raise AssertionError("a second save under the same name must fail")


def test_daily_scores_rerun_for_a_range_replaces_only_those_dates(spark, scratch):
    import tempfile

    target = f"{tempfile.mkdtemp(dir=scratch)}/scores"
    rows = [("ann", date(2024, 1, d), float(d)) for d in (1, 2, 3)]
    first = spark.createDataFrame(rows, "login string, date_ date, prod_score_day double")
    support.save_daily_productivity(first, target)
    changed = spark.createDataFrame([("ann", date(2024, 1, d), 100.0 + d) for d in (1, 2, 3)],
                                    "login string, date_ date, prod_score_day double")
    support.save_daily_productivity(changed, target, "2024-01-02", "2024-01-02")
    out = {r.date_: r.prod_score_day for r in spark.read.parquet(target).collect()}
    assert out == {date(2024, 1, 1): 1.0, date(2024, 1, 2): 102.0, date(2024, 1, 3): 3.0}


def test_a_date_that_loses_its_scores_is_replaced_too(spark, scratch):
    import tempfile

    target = f"{tempfile.mkdtemp(dir=scratch)}/scores"
    scores = spark.createDataFrame([("ann", date(2024, 1, d), float(d)) for d in (1, 2, 3, 4)], "login string, date_ date, prod_score_day double")
    support.save_daily_productivity(scores, target)
    support.save_daily_productivity(scores.where("prod_score_day IN (1, 3)"), target, "2024-01-01", "2024-01-03")
    assert sorted(r.date_.day for r in support.read_daily_scores(spark, target).collect()) == [1, 3, 4]


def test_meeting_hours_cut_at_midnight_and_ignore_reversed_entries(spark):
    agents = spark.createDataFrame([("ann", "ann@corp.test", date(2024, 12, 31))], AGENTS)
    rows = [
        ("ann@corp.test", "MT-offsite", T(2024, 1, 1, 22), T(2024, 1, 3, 1), "accepted", "confirmed"),
        ("ann@corp.test", "PR-review", T(2024, 1, 2, 10), T(2024, 1, 2, 11), "accepted", "confirmed"),
        ("ann@corp.test", "TR-reversed", T(2024, 1, 5, 9), T(2024, 1, 4, 9), "accepted", "confirmed"),
        ("ann@corp.test", "TR-reversed", T(2024, 1, 3, 9), T(2024, 1, 3, 8), "accepted", "confirmed"),
    ]
    out = support.agent_meeting_hours_by_day(spark.createDataFrame(rows, CALENDAR_EVENTS), agents).collect()
    got = sorted((r.date_, r.meeting_code, r.meetings_hours) for r in out)
    assert got == [(date(2024, 1, 1), "MT", 2.0), (date(2024, 1, 2), "MT", 24.0), (date(2024, 1, 3), "MT", 1.0)]


def test_productivity_report_counts_each_day_once(spark):
    agents = spark.createDataFrame([("ann", "ann@corp.test", None), ("bob", "bob@corp.test", None), ("cat", "cat@corp.test", None)], AGENTS)
    day = [date(2024, 1, d) for d in range(1, 18)]
    shifts = spark.createDataFrame(
        [(day[0], "ann", 7.5), (day[0], "ann", 7.5), (day[1], "ann", 3.5), (day[8], "bob", 7.5)], "date date, login string, shift_hours double"
    )
    meetings = spark.createDataFrame([(day[0], "ann", "PR", 1.0), (day[0], "ann", "MT", 0.5), (day[1], "ann", "MT", 5.0)],
                                     "date_ date, login string, meeting_code string, meetings_hours double")
    scores = spark.createDataFrame([("ann", day[0], 12.0), ("ann", day[2], 6.0), ("zoe", day[0], 9.0)], "login string, date_ date, prod_score_day double")
    out = support.productivity_report(shifts, meetings, scores, agents, "week", day[0], day[13]).collect()
    # The edited day counts once, the unrostered score counts, and long meetings leave no negative hours.
    assert [tuple(r)[:2] + tuple(r)[3:] for r in out] == [
        (day[0], "ann", 18.0, 6.0, 3.0), (day[7], "ann", None, None, None), (day[0], "bob", None, None, None), (day[7], "bob", 0.0, 7.5, 0.0)
    ]


def _brute_double_bookings(rows: list) -> set:
    entries = sorted({(e, m, s, t) for e, m, s, t, ok, st in rows if ok == "accepted" and st == "confirmed" and t > s},
                     key=lambda r: (r[0], r[2], r[3], r[1] is not None, r[1] or ""))
    out = set()
    for i, a in enumerate(entries):
        for b in entries[i + 1:]:
            if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]:
                start, end = max(a[2], b[2]), min(a[3], b[3])
                out.add((a[0], a[1], a[2], b[1], b[2], round((end - start).total_seconds() / 60, 6)))
    return out


def test_double_bookings_match_brute_force(spark):
    # Made-up calendars: hour and midnight edges, multi-day entries, equal starts, touching entries,
    # NULL titles, repeated rows and rows that are not accepted or confirmed.
    ok = ("accepted", "confirmed")
    rows = [
        ("a@x.test", "one", T(2024, 1, 1, 9), T(2024, 1, 1, 10), *ok),
        ("a@x.test", "two", T(2024, 1, 1, 10), T(2024, 1, 1, 11), *ok),
        ("a@x.test", "long", T(2024, 1, 1, 8, 30), T(2024, 1, 3, 0, 0), *ok),
        ("a@x.test", "long", T(2024, 1, 1, 8, 30), T(2024, 1, 3, 0, 0), *ok),
        ("a@x.test", None, T(2024, 1, 1, 9), T(2024, 1, 1, 10), *ok),
        ("a@x.test", "same", T(2024, 1, 1, 9), T(2024, 1, 1, 9, 30), *ok),
        ("a@x.test", "late", T(2024, 1, 2, 23, 59, 59, 999999), T(2024, 1, 3, 0, 30), *ok),
        ("a@x.test", "next", T(2024, 1, 3, 0, 0), T(2024, 1, 3, 1), *ok),
        ("a@x.test", "empty", T(2024, 1, 1, 9, 15), T(2024, 1, 1, 9, 15), *ok),
        ("a@x.test", "declined", T(2024, 1, 1, 9), T(2024, 1, 1, 12), "declined", "confirmed"),
        ("a@x.test", "tentative", T(2024, 1, 1, 9), T(2024, 1, 1, 12), "accepted", "tentative"),
        ("b@x.test", "other person", T(2024, 1, 1, 9), T(2024, 1, 1, 10), *ok),
        ("b@x.test", "overnight", T(2024, 1, 1, 22), T(2024, 1, 2, 2), *ok),
        ("b@x.test", "early", T(2024, 1, 2, 1, 59), T(2024, 1, 2, 3), *ok),
    ]
    df = spark.createDataFrame(rows, CALENDAR_EVENTS)
    got = [(r.email, r.first_summary, r.first_start, r.second_summary, r.second_start, round(r.overlap_minutes, 6))
           for r in support.calendar_double_bookings(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute_double_bookings(rows)


def test_double_bookings_match_brute_force_on_random_calendars(spark):
    import random
    from datetime import timedelta

    # Made-up calendars: three people, minute-aligned starts over four days, lengths from zero
    # to thirty hours, some repeated rows and some entries that are not accepted.
    for seed in (3, 11):
        rnd = random.Random(seed)
        rows = []
        for _ in range(300):
            start = T(2024, 3, 1) + timedelta(minutes=rnd.randrange(4 * 24 * 60))
            length = rnd.choice([0, 15, 30, 45, 60, 90, 120, 600, 1800, rnd.randrange(1, 1800)])
            row = (rnd.choice(["p@x.test", "q@x.test", "r@x.test"]), rnd.choice(["a", "b", None]),
                   start, start + timedelta(minutes=length), rnd.choice(["accepted"] * 4 + ["declined"]), "confirmed")
            rows.append(row)
            if rnd.random() < 0.05:
                rows.append(row)
        df = spark.createDataFrame(rows, CALENDAR_EVENTS)
        got = [(r.email, r.first_summary, r.first_start, r.second_summary, r.second_start, round(r.overlap_minutes, 6))
               for r in support.calendar_double_bookings(df).collect()]
        assert len(got) == len(set(got)) > 500
        assert set(got) == _brute_double_bookings(rows)
