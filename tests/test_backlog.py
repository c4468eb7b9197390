"""Ticket backlog, distinctive terms, unanswered messages and the effect of an experiment, on made-up rows."""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tallyframe.plans.experiments import experiment_permission_effect
from tallyframe.plans.tickets import distinctive_ticket_terms, ticket_backlog_daily
from tallyframe.sources.schemas import FLAG_EVENTS, TICKET_MESSAGES, TICKETS, USER_PERMISSIONS_GRANTED
from tallyframe.streaming.unanswered import stream_unanswered_messages

START = datetime(2024, 2, 27, 12)


def test_backlog_balances_and_equals_a_plain_count(spark):
    draw = random.Random(3)
    kinds = ["comment", "close", "open", "note_and_reopen", "Close", "assignment"]
    rows = [(i, draw.randint(1, 40), "51", draw.choice(kinds), None, START + timedelta(hours=draw.randint(0, 24 * 12))) for i in range(300)]
    rows += [(900, 1, "51", "open", None, START + timedelta(days=30)), (901, 1, "51", "close", None, START + timedelta(days=30))]
    rows += [(902, 99, "51", "open", None, START + timedelta(days=60))]  # of no known ticket
    tickets = [(i, None) for i in range(1, 45)]
    out = sorted(tuple(r) for r in ticket_backlog_daily(spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(rows + rows[:40], TICKET_MESSAGES)).collect())
    known = [r for r in rows if r[1] != 99]
    days = [min(r[5] for r in known).date() + timedelta(days=i) for i in range((max(r[5] for r in known).date() - min(r[5] for r in known).date()).days + 1)]
    before, wanted = {}, []
    for day in days:
        state = {}
        for t in {r[1] for r in known if r[5].date() <= day}:
            changes = [(r[5], r[0], r[3]) for r in known if r[1] == t and r[5].date() <= day and r[3] in kinds[1:4]]
            state[t] = bool(changes) and max(changes)[2] == "close"
        started = len(state) - len(before)
        closed = sum(c and not before.get(t, False) for t, c in state.items())
        reopened = sum(not c and before.get(t, False) for t, c in state.items())
        wanted.append((day, started, closed, reopened, sum(not c for c in state.values())))
        before = state
    assert out == wanted
    for a, b in zip(out, out[1:]):
        assert b[4] == a[4] + b[1] + b[3] - b[2]


def test_terms_are_scored_as_by_a_plain_count(spark):
    tickets = [(1, "Automated"), (2, "automated"), (3, "admin"), (4, None)]
    bodies = {1: "Hello hello refund2refund Éa", 2: "refund now", 3: "hello bye bye", 4: "bye ñandú hello", 9: "refund", 5: None}
    messages = [(i, i, "61", "comment", b, START) for i, b in bodies.items()] * 2
    words = {"automated": "hello hello refund refund éa refund now".split(), "admin": "hello bye bye".split(), None: "bye ñandú hello".split()}
    total, everything = Counter(w for own in words.values() for w in own), sum(map(len, words.values()))
    wanted = {}
    for source, own in words.items():
        for w, a in Counter(own).items():
            b, c = total[w] - a, len(own)
            d = everything - c
            if a * d > b * c:
                e, f = c * (a + b) / (c + d), d * (a + b) / (c + d)
                wanted[source, w] = (a, b, round(2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)), 2))
    out = distinctive_ticket_terms(spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(messages, TICKET_MESSAGES)).collect()
    assert {(r.source, r.term): (r.term_count, r.other_count, pytest.approx(r.score, abs=0.011)) for r in out} == wanted


def test_late_replies_take_back_what_they_answer(spark, scratch):
    folder, target = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    hour = timedelta(hours=1)

    def deliver(*rows):
        rows = [(i, ticket, author, kind, body, START + h * hour) for i, ticket, author, kind, body, h in rows]
        spark.createDataFrame(rows, TICKET_MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/ticket_messages.parquet")
        return sorted(r.message_id for r in stream_unanswered_messages(spark, folder, target).collect())

    asked = [(1, 1, "61", "comment", "a", 0), (2, 1, "61", "comment", "b", 1), (3, 2, "62", "comment", "c", 0), (4, 3, "63", "note", None, 2), (5, 4, "64", "comment", "d", 80)]
    assert deliver(*asked, (10, 2, "51", "note", "not a reply", 1), (11, 9, "51", "comment", "x", 90)) == [1, 2, 3, 4]
    assert deliver((1, 1, "61", "comment", "a", 0), (12, 1, "51", "comment", "exactly a day later", 24)) == [3, 4]
    assert deliver((13, 2, "51", "comment", "a day and an hour later", 25), (14, 3, "52", "comment", "at the same time", 2)) == [3]
    assert deliver((15, 2, "51", "comment", "late, and the only open one of its day", 0), (16, 9, "51", "comment", "x", 104)) == [5]
    assert [r.deadline_at for r in stream_unanswered_messages(spark, folder, target).collect()] == [START + 104 * hour]


def test_effect_has_three_rows_whatever_the_groups(spark):
    def effect(flags, reports):
        flags = spark.createDataFrame([(u, START + timedelta(days=d), "AB_PROMPT", v) for u, d, v in flags], FLAG_EVENTS)
        reports = spark.createDataFrame([(u, START + timedelta(days=d), a, c, n) for u, d, a, c, n in reports], USER_PERMISSIONS_GRANTED)
        return {r.permission: tuple(r)[1:] for r in experiment_permission_effect(flags, reports, "AB_PROMPT").collect()}

    nothing = (0, 0, None, None, None, None)
    assert effect([], []) == dict.fromkeys(("ad_tracking", "contacts_permission", "notifications_permission"), nothing)
    yes, no = ("authorized", "granted", "granted"), (None, "denied", None)
    out = effect(
        [(1, 0, "1"), (2, 0, "1"), (3, 0, "2"), (4, 0, "3"), (4, 5, "2"), (5, 0, "1"), (5, 1, "2"), (6, 300, "1")],
        [(1, -1, *yes), (2, 30, *yes), (2, 31, *no), (3, 2, *yes), (3, 3, "authorized", None, "granted"), (4, 30, *yes), (5, 2, *yes)],
    )
    assert out["ad_tracking"] == (2, 2, 0.5, 1.0, 0.5, pytest.approx(0.5 / math.sqrt(0.75 * 0.25)))
    assert out["contacts_permission"] == (2, 2, 0.5, 0.5, 0.0, 0.0)
    assert [r[:2] for r in effect([(1, 0, "1")], []).values()] == [(1, 0)] * 3 and effect([(1, 0, "1")], [])["ad_tracking"][2:] == (0.0, None, None, None)
