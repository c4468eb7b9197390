"""Work sessions, handovers and accounts of agents, against plain loops and a matrix calculation.

Logins, messages and logs are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallyframe.plans.teamwork import agent_work_sessions, staff_accounts, task_handover_rank
from tallyframe.sources.schemas import ADMINS, AGENT_SHIFTS, AGENTS, GUSERS, TASK_LOGS, TICKET_MESSAGES

START = datetime(2024, 3, 1, 22)


def plain_sessions(times, gap):
    out = []
    for t, message in sorted(times):
        if out and t - out[-1][1] <= gap:
            out[-1][1] = t
        else:
            out.append([t, t, 0, 0])
        out[-1][2 if message else 3] += 1
    return sorted(tuple(x) for x in out)


@pytest.mark.parametrize("minutes", [30, 1, 0])
def test_sessions_equal_a_plain_loop(spark, minutes):
    draw = random.Random(minutes)
    agents = [("ann", "Ann@corp.test", None), ("ann", "Ann@corp.test", None), ("bo", "bo@corp.test", None)]
    admins = [(51, "ann@CORP.test"), (52, "bo@corp.test"), (53, "other@corp.test")]
    # Pauses of exactly the gap, a microsecond more, and none at all.
    pauses = [timedelta(minutes=minutes), timedelta(minutes=minutes, microseconds=1), timedelta(0), timedelta(seconds=20), timedelta(hours=5)]
    messages, logs, wanted = [], [], {"ann": [], "bo": []}
    for who, admin in (("ann", "51"), ("bo", "52")):
        t = START
        for i in range(300):
            t += draw.choice(pauses)
            if i % 3:
                messages += [(int(admin) * 1000 + i, i, admin, "note", None, t)] * draw.choice([1, 2])
            else:
                logs.append((i, f"{who.upper()}@corp.test", t, "create", None))
            wanted[who].append((t, i % 3))
    messages += [(1, 1, x, "note", None, START) for x in ("5-legacy-1", None, "53", "6")]
    draw.shuffle(messages)
    out = agent_work_sessions(*(spark.createDataFrame(r, s) for r, s in ((agents, AGENTS), (admins, ADMINS), (messages, TICKET_MESSAGES), (logs, TASK_LOGS))), minutes)
    rows = out.collect()
    for who, times in wanted.items():
        assert sorted((r.session_start, r.session_end, r.messages, r.task_logs) for r in rows if r.login == who) == plain_sessions(times, timedelta(minutes=minutes))
    assert all(r.minutes == (r.session_end - r.session_start).total_seconds() / 60 for r in rows) and {r.login for r in rows} == {"ann", "bo"}


def test_handover_scores_equal_a_matrix_calculation(spark):
    draw = random.Random(9)
    names = [f"p{i}" for i in range(12)]
    logs = []
    for task in range(150):
        for i in range(draw.randint(1, 5)):
            login = draw.choice(names[: 4 + task % 6])
            logs.append((task, f"{login.upper()}@{draw.choice(['corp', 'desk'])}.test", START + timedelta(hours=draw.randint(0, 3)), "assign", None))
        logs.append((task, "system", START + timedelta(hours=1), "assign", None))
    logs += [(900, "p0@corp.test", START, "a", None), (900, "last@corp.test", START + timedelta(days=9), "a", None)]  # takes and never gives
    moves = Counter()
    clean = sorted({(t, c, e.lower().split("@")[0]) for t, e, c, _, _ in logs if e != "system"})
    for (t, _, a), (u, _, b) in zip(clean, clean[1:]):
        moves[a, b] += t == u and a != b
    moves = +moves
    people = sorted({x for pair in moves for x in pair})
    table = np.array([[moves[a, b] for b in people] for a in people], float)
    given, n = table.sum(axis=1), len(people)
    step = np.where(given[:, None] > 0, table / np.maximum(given, 1)[:, None], 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * step.T, np.full(n, 0.15 / n))
    out = {r.login: r for r in task_handover_rank(spark.createDataFrame(logs + logs[:50], TASK_LOGS)).collect()}
    assert sorted(out) == people and sum(r.score for r in out.values()) == pytest.approx(1)
    for i, p in enumerate(people):
        assert (out[p].given, out[p].taken) == (given[i], table[:, i].sum()) and out[p].score == pytest.approx(scores[i], rel=1e-5)
    assert task_handover_rank(spark.createDataFrame([], TASK_LOGS)).count() == 0


def test_accounts_are_gathered_whatever_their_case(spark):
    tables = (
        ([("ann", "Ann@corp.test", date(2024, 1, 1)), ("ann", "ann@desk.test", date(2024, 2, 1)), ("x", "x@other.test", None)], AGENTS),
        ([(3, "ANN@corp.test"), (1, "ann@corp.test"), (2, None)], GUSERS),
        ([(5, "bo@Desk.test")], ADMINS),
        ([(date(2024, 1, 1), "ann@corp.test", "M")] * 2, AGENT_SHIFTS),
        ([(1, "system", START, "a", None), (1, "BO@desk.test", START, "a", None)], TASK_LOGS),
    )
    out = staff_accounts(*(spark.createDataFrame(r, s) for r, s in tables)).collect()
    assert sorted(tuple(r) for r in out) == [("ann", True, date(2024, 2, 1), [1, 3], [], 2, 0), ("bo", False, None, [], [5], 0, 1)]
