"""Hand-computed cases and properties of the reusable operators.

All rows here are small inputs built by the tests, including NULLs, ties
and repeats.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import calendar_age, whole_minutes_between
from tallyframe.operators.attribution import allocate_proportionally, credit_events
from tallyframe.operators.calendar import date_spine, forward_fill
from tallyframe.operators.metrics import assign_bins, mean_hours, weighted_rate
from tallyframe.operators.ranking import dominant_value, rank_desc, top_n_per_group
from tallyframe.operators.worktime import remove_overlap, split_at_midnight, union_minutes


def test_calendar_age_borrows_from_the_start_month(spark):
    pairs = [
        (date(2023, 1, 15), date(2023, 3, 1), (0, 1, 17)),
        (date(2024, 1, 31), date(2024, 3, 1), (0, 1, 1)),
        (date(2020, 2, 29), date(2021, 2, 28), (0, 11, 28)),
        (date(2023, 3, 1), date(2023, 1, 15), (0, -1, -17)),
        (date(2020, 5, 5), date(2020, 5, 5), (0, 0, 0)),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "s date, e date")
    got = [tuple(r[0]) for r in df.select(calendar_age("s", "e")).collect()]
    assert got == [want for _, _, want in pairs]


def test_top_n_keeps_ties_and_ranks_null_first(spark):
    df = spark.createDataFrame([("g", None), ("g", 9), ("g", 9), ("g", 5)], "k string, v int")
    out = top_n_per_group(df, ["k"], [F.col("v").desc_nulls_first()], 2).orderBy("rank_").collect()
    assert [(r.v, r.rank_) for r in out] == [(None, 1), (9, 2), (9, 2)]


def test_top_n_plan_prunes_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = top_n_per_group(df, ["k"], [F.col("v").desc()], 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_rank_desc_matches_a_rank_window(spark):
    rows = [("m", random.Random(i).randint(0, 5)) for i in range(40)] + [("n", 3), ("n", 3), ("n", 1)]
    df = spark.createDataFrame(rows, "k string, v int").withColumn("id", F.monotonically_increasing_id())
    want = df.withColumn("r", F.rank().over(Window.partitionBy("k").orderBy(F.col("v").desc())))
    got = rank_desc(df, ["k"], "v", "r")
    assert sorted(want.select("id", "r").collect()) == sorted(got.select("id", "r").collect())


def test_dominant_value_prefers_smallest_and_puts_null_last(spark):
    df = spark.createDataFrame([(1, 2, 10), (1, 1, 11), (1, None, 12), (2, None, 13), (2, None, 14), (2, 3, 15)],
                               "m int, ch int, o int")
    out = {r.m: (r.ch, r.value_count) for r in dominant_value(df, ["m"], "ch", "o").collect()}
    assert out == {1: (1, 1), 2: (None, 2)}


def test_assign_bins_is_inclusive_and_drops_values_between_bins(spark):
    bins = [("0-50", 0, 5000), ("50-100", 5001, 10000)]
    df = spark.createDataFrame([(Decimal(v),) for v in ("0", "5000", "5000.5", "5001", "-1")], "v decimal(10,1)")
    out = sorted((r.b, r.n) for r in assign_bins(df, F.col("v"), bins, "b").groupBy("b").agg(F.count("*").alias("n")).collect())
    assert out == [("0-50", 2), ("50-100", 1)]


def test_mean_hours_and_reprint_rate_round_half_away_from_zero(spark):
    orders = spark.createDataFrame(
        [(datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11, 30, 59)), (datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 10, 30))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    m = whole_minutes_between("s", "e")
    assert orders.agg(mean_hours(F.sum(m), F.count(m))).first()[0] == Decimal("1.00")
    items = spark.createDataFrame([(1, True), (2, False), (5, None)], "q int, r boolean")
    assert items.agg(weighted_rate(F.col("r"), F.col("q"))).first()[0] == Decimal("12.50")
    zero = spark.createDataFrame([(0, True)], "q int, r boolean")
    assert zero.agg(weighted_rate(F.col("r"), F.col("q"))).first()[0] is None


def test_whole_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 10, 0, 59), datetime(2024, 1, 1, 10))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_minutes_between("b", "a"), whole_minutes_between("a", "b")).first() == (0, 0)


def _brute_union(intervals):
    minutes = set()
    for s, e in intervals:
        t = s
        while t < e:
            minutes.add(t)
            t += timedelta(minutes=1)
    return len(minutes)


def test_union_minutes_equals_brute_force_union(spark):
    rnd = random.Random(7)
    rows = []
    base = datetime(2024, 1, 1)
    for g in range(30):
        for _ in range(rnd.randint(1, 6)):
            s = base + timedelta(minutes=rnd.randint(0, 300))
            rows.append((g, s, s + timedelta(minutes=rnd.randint(1, 120))))
    rows.append((0, rows[0][1], rows[0][2]))  # an exact repeat
    df = spark.createDataFrame(rows, "g int, s timestamp_ntz, e timestamp_ntz")
    got = {r.g: r.busy_minutes for r in union_minutes(df, ["g"], "s", "e").collect()}
    for g in got:
        assert got[g] == _brute_union([(s, e) for gg, s, e in rows if gg == g])


def test_remove_overlap_credits_nested_meeting_to_the_longer_one(spark):
    df = spark.createDataFrame(
        [("a", datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 10, 30)), ("b", datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11))],
        "code string, s timestamp_ntz, e timestamp_ntz",
    ).withColumn("k", F.lit(1))
    out = {r.code: r.credited_minutes for r in remove_overlap(df, ["k"], "s", "e", [F.col("code")]).collect()}
    assert out == {"b": 60.0, "a": 0.0}


def test_split_at_midnight_conserves_duration_and_skips_empty_pieces(spark):
    rows = [
        (1, datetime(2024, 1, 1, 23, 0), datetime(2024, 1, 3, 1, 30)),
        (2, datetime(2024, 1, 1, 22, 0), datetime(2024, 1, 2, 0, 0)),
        (3, datetime(2024, 1, 1, 9, 0), datetime(2024, 1, 1, 8, 0)),
    ]
    df = spark.createDataFrame(rows, "id int, s timestamp_ntz, e timestamp_ntz")
    pieces = split_at_midnight(df, "s", "e").collect()
    by_id = {}
    for p in pieces:
        by_id.setdefault(p.id, []).append(p)
    assert len(by_id[1]) == 3 and all(p.was_split for p in by_id[1])
    assert len(by_id[2]) == 1 and not by_id[2][0].was_split
    assert 3 not in by_id
    total = sum((p.piece_end - p.piece_start).total_seconds() for p in by_id[1])
    assert total == (rows[0][2] - rows[0][1]).total_seconds()


def test_forward_fill_is_idempotent_and_uses_the_initial_value(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, 5), (1, 3, None), (2, 1, None)], "k int, d int, v int")
    once = forward_fill(df, ["k"], [F.col("d")], ["v"], initial=0)
    twice = forward_fill(once, ["k"], [F.col("d")], ["v"], initial=0)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r.k, r.d, r.v) for r in once.collect()) == [(1, 1, 0), (1, 2, 5), (1, 3, 5), (2, 1, 0)]


def test_date_spine_is_empty_when_start_is_after_end(spark):
    df = spark.createDataFrame([(date(2024, 1, 3), date(2024, 1, 1)), (date(2024, 1, 1), date(2024, 1, 3))], "s date, e date")
    assert date_spine(df, F.col("s"), F.col("e")).count() == 3


def test_allocate_proportionally_shares_sum_to_the_weight(spark):
    rows = [(1, "a", 1.0), (1, "a", 1.0), (1, "b", 1.0), (2, "c", 0.1)]
    df = spark.createDataFrame(rows, "u int, r string, w double")
    out = allocate_proportionally(df, ["u"], ["r"], "w").groupBy("u").agg(F.sum("share").alias("t")).collect()
    assert {r.u: round(r.t, 9) for r in out} == {1: 1.0, 2: 0.1}


def test_credit_events_suppresses_fallback_already_credited(spark):
    primary = spark.createDataFrame([("x", 1)], "login string, task_id int")
    fallback = spark.createDataFrame([("x", 1), ("y", 1), (None, 1)], "login string, task_id int")
    out = credit_events(primary, fallback, ["login", "task_id"]).collect()
    assert sorted((r.login or "", r.task_id) for r in out) == [("", 1), ("x", 1), ("y", 1)]


def test_credit_events_matches_a_plain_filter_on_random_rows(spark):
    from collections import Counter

    rnd = random.Random(7)
    logins = ["a", "b", "c", None]
    primary = [(rnd.choice(logins), rnd.choice([1, 2, 3, None]), "p") for _ in range(40)]
    secondary = [(rnd.choice(logins), rnd.choice([1, 2, 3, None]), "s", rnd.choice([True, False, None]))
                 for _ in range(300)]
    p_df = spark.createDataFrame(primary, "login string, task_id int, src string")
    s_df = spark.createDataFrame(secondary, "login string, task_id int, src string, may_drop boolean")
    out = credit_events(p_df, s_df, ["login", "task_id"], F.col("may_drop"))
    got = Counter(tuple(r) for r in out.collect())
    earned = {(l, t) for l, t, _ in primary if l is not None and t is not None}
    kept = [(l, t, src) for l, t, src, drop in secondary if not (drop and (l, t) in earned)]
    assert got == Counter(primary + kept)


def test_previous_in_time_equals_a_plain_lag_on_a_hot_key(spark):
    from tallyframe.operators.calendar import previous_in_time

    rnd = random.Random(3)
    base = datetime(2024, 1, 1)
    rows = [(0 if i % 3 else rnd.randint(1, 5), base + timedelta(minutes=rnd.randint(0, 600)), i) for i in range(400)]
    rows.append((0, rows[1][1], 1000))  # same instant as another row of the hot key
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, id int")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.lag("id").over(w).alias("p"), F.lag("ts").over(w).alias("pt"))
    got = previous_in_time(df, ["k"], "ts", "id").select("id", F.col("prev_id").alias("p"), F.col("prev_ts").alias("pt"))
    assert sorted(map(tuple, want.collect())) == sorted(map(tuple, got.collect()))


def test_densify_periods_gives_every_entity_every_period(spark):
    from tallyframe.operators.calendar import densify_periods

    df = spark.createDataFrame([("a", date(2024, 1, 1), 1.0), ("b", date(2024, 1, 15), 2.0)], "k string, week_ date, v double")
    grid = densify_periods(df, ["k"], "week_", "week", "2024-01-01", "2024-01-31")
    assert grid.count() == 2 * 5
    assert grid.filter(F.col("v").isNotNull()).count() == 2


def test_reports_do_not_depend_on_input_partitioning(spark, sf_dir):
    from tallyframe.plans import commerce, support, tickets
    from tallyframe.sources.tables import read_table

    def shuffled(name, n):
        return read_table(spark, sf_dir, name).repartition(n)

    orders, items = read_table(spark, sf_dir, "print_orders"), read_table(spark, sf_dir, "print_items")
    a = commerce.order_merchant_context(orders).collect()
    b = commerce.order_merchant_context(shuffled("print_orders", 13)).collect()
    assert sorted(a) == sorted(b)
    a = commerce.provider_scorecard(orders, items).collect()
    b = commerce.provider_scorecard(shuffled("print_orders", 7), shuffled("print_items", 11)).collect()
    assert sorted(a) == sorted(b)
    cal, agents = read_table(spark, sf_dir, "calendar_events"), read_table(spark, sf_dir, "agents")
    a = support.agent_meeting_hours_by_day(cal, agents).collect()
    b = support.agent_meeting_hours_by_day(shuffled("calendar_events", 9), agents).collect()
    assert sorted(a) == sorted(b)
    msgs = read_table(spark, sf_dir, "ticket_messages")
    a = tickets.ticket_message_gaps(msgs).collect()
    b = tickets.ticket_message_gaps(shuffled("ticket_messages", 17)).collect()
    assert sorted(a) == sorted(b)
