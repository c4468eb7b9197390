"""Approximate reports stay within their stated tolerances on the sample tables,
and nested arrays sort NULL fields first."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tallyframe.functions.dates import month_start
from tallyframe.plans import commerce, experiments, tickets
from tallyframe.sources.schemas import PRINT_ITEMS, PRINT_ORDERS
from tallyframe.sources.tables import read_table


def _within(est, exact, tol):
    return abs(est - exact) <= tol * exact


def test_distinct_merchants_and_orders_estimates(spark, sf_dir):
    orders = read_table(spark, sf_dir, "print_orders")
    exact = {r.m: (r.a, r.b) for r in orders.groupBy(month_start("order_dt").alias("m")).agg(
        F.count_distinct("merchant_id").alias("a"), F.count_distinct("order_id").alias("b")).collect()}
    est = commerce.approx_distinct_merchants_monthly(orders).collect()
    assert {r.month_ for r in est} == set(exact)
    for r in est:
        a, b = exact[r.month_]
        assert _within(r.merchants_est, a, 0.10) and _within(r.orders_est, b, 0.10)
    good = sum(_within(r.merchants_est, exact[r.month_][0], 0.05) and _within(r.orders_est, exact[r.month_][1], 0.05) for r in est)
    assert good >= 0.95 * len(est)


def test_daily_flag_users_estimates(spark, sf_dir):
    flags = read_table(spark, sf_dir, "flag_events")
    exact = {(r.date_, r.feature_flag_type): (r.users_count, r.events_count)
             for r in experiments.daily_active_flag_users(flags).collect()}
    est = experiments.approx_daily_flag_users(flags).collect()
    assert {(r.date_, r.feature_flag_type) for r in est} == set(exact)
    for r in est:
        users, events = exact[(r.date_, r.feature_flag_type)]
        assert r.events_count == events and _within(r.users_est, users, 0.10)


def test_production_quantiles_are_unit_values_near_the_exact_rank(spark, sf_dir):
    orders, items = read_table(spark, sf_dir, "print_orders"), read_table(spark, sf_dir, "print_items")
    out = {r.print_provider_id: r for r in commerce.approx_production_hours_quantiles(orders, items).collect()}
    units = (
        items.filter(F.col("print_provider_id").isNotNull() & (F.col("print_provider_id") != 0))
        .select("print_provider_id", "order_id").distinct()
        .join(orders.filter(F.col("fulfilled_dt").isNotNull()), "order_id")
        .select("print_provider_id", ((F.unix_micros(F.col("fulfilled_dt").cast("timestamp"))
                                       - F.unix_micros(F.col("order_dt").cast("timestamp"))) / 3.6e9).alias("h"))
    )
    values = {}
    for r in units.collect():
        values.setdefault(r.print_provider_id, []).append(r.h)
    for provider, hs in values.items():
        hs.sort()
        n = len(hs)
        row = out[provider]
        assert row.units_count == n
        for q, got in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            ranks = [i for i, v in enumerate(hs, 1) if abs(v - got) < 1e-9]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_authors_include_every_heavy_author(spark, sf_dir):
    msgs = read_table(spark, sf_dir, "ticket_messages")
    distinct = msgs.dropDuplicates(["message_id"])
    total = distinct.count()
    exact = {r.author_id: r.n for r in distinct.filter(F.col("author_id").isNotNull())
             .groupBy("author_id").agg(F.count("*").alias("n")).collect()}
    got = {r.author_id: r.messages_est for r in tickets.approx_top_message_authors(msgs, 0.01).collect()}
    assert {a for a, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[a] >= 0.005 * total and _within(v, exact[a], 0.01) for a, v in got.items())


def test_nested_items_sort_null_fields_first(spark):
    t = datetime(2024, 1, 1)
    orders = spark.createDataFrame([(1, 9, None, t, None, t, 1, None)], PRINT_ORDERS)
    items = spark.createDataFrame(
        [(1, 5, 2, None), (1, None, 3, True), (1, 5, None, False), (1, 5, 2, False), (1, 5, 2, None), (2, 1, 1, True)],
        PRINT_ITEMS,
    )
    out = commerce.order_items_nested(orders, items).collect()
    assert len(out) == 1 and out[0].items_count == 5
    assert [tuple(x) for x in out[0]["items"]] == [
        (None, 3, True), (5, None, False), (5, 2, None), (5, 2, None), (5, 2, False)]
