"""Overdue orders with exact quantiles, and merchants that stop, checked by sorting and by what happened."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.quantiles import exact_quantile
from tallyframe.plans.fulfilment import overdue_print_orders
from tallyframe.plans.retention import merchant_stop_risk
from tallyframe.sources.schemas import PRINT_ITEMS, PRINT_ORDERS
from tallyframe.sources.tables import read_table

T = datetime


@pytest.mark.parametrize("share", [0.9, 0.7, 0.5, 1.0, 0.0])
def test_quantiles_equal_a_plain_sort(spark, share):
    draw = random.Random(1)
    rows = [(k, draw.choice([draw.randint(0, 9), draw.randint(0, 1 << 20), draw.randint(0, 1 << 45), 5 << 32, (5 << 32) - 1])) for k in (1, 1, 1, 2, 3) for _ in range(70)]
    rows += [(4, v) for v in range(10)] + [(5, 7)]
    values = defaultdict(list)
    for k, v in rows:
        values[k].append(v)
    wanted = {k: next(x for x in sorted(v) if sum(y <= x for y in v) >= Decimal(str(share)) * len(v)) for k, v in values.items()}
    assert {r.k: r.q for r in exact_quantile(spark.createDataFrame(rows, "k int, v long"), ["k"], "v", share, "q").collect()} == wanted


def test_overdue_orders_wait_longer_than_the_providers_usual_time(spark):
    start = T(2024, 12, 1)
    orders = [(i, 1, None, start, start + timedelta(hours=i), start, 1, None) for i in range(1, 11)]
    orders += [(11, 1, None, T(2025, 1, 1) - timedelta(hours=h), None, start, 1, None) for h in (9,)]
    orders += [(12, 1, None, T(2025, 1, 1) - timedelta(hours=9, microseconds=1), None, start, 1, None), (13, 1, None, start, start - timedelta(hours=1), start, 1, None)]
    items = [(i, 7, 1, None) for i in range(1, 14)] + [(12, 7, 1, None), (12, 0, 1, None), (12, None, 1, None), (12, 8, 1, None), (99, 7, 1, None)]
    out = overdue_print_orders(spark.createDataFrame(orders, PRINT_ORDERS), spark.createDataFrame(items, PRINT_ITEMS)).collect()
    assert [(r.print_provider_id, r.order_id, r.usual_hours) for r in out] == [(7, 12, 9.0)] and out[0].waiting_hours > 9


@pytest.mark.parametrize(("size", "bound"), [("sf0.01", 0.85), ("sf0.1", 0.7)])
def test_stop_risk_beats_one_chance_for_all(spark, data_root, size, bound):
    orders = read_table(spark, os.path.join(data_root, size), "print_orders")
    as_of = date(2024, 10, 1)
    later = orders.filter((F.to_date("order_dt") >= as_of) & (F.to_date("order_dt") < as_of + timedelta(days=90))).select("merchant_id").distinct()
    rows = merchant_stop_risk(orders, as_of).join(later.withColumn("stayed", F.lit(1)), "merchant_id", "left").collect()
    outcome = [r.stayed is None for r in rows]
    share = sum(outcome) / len(rows)
    error = sum((r.stop_probability - o) ** 2 for r, o in zip(rows, outcome)) / len(rows)
    assert len(rows) >= 100 and error <= bound * share * (1 - share)


def test_later_orders_change_no_chance(spark, sf_dir):
    orders = read_table(spark, sf_dir, "print_orders")
    before = sorted(merchant_stop_risk(orders, "2024-06-01", 60).collect())
    assert before == sorted(merchant_stop_risk(orders.filter(F.col("order_dt") < "2024-06-01").repartition(5), "2024-06-01", 60).collect())
    assert all(0 <= r.stop_probability <= 1 for r in before)
    first = merchant_stop_risk(orders, "2023-01-05").collect()  # nothing to learn from yet
    assert first and all(r.stop_probability == 0.5 for r in first) and merchant_stop_risk(orders, "2022-01-01").count() == 0
