"""Plan shape of every report: no Python evaluation, no Cartesian products
or nested-loop joins, and scans that read only the columns they need."""

from __future__ import annotations

import importlib

import pytest

MODULES = [
    "tallyframe.plans.commerce",
    "tallyframe.plans.support",
    "tallyframe.plans.tickets",
    "tallyframe.plans.experiments",
]
WRITES = {"provider_scorecard_job", "daily_productivity_job", "load_print_orders_job", "load_print_items_job"}


def _jobs():
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_job") and attr not in WRITES:
                yield pytest.param(getattr(mod, attr), id=attr[: -len("_job")])


@pytest.mark.parametrize("job", list(_jobs()))
def test_plan_stays_on_the_jvm_without_pair_explosions(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_monthly_sales_scan_reads_only_needed_columns(spark, small_dir):
    from tallyframe.plans.commerce import monthly_sales_job

    plan = monthly_sales_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "order_id" in scan and "merchant_id" in scan and "total_cost" in scan
    assert "shipment_carrier" not in scan and "fulfilled_dt" not in scan


def test_date_range_reaches_the_scan(spark, small_dir):
    from tallyframe.plans.commerce import top_merchants_per_month
    from tallyframe.sources.tables import read_table

    df = top_merchants_per_month(read_table(spark, small_dir, "print_orders"), 10, "2024-01-01", "2024-03-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_dt), GreaterThanOrEqual(order_dt" in plan
