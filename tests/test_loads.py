"""Loads, merges and restartable streams: reruns and restarts change nothing,
new files are picked up once, and schema mismatches fail before writing.

Files here are written by the tests into their own scratch folders; the
message and flag rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyframe.plans import experiments, loads
from tallyframe.plans.commerce import load_print_items, load_print_orders
from tallyframe.sources.schemas import AGENTS, CALENDAR_EVENTS, FLAG_EVENTS, PRINT_ITEMS, PRINT_ORDERS, SUPPORT_TASKS
from tallyframe.sources.sinks import merge_by_key
from tallyframe.sources.tables import SchemaMismatch, read_table
from tallyframe.streaming.exposure import stream_experiment_first_exposure
from tallyframe.streaming.messages import load_ticket_messages, stream_agent_message_counts

T = datetime


def _fresh(scratch: str) -> str:
    return tempfile.mkdtemp(dir=scratch)


def test_load_print_orders_is_idempotent_and_quarantines(spark, sf_dir, scratch):
    target = _fresh(scratch)
    first = sorted(load_print_orders(spark, sf_dir, target).collect())
    second = sorted(load_print_orders(spark, sf_dir, target).collect())
    assert first == second
    raw = read_table(spark, sf_dir, "print_orders")
    rejected = spark.read.parquet(f"{target}/quarantine")
    assert len(first) + rejected.count() == raw.count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "negative_total_cost", "fulfilled_before_order"}
    assert all(r.shipment_carrier is None or r.shipment_carrier == r.shipment_carrier.strip().lower() for r in first)


def test_strict_read_fails_on_a_retyped_column(spark, scratch):
    folder = _fresh(scratch)
    spark.createDataFrame([("1", "x")], "order_id string, merchant_id string").write.parquet(f"{folder}/print_orders.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "print_orders", strict=True)


@pytest.mark.parametrize("later", ["login string, email string", "login string, email string, end_date string"])
def test_strict_read_checks_every_file(spark, scratch, later):
    folder = _fresh(scratch)
    table = f"{folder}/agents.parquet"
    spark.createDataFrame([("ann", "ann@corp.test", None)], AGENTS).coalesce(1).write.parquet(table)
    assert read_table(spark, folder, "agents", strict=True).count() == 1
    row = ("bob", "bob@corp.test", "2024-01-01")[: later.count(",") + 1]
    spark.createDataFrame([row], later).coalesce(1).write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatch, match="end_date"):
        read_table(spark, folder, "agents", strict=True)


def _files(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


def test_repeated_merge_touches_no_file_and_keeps_the_bucket_number(spark, scratch):
    target = f"{_fresh(scratch)}/agents"
    rows = spark.createDataFrame([(f"agent{i}", f"a{i}@corp.test", None) for i in range(40)] + [(None, "x@corp.test", None)], AGENTS)
    merge_by_key(rows, target, ["login"], buckets=8)
    before = _files(target)
    merge_by_key(rows, target, ["login"], buckets=5)
    assert _files(target) == before
    merge_by_key(rows.withColumn("email", F.upper("email")).where("login IS NULL OR login = 'agent7'"), target, ["login"], buckets=5)
    merged = spark.read.parquet(target)
    assert merged.count() == 41 and merged.where("email = upper(email)").count() == 2


def test_merge_agents_directory_updates_inserts_and_keeps(spark, scratch):
    target = f"{_fresh(scratch)}/agents"
    day = date(2024, 12, 31)
    src = spark.createDataFrame([("ann", "ann@corp.test", day), ("ann", "ann@corp.test", day), ("bob", "bob@corp.test", None)], AGENTS)
    once = sorted(loads.merge_agents_directory(spark, src, target).collect())
    again = sorted(loads.merge_agents_directory(spark, src, target).collect())
    assert once == again and len(once) == 2
    later = spark.createDataFrame([("ann", "ann@desk.test", date(2024, 6, 1)), ("cat", "cat@corp.test", day)], AGENTS)
    merged = {r.login: (r.email, r.end_date) for r in loads.merge_agents_directory(spark, later, target).collect()}
    assert merged == {"ann": ("ann@desk.test", date(2024, 6, 1)), "bob": ("bob@corp.test", None), "cat": ("cat@corp.test", day)}


def test_upsert_support_tasks_normalises_case_and_repeats_cleanly(spark, sf_dir, scratch):
    target = f"{_fresh(scratch)}/tasks"
    tasks = read_table(spark, sf_dir, "support_tasks")
    first = sorted(loads.upsert_support_tasks(spark, tasks, target).collect())
    second = sorted(loads.upsert_support_tasks(spark, tasks, target).collect())
    assert first == second and len(first) == tasks.select("id").distinct().count()
    assert all(r.state is None or r.state == r.state.upper() for r in first)
    assert all(r.type == r.type.lower() for r in first)


def test_dedupe_and_calendar_loads_drop_exact_repeats(spark, sf_dir, scratch):
    flags = loads.dedupe_flag_events(spark, sf_dir, _fresh(scratch))
    raw = read_table(spark, sf_dir, "flag_events")
    assert flags.count() == raw.filter(F.col("user_id").isNotNull()).distinct().count()
    cal = loads.load_calendar_events(spark, sf_dir, _fresh(scratch))
    assert cal.filter(F.col("end_at") < F.col("start_at")).count() == 0
    assert cal.count() == cal.distinct().count()


def _deliver(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_late_delivery_keeps_the_earlier_rows_of_its_month(spark, scratch):
    target = _fresh(scratch)
    early, late = _fresh(scratch), _fresh(scratch)
    order = (7, None, T(2024, 1, 3), None, None, 1, None)
    _deliver(spark, early, "print_orders", PRINT_ORDERS, [(1, *order), (2, *order)])
    _deliver(spark, late, "print_orders", PRINT_ORDERS, [(2, 8, *order[1:]), (3, *order)])
    load_print_orders(spark, early, target)
    for _ in range(2):
        found = {r.order_id: r.merchant_id for r in load_print_orders(spark, late, target).collect()}
        assert found == {1: 7, 2: 8, 3: 7}


def test_an_order_stands_once_when_its_month_changes(spark, scratch):
    target, early, late, last = (_fresh(scratch) for _ in range(4))
    rest = (None, None, 1, None)
    _deliver(spark, early, "print_orders", PRINT_ORDERS, [(1, 7, None, T(2024, 1, 3), *rest), (2, 7, None, T(2024, 2, 3), *rest), (9, 7, Decimal(-1), T(2024, 1, 1), *rest)])
    _deliver(spark, late, "print_orders", PRINT_ORDERS, [(1, 7, None, T(2024, 2, 9), *rest), (8, 7, Decimal(-1), T(2024, 1, 1), *rest)])  # January is left without orders
    _deliver(spark, last, "print_orders", PRINT_ORDERS, [(3, 7, None, T(2024, 1, 5), *rest)])
    load_print_orders(spark, early, target)
    for source, wanted in ((late, {1: 2, 2: 2}), (late, {1: 2, 2: 2}), (last, {1: 2, 2: 2, 3: 1})):
        rows = load_print_orders(spark, source, target).collect()
        assert {r.order_id: r.order_dt.month for r in rows} == wanted and len(rows) == len(wanted)
    assert sorted(r.order_id for r in spark.read.parquet(f"{target}/quarantine").collect()) == [8, 9]


def test_items_and_calendar_entries_of_two_deliveries_stay(spark, scratch):
    target, early, late = (_fresh(scratch) for _ in range(3))
    orders = [(i, 7, None, T(2024, 1, i), None, None, 1, None) for i in (1, 2, 3)]
    for folder, items, day in ((early, [(1, 5, 1, None)] * 2 + [(2, 5, 1, None), (77, 5, 1, None)], 3), (late, [(2, 6, 4, None), (3, 5, 1, None), (78, 5, 1, None)], 4)):
        _deliver(spark, folder, "print_orders", PRINT_ORDERS, orders)
        _deliver(spark, folder, "print_items", PRINT_ITEMS, items)
        _deliver(spark, folder, "calendar_events", CALENDAR_EVENTS, [("a@corp.test", "x", T(2024, 1, d), T(2024, 1, 3, 9), None, None) for d in (2, day)])
    load_print_items(spark, early, target)
    assert loads.load_calendar_events(spark, early, f"{target}/calendar").count() == 2
    for _ in range(2):
        assert sorted((r.order_id, r.quantity) for r in load_print_items(spark, late, target).collect()) == [(1, 1), (1, 1), (2, 4), (3, 1)]
        assert loads.load_calendar_events(spark, late, f"{target}/calendar").count() == 2
        assert spark.read.parquet(f"{target}/quarantine").count() == 2 and spark.read.parquet(f"{target}/calendar/quarantine").count() == 1


def test_a_late_delivery_of_events_adds_only_new_rows(spark, scratch):
    target = _fresh(scratch)
    early, late = _fresh(scratch), _fresh(scratch)
    rows = [(i, T(2024, 1, 3, i), "AB_PROMPT", "1") for i in range(1, 4)] + [(4, None, None, None)]
    _deliver(spark, early, "flag_events", FLAG_EVENTS, rows[:2] + rows[3:])
    _deliver(spark, late, "flag_events", FLAG_EVENTS, rows[1:])
    assert loads.dedupe_flag_events(spark, early, target).count() == 3
    assert loads.dedupe_flag_events(spark, late, target).count() == 4
    before = _files(f"{target}/events")
    assert sorted(r.user_id for r in loads.dedupe_flag_events(spark, late, target).collect()) == [1, 2, 3, 4]
    assert _files(f"{target}/events") == before


def test_loads_of_empty_tables_are_empty(spark, scratch):
    source = _fresh(scratch)
    for name, schema in (("print_orders", PRINT_ORDERS), ("flag_events", FLAG_EVENTS)):
        _deliver(spark, source, name, schema, [])
    assert load_print_orders(spark, source, _fresh(scratch)).count() == 0
    assert loads.dedupe_flag_events(spark, source, _fresh(scratch)).count() == 0
    for job, schema in ((loads.merge_agents_directory, AGENTS), (loads.upsert_support_tasks, SUPPORT_TASKS)):
        assert job(spark, spark.createDataFrame([], schema), f"{_fresh(scratch)}/merged").count() == 0


MESSAGE_ARROW = pa.schema([
    ("message_id", pa.int64()), ("ticket_id", pa.int64()), ("author_id", pa.string()), ("type", pa.string()),
    ("message_body", pa.string()), ("message_created_at", pa.timestamp("us")),
])


def _messages(spark, rows, folder, name):
    """Write ``rows`` as one Parquet file, the way message files arrive."""
    columns = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(MESSAGE_ARROW, columns)}, schema=MESSAGE_ARROW)
    os.makedirs(os.path.join(folder, "ticket_messages.parquet"), exist_ok=True)
    pq.write_table(table, os.path.join(folder, "ticket_messages.parquet", name))


def test_message_load_picks_up_new_files_once(spark, scratch):
    source, target = _fresh(scratch), _fresh(scratch)
    batch_a = [
        (1, 10, "5001", "comment", "hello", T(2024, 1, 2, 9)),
        (1, 10, "5001", "comment", "hello", T(2024, 1, 2, 9)),
        (2, 10, "6001", "comment", "thanks", T(2024, 1, 2, 10)),
        (3, 11, "5-legacy-1", "comment", "old", T(2024, 1, 3, 9)),
    ]
    _messages(spark, batch_a, source, "part-0.parquet")
    assert load_ticket_messages(spark, source, target).count() == 3
    assert load_ticket_messages(spark, source, target).count() == 3
    batch_b = [
        (2, 10, "6001", "comment", "thanks", T(2024, 1, 2, 10)),
        (4, 10, None, "comment", "late", T(2024, 1, 1, 8)),
        (5, 11, "5002", "close", "bye", T(2024, 1, 4, 9)),
    ]
    _messages(spark, batch_b, source, "part-1.parquet")
    out = {r.message_id: (r.author_kind, r.author_num) for r in load_ticket_messages(spark, source, target).collect()}
    assert out == {1: ("agent", 5001), 2: ("customer", 6001), 3: ("agent", None), 4: ("unknown", None), 5: ("agent", 5002)}
    quarantined = {r.message_id for r in spark.read.parquet(f"{target}/quarantine").collect()}
    assert quarantined == {3, 4}


def test_streaming_counts_survive_reruns_and_late_rows(spark, scratch):
    source, target = _fresh(scratch), _fresh(scratch)
    _messages(spark, [(1, 10, "5001", "comment", "a", T(2024, 1, 2, 9)), (2, 10, "6001", "comment", "b", T(2024, 1, 2, 10))],
              source, "part-0.parquet")
    stream_agent_message_counts(spark, source, target)
    _messages(spark, [(2, 10, "6001", "comment", "b", T(2024, 1, 2, 10)), (3, 10, None, "note", "c", T(2024, 1, 2, 8)),
                      (4, 12, "5001", "comment", "d", T(2024, 1, 5, 8))], source, "part-1.parquet")
    stream_agent_message_counts(spark, source, target)
    out = {(r.ticket_id, r.date_): tuple(r)[2:] for r in stream_agent_message_counts(spark, source, target).collect()}
    assert out == {(10, date(2024, 1, 2)): (1, 1, 1), (12, date(2024, 1, 5)): (1, 0, 0)}


def test_streaming_first_exposure_equals_the_batch_report(spark, sf_dir, scratch):
    source, target = _fresh(scratch), _fresh(scratch)
    rows = read_table(spark, sf_dir, "flag_events")
    table = pq.read_table(os.path.join(sf_dir, "flag_events.parquet"))
    even = pc.equal(pc.bit_wise_and(pc.month(table["event_at"]), 1), 0)
    # Odd months arrive first; even months, with many earlier events, arrive later.
    parts = os.path.join(source, "flag_events.parquet")
    os.makedirs(parts)
    pq.write_table(table, os.path.join(source, "flag_events_old.parquet"))  # a neighbour that is another table
    pq.write_table(table.filter(pc.invert(even)), os.path.join(parts, "part-0.parquet"))
    stream_experiment_first_exposure(spark, source, target, "AB_PROMPT")
    pq.write_table(table.filter(even), os.path.join(parts, "part-1.parquet"))
    streamed = stream_experiment_first_exposure(spark, source, target, "AB_PROMPT")
    batch = experiments.experiment_first_exposure(rows, "AB_PROMPT")
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_flag_stream_schema_matches_the_declared_one(spark):
    assert [f.name for f in FLAG_EVENTS.fields] == ["user_id", "event_at", "feature_flag_type", "feature_flag_value"]
