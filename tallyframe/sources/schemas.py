"""Declared schemas of the raw input tables.

Each raw table is read with its declared ``StructType`` so that Parquet scans
never depend on inference and a changed file layout is caught on entry.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT, INT, STRING, BOOLEAN = LongType(), IntegerType(), StringType(), BooleanType()
DATE, TS = DateType(), TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    """A ``StructType`` of nullable columns from ``(name, type)`` pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRINT_ORDERS = _schema(
    ("order_id", BIGINT),
    ("merchant_id", BIGINT),
    ("total_cost", DecimalType(18, 2)),
    ("order_dt", TS),
    ("fulfilled_dt", TS),
    ("merchant_registered_dt", TS),
    ("sales_channel_type_id", INT),
    ("shipment_carrier", STRING),
)
PRINT_ITEMS = _schema(
    ("order_id", BIGINT), ("print_provider_id", BIGINT), ("quantity", INT), ("reprint_flag", BOOLEAN)
)
AGENTS = _schema(("login", STRING), ("email", STRING), ("end_date", DATE))
AGENT_SHIFTS = _schema(("date", DATE), ("agent_email", STRING), ("shift_type", STRING))
CALENDAR_EVENTS = _schema(
    ("email", STRING),
    ("summary", STRING),
    ("start_at", TS),
    ("end_at", TS),
    ("user_confirmation", STRING),
    ("event_status", STRING),
)
GUSERS = _schema(("id", BIGINT), ("email", STRING))
SUPPORT_TASKS = _schema(
    ("id", BIGINT), ("type", STRING), ("state", STRING), ("resolver_id", BIGINT), ("resolved_at", TS)
)
TASK_LOGS = _schema(
    ("task_id", BIGINT), ("author_email", STRING), ("created", TS), ("action", STRING), ("extra_info", STRING)
)
ADMINS = _schema(("admin_id", BIGINT), ("email", STRING))
TICKETS = _schema(("ticket_id", BIGINT), ("source_delivered_as", STRING))
TICKET_MESSAGES = _schema(
    ("message_id", BIGINT),
    ("ticket_id", BIGINT),
    ("author_id", STRING),
    ("type", STRING),
    ("message_body", STRING),
    ("message_created_at", TS),
)
FLAG_EVENTS = _schema(
    ("user_id", BIGINT), ("event_at", TS), ("feature_flag_type", STRING), ("feature_flag_value", STRING)
)

# Brokerage inputs: stock orders, instruments, users, price alerts (price in
# cents), filled orders (price in cents) and daily portfolio snapshots (value
# in cents); and device-permission events of experiment users.
TRADE_ORDERS = _schema(
    ("id", BIGINT), ("instrument_id", BIGINT), ("filled_at", TS), ("side", STRING), ("order_value", DecimalType(18, 2))
)
INSTRUMENTS = _schema(("id", BIGINT), ("symbol", STRING), ("company_name", STRING))
USERS = _schema(("id", BIGINT))
PRICE_ALERTS = _schema(
    ("user_id", BIGINT), ("instrument_id", BIGINT), ("price", BIGINT), ("type", STRING), ("status", STRING)
)
AL_ORDERS = _schema(
    ("user_id", BIGINT),
    ("symbol", STRING),
    ("side", STRING),
    ("status", STRING),
    ("filled_qty", DecimalType(18, 6)),
    ("filled_avg_price", DecimalType(14, 2)),
)
TOTAL_INVESTED = _schema(
    ("user_id", BIGINT), ("date", DATE), ("portfolio_value", DecimalType(18, 2)), ("symbols_count", INT)
)
USER_PERMISSIONS_GRANTED = _schema(
    ("user_id", BIGINT),
    ("event_at", TS),
    ("ad_tracking_enabled", STRING),
    ("contacts_permissions", STRING),
    ("notifications_permissions", STRING),
)

# The trading tables as they are delivered; the reports take orders and
# alerts by instrument, for which the symbol stands here.
TRADES = _schema(
    ("id", BIGINT),
    ("user_id", BIGINT),
    ("symbol", STRING),
    ("company_name", STRING),
    ("filled_at", TS),
    ("side", STRING),
    ("status", STRING),
    ("order_value", DecimalType(18, 2)),
    ("filled_qty", DecimalType(18, 6)),
    ("filled_avg_price", DecimalType(14, 2)),
)
ALERTS = _schema(("user_id", BIGINT), ("symbol", STRING), ("price", BIGINT), ("type", STRING), ("status", STRING))

RAW_TABLES: dict[str, StructType] = {
    "print_orders": PRINT_ORDERS,
    "print_items": PRINT_ITEMS,
    "agents": AGENTS,
    "agent_shifts": AGENT_SHIFTS,
    "calendar_events": CALENDAR_EVENTS,
    "gusers": GUSERS,
    "support_tasks": SUPPORT_TASKS,
    "task_logs": TASK_LOGS,
    "admins": ADMINS,
    "tickets": TICKETS,
    "ticket_messages": TICKET_MESSAGES,
    "flag_events": FLAG_EVENTS,
    "permission_events": USER_PERMISSIONS_GRANTED,
    "trade_orders": TRADES,
    "price_alerts": ALERTS,
    "portfolio_snapshots": TOTAL_INVESTED,
}
