"""Print orders that take longer than usual."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.quantiles import exact_quantile
from tallyframe.session import checkpoint_dir, prepare
from tallyframe.sources.tables import read_table

MICROS_PER_HOUR = 3_600_000_000


def overdue_print_orders(
    print_orders: DataFrame, print_items: DataFrame, as_of: datetime | str = "2025-01-01 00:00:00", share: float = 0.9
) -> DataFrame:
    """Open orders that have waited longer than ``share`` of the same provider's fulfilled orders took.

    An order belongs to every provider with an item of it.  A provider's
    usual time is exact (:func:`exact_quantile`); orders fulfilled before
    they were placed do not count, and providers without fulfilled orders
    give no rows.  The pairs of order and provider are stored once in the
    checkpoint folder, since the quantile reads them several times.
    """
    checkpoint_dir(print_orders.sparkSession)
    pairs = print_items.filter(F.col("print_provider_id") != 0).select("order_id", F.col("print_provider_id").cast("bigint")).distinct()
    until = F.coalesce("fulfilled_dt", F.lit(as_of).cast("timestamp_ntz"))
    orders = print_orders.select(
        "order_id", "merchant_id", "order_dt", F.col("fulfilled_dt").isNull().alias("open"), F.timestamp_diff("MICROSECOND", "order_dt", until).alias("micros")
    )
    waits = pairs.join(orders.filter("micros >= 0"), "order_id").checkpoint(eager=True)
    usual = exact_quantile(waits.filter("NOT open"), ["print_provider_id"], "micros", share, "usual")
    return waits.filter("open").join(usual, "print_provider_id").filter("micros > usual").select(
        "print_provider_id",
        "order_id",
        "merchant_id",
        "order_dt",
        (F.col("micros") / F.lit(float(MICROS_PER_HOUR))).alias("waiting_hours"),
        (F.col("usual") / F.lit(float(MICROS_PER_HOUR))).alias("usual_hours"),
    )


OVERDUE_PRINT_ORDERS_SQL = """
WITH p AS (SELECT DISTINCT CAST(print_provider_id AS BIGINT) AS print_provider_id, order_id FROM print_items WHERE print_provider_id <> 0),
o AS (SELECT p.print_provider_id, r.*, epoch_us(coalesce(fulfilled_dt, TIMESTAMP '2025-01-01')) - epoch_us(order_dt) AS us
      FROM p JOIN print_orders r USING (order_id)),
f AS (SELECT print_provider_id, us, row_number() OVER w AS rn, count(*) OVER (PARTITION BY print_provider_id) AS n
      FROM o WHERE fulfilled_dt IS NOT NULL AND us >= 0 WINDOW w AS (PARTITION BY print_provider_id ORDER BY us)),
u AS (SELECT print_provider_id, min(us) AS usual FROM f WHERE 10 * rn >= 9 * n GROUP BY 1)
SELECT print_provider_id, order_id, merchant_id, order_dt, us / 3600000000.0 AS waiting_hours, usual / 3600000000.0 AS usual_hours
FROM o JOIN u USING (print_provider_id) WHERE fulfilled_dt IS NULL AND us > usual
"""


def overdue_print_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return overdue_print_orders(read_table(spark, data_dir, "print_orders"), read_table(spark, data_dir, "print_items"))
