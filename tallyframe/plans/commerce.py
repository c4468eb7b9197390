"""Print-on-demand reports: sales by month and merchant, merchant context and
tenure, provider scorecards, cost bands, item nesting and data checks.

Every report takes DataFrames and returns a lazy DataFrame; ``*_job``
functions read the raw tables from a folder and call the report.  Orders are
keyed by ``order_id`` (one row per order), so per-order counts are plain
counts; item rows have no key and are aggregated per order before they meet
the orders, which keeps joins one-to-one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import calendar_age, month_start, seconds_between, whole_minutes_between
from tallyframe.functions.text import clean_lower, strip_space
from tallyframe.operators.calendar import attach_prior_period
from tallyframe.operators.metrics import assign_bins, exact_ratio, mean_hours, share_of_total, weighted_rate
from tallyframe.operators.nesting import nest_records
from tallyframe.operators.ranking import first_per_group, most_frequent, rank_desc, top_n_per_group
from tallyframe.session import fresh_run_dir, prepare
from tallyframe.sources.sinks import read_keyed, replace_rows, save_new_table, with_bucket, write_quarantine
from tallyframe.sources.tables import read_table

# Order cost bands in cents, inclusive at both ends: (label, low, high).
COST_BANDS = [
    ("0-50", 0, 5000),
    ("50-100", 5001, 10000),
    ("100-200", 10001, 20000),
    ("200-500", 20001, 50000),
    ("500+", 50001, 10**10),
]


def _valid_provider(items: DataFrame) -> DataFrame:
    """Items with a real provider: 0 means no provider and NULL is unknown."""
    return items.filter(F.col("print_provider_id").isNotNull() & (F.col("print_provider_id") != 0))


def _date_range(df: DataFrame, ts: str, start_date: object, end_date: object) -> DataFrame:
    """Rows whose ``ts`` falls on a day in ``[start_date, end_date]``.

    Written as a half-open timestamp range on the raw column so the bounds
    reach the Parquet scan as pushed filters.
    """
    if start_date is not None:
        df = df.filter(F.col(ts) >= F.lit(start_date).cast("date").cast("timestamp_ntz"))
    if end_date is not None:
        df = df.filter(F.col(ts) < F.date_add(F.lit(end_date).cast("date"), 1).cast("timestamp_ntz"))
    return df


# --------------------------------------------------------------------------- sales


def monthly_sales(print_orders: DataFrame) -> DataFrame:
    """Per calendar month with orders: summed cost, order count and merchant count."""
    return print_orders.groupBy(month_start("order_dt").alias("month_")).agg(
        F.round(F.sum("total_cost"), 2).cast("decimal(28,2)").alias("total_sales"),
        F.count("order_id").alias("total_orders"),
        F.count_distinct("merchant_id").alias("merchants_count"),
    )


MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', order_dt) AS DATE) AS month_,
       CAST(round(sum(total_cost), 2) AS DECIMAL(28,2)) AS total_sales,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchants_count
FROM print_orders
GROUP BY 1
"""


def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return monthly_sales(read_table(spark, data_dir, "print_orders"))


def _items_per_order(items: DataFrame) -> DataFrame:
    """Item rows per order: row count and summed quantity (NULL if every quantity is)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("quantity").alias("quantity_sum")
    )


def sales_cube(print_orders: DataFrame) -> DataFrame:
    """Sales by month, sales channel and carrier with every subtotal and the grand total.

    A dimension that a row sums over is NULL there and its flag true, so a
    total is not mistaken for orders whose channel or carrier is NULL.
    Carriers are trimmed and lower-cased.  Orders are summed per merchant
    first; the eight groupings then repeat those few rows and not the orders.
    Merchants are counted anew for each total.
    """
    dimensions = ["month_", "sales_channel_type_id", "carrier"]
    per_merchant = print_orders.groupBy(
        month_start("order_dt").alias("month_"), "sales_channel_type_id", F.lower(strip_space("shipment_carrier")).alias("carrier"), "merchant_id"
    ).agg(F.sum("total_cost").alias("sales"), F.count("order_id").alias("orders"))
    return per_merchant.cube(*dimensions).agg(
        *[(F.grouping(d) == 1).alias(f) for d, f in zip(dimensions, ("all_months", "all_channels", "all_carriers"))],
        F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
        F.sum("orders").alias("total_orders"),
        F.count_distinct("merchant_id").alias("merchants_count"),
    )


SALES_CUBE_SQL = """
SELECT month_, sales_channel_type_id, carrier, grouping(month_) = 1 AS all_months, grouping(sales_channel_type_id) = 1 AS all_channels,
       grouping(carrier) = 1 AS all_carriers, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT merchant_id) AS merchants_count
FROM (SELECT *, CAST(date_trunc('month', order_dt) AS DATE) AS month_, lower(trim(shipment_carrier)) AS carrier FROM print_orders)
GROUP BY CUBE (month_, sales_channel_type_id, carrier)
"""


def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return sales_cube(read_table(spark, data_dir, "print_orders"))


def merchant_sales(
    print_orders: DataFrame, print_items: DataFrame, more_than: int = 5, *, corrected: bool = False
) -> DataFrame:
    """Merchants with more than ``more_than`` orders that have items.

    Sales and quantity are summed over order-item rows, so an order's cost
    counts once per item row (``corrected=True`` counts it once per order).
    Items are first reduced to one row per order (their count and
    quantity), which gives the same sums without materialising the order x
    item rows.
    """
    per_order = _items_per_order(print_items)
    joined = print_orders.select("order_id", "merchant_id", "total_cost").join(per_order, "order_id")
    out = joined.groupBy("merchant_id").agg(
        F.sum(F.col("total_cost") * (F.lit(1) if corrected else F.col("item_rows"))).alias("total_sales"),
        F.sum("quantity_sum").alias("products_count"),
        F.count("order_id").alias("total_orders"),
    )
    return (
        out.filter(F.col("total_orders") > F.lit(more_than))
        .select(
            "merchant_id",
            F.round("total_sales", 2).cast("decimal(28,2)").alias("total_sales"),
            F.col("products_count").cast("bigint").alias("products_count"),
            "total_orders",
        )
        .orderBy(F.col("total_orders").desc(), F.col("merchant_id"))
    )


MERCHANT_SALES_SQL = """
SELECT o.merchant_id,
       CAST(round(sum(o.total_cost), 2) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(i.quantity) AS BIGINT) AS products_count,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM print_orders o JOIN print_items i ON o.order_id = i.order_id
GROUP BY o.merchant_id
HAVING count(DISTINCT o.order_id) > 5
"""


def merchant_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return merchant_sales(
        read_table(spark, data_dir, "print_orders"), read_table(spark, data_dir, "print_items")
    )


def top_merchants_per_month(
    print_orders: DataFrame, n: int = 10, start_date: object = None, end_date: object = None
) -> DataFrame:
    """Per month, merchants ranked by summed cost (NULL first), top ``n`` with ties."""
    orders = _date_range(print_orders, "order_dt", start_date, end_date)
    per_merchant = orders.groupBy(month_start("order_dt").alias("month_"), "merchant_id").agg(
        F.count("order_id").alias("orders_count"),
        F.sum("total_cost").cast("decimal(28,2)").alias("total_value"),
    )
    ranked = top_n_per_group(per_merchant, ["month_"], [F.col("total_value").desc_nulls_first()], n)
    return ranked.withColumn("rank_", F.col("rank_").cast("int"))


TOP_MERCHANTS_PER_MONTH_SQL = """
SELECT * FROM (
  SELECT month_, merchant_id, orders_count, total_value,
         CAST(rank() OVER (PARTITION BY month_ ORDER BY total_value DESC NULLS FIRST) AS INTEGER) AS rank_
  FROM (
    SELECT CAST(date_trunc('month', order_dt) AS DATE) AS month_, merchant_id,
           CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count,
           CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_value
    FROM print_orders GROUP BY 1, 2) m) r
WHERE rank_ <= 10
"""


def top_merchants_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return top_merchants_per_month(read_table(spark, data_dir, "print_orders"))


def merchant_cumulative_sales(print_orders: DataFrame) -> DataFrame:
    """Per merchant and month with orders: the month's sales and the running total."""
    monthly = print_orders.groupBy("merchant_id", month_start("order_dt").alias("month_")).agg(
        F.count("order_id").alias("orders_count"),
        F.coalesce(F.sum("total_cost"), F.lit(Decimal("0.00"))).cast("decimal(28,2)").alias("month_sales"),
    )
    w = Window.partitionBy("merchant_id").orderBy("month_").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn(
        "cumulative_sales", F.sum("month_sales").over(w).cast("decimal(38,2)")
    )


MERCHANT_CUMULATIVE_SALES_SQL = """
SELECT merchant_id, month_, orders_count, month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY merchant_id ORDER BY month_) AS DECIMAL(38,2)) AS cumulative_sales
FROM (
  SELECT merchant_id, CAST(date_trunc('month', order_dt) AS DATE) AS month_,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count,
         CAST(coalesce(sum(total_cost), 0) AS DECIMAL(28,2)) AS month_sales
  FROM print_orders GROUP BY 1, 2) m
"""


def merchant_cumulative_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return merchant_cumulative_sales(read_table(spark, data_dir, "print_orders"))


# --------------------------------------------------------------------------- merchants


def _merchant_months(print_orders: DataFrame) -> DataFrame:
    return print_orders.groupBy("merchant_id", month_start("order_dt").alias("month_")).agg(
        F.count("order_id").alias("orders_count")
    )


def merchant_month_over_month(print_orders: DataFrame) -> DataFrame:
    """Each merchant's monthly orders beside the previous calendar month's."""
    monthly = _merchant_months(print_orders)
    prev = monthly.select(
        "merchant_id",
        F.add_months(F.col("month_"), 1).alias("month_"),
        F.col("orders_count").alias("prev_orders_count"),
    )
    out = monthly.join(prev, ["merchant_id", "month_"], "left")
    change = F.lit(100.0) * (F.col("orders_count") - F.col("prev_orders_count")) / F.col("prev_orders_count")
    return out.withColumn("change_pct", change.cast("double"))


MERCHANT_MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT merchant_id, CAST(date_trunc('month', order_dt) AS DATE) AS month_,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count
  FROM print_orders GROUP BY 1, 2)
SELECT a.merchant_id, a.month_, a.orders_count, b.orders_count AS prev_orders_count,
       100.0 * (a.orders_count - b.orders_count) / b.orders_count AS change_pct
FROM m a LEFT JOIN m b
  ON a.merchant_id = b.merchant_id AND b.month_ = CAST(a.month_ - INTERVAL 1 MONTH AS DATE)
"""


def merchant_month_over_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return merchant_month_over_month(read_table(spark, data_dir, "print_orders"))


def order_merchant_context(print_orders: DataFrame) -> DataFrame:
    """Every order with the merchant's tenure and its standing in the previous month.

    The previous month's rank (by orders, ties share a rank) and primary
    channel (most orders, NULL counted as a channel, smallest id on ties,
    NULL last) both come from one count of the orders per merchant, month and
    channel, and are attached to the orders by the shifted month.  The rank comes from a histogram of
    order counts per month, so a month with many merchants is never sorted
    in one task.
    """
    channels = print_orders.groupBy(
        "merchant_id", month_start("order_dt").alias("month_"), "sales_channel_type_id"
    ).agg(F.count("order_id").alias("orders_count"))
    monthly = channels.groupBy("merchant_id", "month_").agg(
        F.sum("orders_count").alias("orders_count"),
        most_frequent("sales_channel_type_id", "orders_count").alias("prev_month_primary_channel"),
    )
    metrics = rank_desc(monthly, ["month_"], "orders_count", "prev_month_merchant_rank").drop("orders_count")
    facts = print_orders.select(
        "order_id",
        "merchant_id",
        "order_dt",
        calendar_age("merchant_registered_dt", "order_dt").alias("merchant_active_for"),
    )
    out = attach_prior_period(facts, metrics, ["merchant_id"], "order_dt")
    return out.select(
        "order_id",
        "merchant_id",
        "merchant_active_for",
        F.col("prev_month_merchant_rank").cast("int"),
        F.col("prev_month_primary_channel").cast("int"),
    )


ORDER_MERCHANT_CONTEXT_SQL = """
WITH o AS (SELECT *, CAST(date_trunc('month', order_dt) AS DATE) AS month_ FROM print_orders),
m AS (SELECT merchant_id, month_, count(*) AS n FROM o GROUP BY 1, 2),
r AS (SELECT merchant_id, month_, rank() OVER (PARTITION BY month_ ORDER BY n DESC) AS rnk FROM m),
c AS (SELECT merchant_id, month_, sales_channel_type_id AS ch,
             row_number() OVER (PARTITION BY merchant_id, month_
                                ORDER BY count(*) DESC, sales_channel_type_id ASC NULLS LAST) AS rn
      FROM o GROUP BY 1, 2, 3)
SELECT o.order_id, o.merchant_id,
       {'years': CAST(datepart('year', age(CAST(o.order_dt AS DATE), CAST(o.merchant_registered_dt AS DATE))) AS INTEGER),
        'months': CAST(datepart('month', age(CAST(o.order_dt AS DATE), CAST(o.merchant_registered_dt AS DATE))) AS INTEGER),
        'days': CAST(datepart('day', age(CAST(o.order_dt AS DATE), CAST(o.merchant_registered_dt AS DATE))) AS INTEGER)}
         AS merchant_active_for,
       CAST(r.rnk AS INTEGER) AS prev_month_merchant_rank, c.ch AS prev_month_primary_channel
FROM o
LEFT JOIN r ON r.merchant_id = o.merchant_id AND r.month_ = CAST(o.month_ - INTERVAL 1 MONTH AS DATE)
LEFT JOIN c ON c.merchant_id = o.merchant_id AND c.month_ = CAST(o.month_ - INTERVAL 1 MONTH AS DATE) AND c.rn = 1
"""


def order_merchant_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return order_merchant_context(read_table(spark, data_dir, "print_orders"))


def merchant_primary_channel(print_orders: DataFrame) -> DataFrame:
    """Each merchant's channel with the most orders (NULL counts; ties to the smallest id)."""
    counts = print_orders.groupBy("merchant_id", "sales_channel_type_id").agg(
        F.count("order_id").alias("channel_orders")
    )
    totals = counts.withColumn(
        "total_orders", F.sum("channel_orders").over(Window.partitionBy("merchant_id"))
    )
    best = first_per_group(
        totals,
        ["merchant_id"],
        [F.col("channel_orders").desc(), F.col("sales_channel_type_id").asc_nulls_last()],
    )
    return best.select(
        "merchant_id",
        F.col("sales_channel_type_id").alias("primary_channel"),
        "channel_orders",
        F.col("total_orders").cast("bigint"),
    )


MERCHANT_PRIMARY_CHANNEL_SQL = """
WITH c AS (
  SELECT merchant_id, sales_channel_type_id, CAST(count(DISTINCT order_id) AS BIGINT) AS n
  FROM print_orders GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, sales_channel_type_id ASC NULLS LAST) AS rn,
         CAST(sum(n) OVER (PARTITION BY merchant_id) AS BIGINT) AS total_orders
  FROM c)
SELECT merchant_id, sales_channel_type_id AS primary_channel, n AS channel_orders, total_orders
FROM r WHERE rn = 1
"""


def merchant_primary_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return merchant_primary_channel(read_table(spark, data_dir, "print_orders"))


def merchant_cohort_retention(print_orders: DataFrame) -> DataFrame:
    """Merchants by registration month, counted as active in each later month."""
    merchant_months = print_orders.groupBy("merchant_id", month_start("order_dt").alias("month_")).agg(
        F.min("merchant_registered_dt").alias("__reg")
    )
    cohort = F.min(month_start("__reg")).over(Window.partitionBy("merchant_id"))
    with_cohort = merchant_months.withColumn("cohort_month", cohort)
    months_since = (F.year("month_") - F.year("cohort_month")) * 12 + (
        F.month("month_") - F.month("cohort_month")
    )
    active = with_cohort.groupBy("cohort_month", months_since.cast("int").alias("months_since")).agg(
        F.count("merchant_id").alias("active_merchants")
    )
    sizes = (
        with_cohort.select("cohort_month", "merchant_id")
        .distinct()
        .groupBy("cohort_month")
        .agg(F.count("merchant_id").alias("cohort_size"))
    )
    return active.join(sizes, "cohort_month")


MERCHANT_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT merchant_id, CAST(date_trunc('month', min(merchant_registered_dt)) AS DATE) AS cohort_month
  FROM print_orders GROUP BY 1),
a AS (
  SELECT DISTINCT o.merchant_id, m.cohort_month, CAST(date_trunc('month', o.order_dt) AS DATE) AS month_
  FROM print_orders o JOIN m USING (merchant_id))
SELECT cohort_month,
       CAST((year(month_) - year(cohort_month)) * 12 + month(month_) - month(cohort_month) AS INTEGER) AS months_since,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS active_merchants,
       CAST(max(s.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN (SELECT cohort_month, count(*) AS cohort_size FROM m GROUP BY 1) s USING (cohort_month)
GROUP BY 1, 2
"""


def merchant_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return merchant_cohort_retention(read_table(spark, data_dir, "print_orders"))


def merchant_first_order_lag(print_orders: DataFrame) -> DataFrame:
    """Per merchant: registration, first and last order, days to first order, activity."""
    out = print_orders.groupBy("merchant_id").agg(
        F.min("merchant_registered_dt").alias("registered_at"),
        F.min("order_dt").alias("first_order_at"),
        F.max("order_dt").alias("last_order_at"),
        F.count("order_id").alias("orders_count"),
        F.count_distinct(month_start("order_dt")).alias("active_months"),
    )
    lag = F.datediff(F.to_date("first_order_at"), F.to_date("registered_at")).cast("int")
    return out.select(
        "merchant_id",
        "registered_at",
        "first_order_at",
        "last_order_at",
        lag.alias("days_to_first_order"),
        "orders_count",
        "active_months",
    )


MERCHANT_FIRST_ORDER_LAG_SQL = """
SELECT merchant_id, min(merchant_registered_dt) AS registered_at, min(order_dt) AS first_order_at,
       max(order_dt) AS last_order_at,
       CAST(CAST(min(order_dt) AS DATE) - CAST(min(merchant_registered_dt) AS DATE) AS INTEGER) AS days_to_first_order,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count,
       CAST(count(DISTINCT date_trunc('month', order_dt)) AS BIGINT) AS active_months
FROM print_orders GROUP BY 1
"""


def merchant_first_order_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return merchant_first_order_lag(read_table(spark, data_dir, "print_orders"))


# --------------------------------------------------------------------------- providers


def _provider_units(print_orders: DataFrame, print_items: DataFrame) -> DataFrame:
    """Distinct (provider, order) pairs of real providers, joined to their orders."""
    pairs = _valid_provider(print_items).select("print_provider_id", "order_id").distinct()
    return pairs.join(
        print_orders.select("order_id", "order_dt", "fulfilled_dt", "shipment_carrier"), "order_id"
    )


def _provider_orders(print_orders: DataFrame, print_items: DataFrame, how: str) -> DataFrame:
    """One row per real provider and order: the quantities of its items beside the columns of the order."""
    per_pair = _valid_provider(print_items).groupBy("print_provider_id", "order_id").agg(
        F.sum("quantity").alias("qty"),
        F.sum(F.when(F.col("reprint_flag").eqNullSafe(True), F.col("quantity"))).alias("reprint_qty"),
    )
    orders = print_orders.select("order_id", "order_dt", "fulfilled_dt", "shipment_carrier", F.lit(1).alias("known"))
    return per_pair.join(orders, "order_id", how)


def _scorecard(provider_orders: DataFrame, keys: list[str]) -> DataFrame:
    """Production hours, reprint percentage, carrier and last order time per ``keys``.

    Everything is summed per key and carrier first, so the joined orders are
    read once and the carrier is chosen among a few counts.
    """
    minutes = F.when(F.col("fulfilled_dt").isNotNull(), whole_minutes_between("order_dt", "fulfilled_dt"))
    per_carrier = provider_orders.groupBy(*keys, "shipment_carrier").agg(
        F.count("known").alias("orders_count"),
        F.sum(minutes).alias("minutes"),
        F.count(minutes).alias("fulfilled"),
        F.sum("qty").alias("qty"),
        F.sum("reprint_qty").alias("reprint_qty"),
        F.max("order_dt").alias("last_order_at"),
    )
    reprinted = F.coalesce(F.sum("reprint_qty"), F.lit(0)) * F.lit(100)
    return per_carrier.groupBy(*keys).agg(
        mean_hours(F.sum("minutes"), F.sum("fulfilled")).cast("decimal(20,2)").alias("avg_prod_time_hrs"),
        exact_ratio(reprinted, F.sum("qty")).cast("decimal(20,2)").alias("reprint_percent"),
        most_frequent("shipment_carrier", "orders_count", count_null=False).alias("primary_carrier"),
        F.max("last_order_at").alias("last_order_at"),
    )


def provider_scorecard(print_orders: DataFrame, print_items: DataFrame) -> DataFrame:
    """Per real provider: mean production hours, reprint percentage, primary carrier.

    Production time is averaged over distinct fulfilled (provider, order)
    pairs; the reprint share is over the provider's item rows (repeats
    count, items of unknown orders too); the carrier is the stored value with
    the most distinct orders, ties to the smallest string.
    """
    return _scorecard(_provider_orders(print_orders, print_items, "left"), ["print_provider_id"]).drop("last_order_at")


PROVIDER_SCORECARD_SQL = """
WITH i AS (SELECT * FROM print_items WHERE print_provider_id IS NOT NULL AND print_provider_id <> 0),
u AS (SELECT DISTINCT i.print_provider_id, o.order_id, o.order_dt, o.fulfilled_dt, o.shipment_carrier
      FROM i JOIN print_orders o USING (order_id)),
p AS (SELECT print_provider_id, sum(date_sub('minute', order_dt, fulfilled_dt)) AS s, count(*) AS c
      FROM u WHERE fulfilled_dt IS NOT NULL GROUP BY 1),
r AS (SELECT print_provider_id, coalesce(sum(CASE WHEN reprint_flag THEN quantity END), 0) AS f, sum(quantity) AS q
      FROM i GROUP BY 1),
k AS (SELECT print_provider_id, shipment_carrier,
             row_number() OVER (PARTITION BY print_provider_id ORDER BY count(*) DESC, shipment_carrier) AS rn
      FROM u WHERE shipment_carrier IS NOT NULL GROUP BY 1, 2)
SELECT r.print_provider_id,
       CAST(sign(p.s) * ((200 * abs(p.s) + 60 * p.c) // (120 * p.c)) / 100 AS DECIMAL(20,2)) AS avg_prod_time_hrs,
       CAST(CASE WHEN r.q = 0 OR r.q IS NULL THEN NULL ELSE ((20000 * r.f + r.q) // (2 * r.q)) / 100 END
            AS DECIMAL(20,2)) AS reprint_percent,
       k.shipment_carrier AS primary_carrier
FROM r LEFT JOIN p USING (print_provider_id)
LEFT JOIN k ON k.print_provider_id = r.print_provider_id AND k.rn = 1
"""


def provider_scorecard_job(
    spark: SparkSession, data_dir: str, target: str | None = None, table_name: str | None = None
) -> DataFrame:
    """Compute the scorecard and save it as a new table (failing if it exists).

    ``table_name`` registers the table in the session catalog as well; by
    default it is saved at a fresh path under the output root.
    """
    prepare(spark)
    if target is None and table_name is None:
        target = f"{fresh_run_dir(spark, 'provider_scorecard')}/provider_scorecard"
    card = provider_scorecard(
        read_table(spark, data_dir, "print_orders"), read_table(spark, data_dir, "print_items")
    )
    save_new_table(card, target, name=table_name)
    return spark.table(table_name) if table_name else spark.read.schema(card.schema).parquet(target)


def provider_monthly_scorecard(print_orders: DataFrame, print_items: DataFrame) -> DataFrame:
    """The provider scorecard per calendar month of the order, with the last order time."""
    units = _provider_orders(print_orders, print_items, "inner").withColumn("month_", month_start("order_dt"))
    return _scorecard(units, ["print_provider_id", "month_"])


PROVIDER_MONTHLY_SCORECARD_SQL = """
WITH j AS (SELECT i.*, o.order_dt, o.fulfilled_dt, o.shipment_carrier,
                  CAST(date_trunc('month', o.order_dt) AS DATE) AS month_
           FROM print_items i JOIN print_orders o USING (order_id)
           WHERE i.print_provider_id IS NOT NULL AND i.print_provider_id <> 0),
u AS (SELECT DISTINCT print_provider_id, month_, order_id, order_dt, fulfilled_dt, shipment_carrier FROM j),
p AS (SELECT print_provider_id, month_, sum(date_sub('minute', order_dt, fulfilled_dt)) AS s, count(*) AS c
      FROM u WHERE fulfilled_dt IS NOT NULL GROUP BY 1, 2),
r AS (SELECT print_provider_id, month_, coalesce(sum(CASE WHEN reprint_flag THEN quantity END), 0) AS f,
             sum(quantity) AS q, max(order_dt) AS last_order_at FROM j GROUP BY 1, 2),
k AS (SELECT print_provider_id, month_, shipment_carrier,
             row_number() OVER (PARTITION BY print_provider_id, month_ ORDER BY count(*) DESC, shipment_carrier) AS rn
      FROM u WHERE shipment_carrier IS NOT NULL GROUP BY 1, 2, 3)
SELECT r.print_provider_id, r.month_,
       CAST(sign(p.s) * ((200 * abs(p.s) + 60 * p.c) // (120 * p.c)) / 100 AS DECIMAL(20,2)) AS avg_prod_time_hrs,
       CAST(CASE WHEN r.q = 0 OR r.q IS NULL THEN NULL ELSE ((20000 * r.f + r.q) // (2 * r.q)) / 100 END
            AS DECIMAL(20,2)) AS reprint_percent,
       k.shipment_carrier AS primary_carrier, r.last_order_at
FROM r LEFT JOIN p USING (print_provider_id, month_)
LEFT JOIN k ON k.print_provider_id = r.print_provider_id AND k.month_ = r.month_ AND k.rn = 1
"""


def provider_monthly_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return provider_monthly_scorecard(
        read_table(spark, data_dir, "print_orders"), read_table(spark, data_dir, "print_items")
    )


def provider_monthly_reprint_rate(print_orders: DataFrame, print_items: DataFrame) -> DataFrame:
    """Reprint percentage of item quantity per real provider and month of the order.

    Quantities are summed per order and flag before the join.
    """
    per_order = (
        _valid_provider(print_items).groupBy("print_provider_id", "order_id", "reprint_flag").agg(F.sum("quantity").alias("qty"))
    )
    joined = per_order.join(print_orders.select("order_id", "order_dt"), "order_id")
    out = joined.groupBy("print_provider_id", month_start("order_dt").alias("month_")).agg(
        F.sum("qty").alias("quantity_total"), weighted_rate(F.col("reprint_flag"), F.col("qty")).alias("reprint_percent")
    )
    return out.select(
        "print_provider_id",
        "month_",
        F.col("quantity_total").cast("bigint"),
        F.col("reprint_percent").cast("decimal(20,2)"),
    )


PROVIDER_MONTHLY_REPRINT_RATE_SQL = """
SELECT i.print_provider_id, CAST(date_trunc('month', o.order_dt) AS DATE) AS month_,
       CAST(sum(i.quantity) AS BIGINT) AS quantity_total,
       CAST(CASE WHEN sum(i.quantity) = 0 OR sum(i.quantity) IS NULL THEN NULL
            ELSE round(CAST(100 * coalesce(sum(CASE WHEN i.reprint_flag THEN i.quantity END), 0) AS DECIMAL(38,10))
                       / sum(i.quantity), 2) END AS DECIMAL(20,2)) AS reprint_percent
FROM print_items i JOIN print_orders o ON i.order_id = o.order_id
WHERE i.print_provider_id IS NOT NULL AND i.print_provider_id <> 0
GROUP BY 1, 2
"""


def provider_monthly_reprint_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return provider_monthly_reprint_rate(
        read_table(spark, data_dir, "print_orders"), read_table(spark, data_dir, "print_items")
    )


def carrier_fulfilment_hours(print_orders: DataFrame) -> DataFrame:
    """Mean fulfilment hours per carrier (trimmed, lower-cased; NULL is its own carrier)."""
    minutes = whole_minutes_between("order_dt", "fulfilled_dt")
    out = (
        print_orders.filter(F.col("fulfilled_dt").isNotNull())
        .groupBy(F.lower(strip_space("shipment_carrier")).alias("carrier"))
        .agg(
            F.count("order_id").alias("orders_count"),
            mean_hours(F.sum(minutes), F.count(minutes)).alias("avg_hours"),
        )
    )
    return out.withColumn("avg_hours", F.col("avg_hours").cast("double"))


CARRIER_FULFILMENT_HOURS_SQL = """
WITH f AS (SELECT lower(trim(shipment_carrier)) AS carrier, date_sub('minute', order_dt, fulfilled_dt) AS m
           FROM print_orders WHERE fulfilled_dt IS NOT NULL)
SELECT carrier, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sign(sum(m)) * ((200 * abs(sum(m)) + 60 * count(*)) // (120 * count(*))) / 100 AS DOUBLE) AS avg_hours
FROM f GROUP BY 1
"""


def carrier_fulfilment_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return carrier_fulfilment_hours(read_table(spark, data_dir, "print_orders"))


# --------------------------------------------------------------------------- items


def order_cost_bands(print_orders: DataFrame, bands=COST_BANDS) -> DataFrame:
    """Orders counted into fixed cost bands (in cents) with each band's share.

    Orders outside every band (NULL, negative, fractional cents between
    bands) are left out of both counts.
    """
    cents = F.col("total_cost") * F.lit(100)
    banded = assign_bins(print_orders.select("total_cost"), cents, bands, "portfolio_bin")
    counts = banded.groupBy("portfolio_bin").agg(F.count(F.lit(1)).alias("users_count"))
    order = {label: i for i, (label, _, _) in enumerate(bands)}
    position = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return (
        share_of_total(counts, "users_count", "perc_of_all")
        .orderBy(position[F.col("portfolio_bin")])
    )


ORDER_COST_BANDS_SQL = """
WITH b AS (
  SELECT CASE WHEN total_cost * 100 BETWEEN 0 AND 5000 THEN '0-50'
              WHEN total_cost * 100 BETWEEN 5001 AND 10000 THEN '50-100'
              WHEN total_cost * 100 BETWEEN 10001 AND 20000 THEN '100-200'
              WHEN total_cost * 100 BETWEEN 20001 AND 50000 THEN '200-500'
              WHEN total_cost * 100 BETWEEN 50001 AND 10000000000 THEN '500+' END AS portfolio_bin
  FROM print_orders)
SELECT portfolio_bin, CAST(count(*) AS BIGINT) AS users_count,
       count(*) / (SELECT count(*) FROM b WHERE portfolio_bin IS NOT NULL) AS perc_of_all
FROM b WHERE portfolio_bin IS NOT NULL GROUP BY 1
"""


def order_cost_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return order_cost_bands(read_table(spark, data_dir, "print_orders"))


def order_items_nested(print_orders: DataFrame, print_items: DataFrame) -> DataFrame:
    """Each order with items, its item rows nested as a sorted array and counted.

    Items are nested per order first and then joined to the orders, so the
    join is one-to-one and items of unknown orders drop there.
    """
    nested = nest_records(
        print_items,
        ["order_id"],
        ["print_provider_id", "quantity", "reprint_flag"],
        "items",
        "items_count",
    )
    return print_orders.select("order_id", "merchant_id").join(nested, "order_id").select(
        "order_id", "merchant_id", "items_count", "items"
    )


def order_items_nested_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return order_items_nested(
        read_table(spark, data_dir, "print_orders"), read_table(spark, data_dir, "print_items")
    )


def orphan_order_items(print_items: DataFrame, print_orders: DataFrame) -> DataFrame:
    """Data check: item rows whose order does not exist, per order id."""
    per_order = print_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("quantity").cast("bigint").alias("quantity_total")
    )
    return per_order.join(print_orders.select("order_id"), "order_id", "left_anti")


ORPHAN_ORDER_ITEMS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS item_rows, CAST(sum(quantity) AS BIGINT) AS quantity_total
FROM print_items WHERE order_id NOT IN (SELECT order_id FROM print_orders)
GROUP BY 1
"""


def orphan_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return orphan_order_items(
        read_table(spark, data_dir, "print_items"), read_table(spark, data_dir, "print_orders")
    )


# --------------------------------------------------------------------------- approximate


def approx_distinct_merchants_monthly(print_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, HyperLogLog++ estimates of distinct merchants and orders.

    The sketches merge map-side, so only one small sketch per month and task
    is shuffled regardless of volume.
    """
    return print_orders.groupBy(month_start("order_dt").alias("month_")).agg(
        F.approx_count_distinct("merchant_id", rsd).alias("merchants_est"),
        F.approx_count_distinct("order_id", rsd).alias("orders_est"),
    )


def approx_distinct_merchants_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return approx_distinct_merchants_monthly(read_table(spark, data_dir, "print_orders"))


def approx_production_hours_quantiles(
    print_orders: DataFrame, print_items: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of fulfilment hours per provider.

    ``percentile_approx`` keeps a bounded quantile summary per provider and
    task; with ``accuracy`` 10000 the returned values lie within 0.01% of
    the unit count of the exact ranks.
    """
    units = _provider_units(print_orders, print_items).filter(F.col("fulfilled_dt").isNotNull())
    hours = seconds_between("order_dt", "fulfilled_dt") / F.lit(3600.0)
    return units.groupBy("print_provider_id").agg(
        F.count(F.lit(1)).alias("units_count"),
        F.percentile_approx(hours, 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx(hours, 0.9, accuracy).alias("p90_hours"),
    )


def approx_production_hours_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return approx_production_hours_quantiles(
        read_table(spark, data_dir, "print_orders"), read_table(spark, data_dir, "print_items")
    )


# --------------------------------------------------------------------------- loads


def validate_print_orders(print_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw orders into accepted rows and rejected rows with a reason.

    Rules: ``total_cost`` is NULL or not negative; ``fulfilled_dt`` is NULL or
    not before ``order_dt``.  Accepted rows get a cleaned carrier (trimmed,
    lower-cased, empty as NULL) and one row per ``order_id``: the latest
    ``order_dt``, ties to the largest ``total_cost``.
    """
    reason = (
        F.when(F.col("total_cost") < 0, F.lit("negative_total_cost"))
        .when(F.col("fulfilled_dt") < F.col("order_dt"), F.lit("fulfilled_before_order"))
    )
    tagged = print_orders.withColumn("reason", reason)
    rejected = tagged.filter(F.col("reason").isNotNull())
    passing = tagged.filter(F.col("reason").isNull()).drop("reason")
    # The kept row per order_id is the greatest (order_dt, total_cost, ...) record:
    # a hash aggregate that combines map-side, instead of sorting every order.
    others = [c for c in passing.columns if c not in ("order_id", "order_dt", "total_cost")]
    best = passing.groupBy("order_id").agg(F.max(F.struct("order_dt", "total_cost", *others)).alias("__r"))
    accepted = best.select("order_id", *[F.col(f"__r.{c}").alias(c) for c in passing.columns if c != "order_id"])
    accepted = accepted.select(*passing.columns).withColumn("shipment_carrier", clean_lower("shipment_carrier"))
    return accepted, rejected


def load_print_orders(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load raw order files into a validated table partitioned by order month.

    The files are checked against the declared schema first (a mismatch
    raises before anything is written).  Rejected rows go to
    ``<target>/quarantine`` with their reason; accepted rows to
    ``<target>/orders``, partitioned by ``order_month``.  Orders of earlier
    loads stay, an order that comes again replaces its row whatever its month
    was, and rerunning over the same files gives the same table.
    """
    prepare(spark)
    raw = read_table(spark, source_dir, "print_orders", strict=True)
    accepted, rejected = validate_print_orders(raw)
    write_quarantine(rejected, f"{target_dir}/quarantine")
    orders_path = f"{target_dir}/orders"
    by_month = accepted.withColumn("order_month", month_start("order_dt"))
    replace_rows(by_month, orders_path, "order_month", ["order_id"])
    return read_keyed(by_month, orders_path, ["order_id"]).select(*raw.columns)


LOAD_PRINT_ORDERS_SQL = """
SELECT order_id, merchant_id, total_cost, order_dt, fulfilled_dt, merchant_registered_dt, sales_channel_type_id,
       nullif(lower(trim(shipment_carrier)), '') AS shipment_carrier
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_dt DESC, total_cost DESC NULLS LAST) AS rn
      FROM print_orders
      WHERE (total_cost IS NULL OR total_cost >= 0) AND (fulfilled_dt IS NULL OR fulfilled_dt >= order_dt))
WHERE rn = 1
"""


def load_print_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_print_orders(spark, data_dir, fresh_run_dir(spark, "load_print_orders"))


#: Partitions of a new table of line items; a load rewrites those of the orders that it holds.
ITEM_BUCKETS = 64


def split_print_items(print_items: DataFrame, print_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items of known orders (provider 0 as NULL, repeats kept) and orphan items."""
    known = print_orders.select("order_id")
    accepted = print_items.join(known, "order_id", "left_semi").withColumn(
        "print_provider_id",
        F.when(F.col("print_provider_id") != 0, F.col("print_provider_id")),
    )
    orphans = print_items.join(known, "order_id", "left_anti")
    return accepted, orphans


def load_print_items(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load line items of known orders into ``<target>/items``; orphans to quarantine.

    Items have no key, so an order is the unit: one whose items come again
    gets them in place of its earlier ones, and all other orders keep theirs.
    """
    prepare(spark)
    items = read_table(spark, source_dir, "print_items", strict=True)
    orders = read_table(spark, source_dir, "print_orders")
    accepted, orphans = split_print_items(items, orders)
    write_quarantine(orphans, f"{target_dir}/quarantine", F.lit("unknown_order"))
    path = f"{target_dir}/items"
    dealt, bucket, _ = with_bucket(accepted, path, ["order_id"], ITEM_BUCKETS)
    replace_rows(dealt, path, bucket, ["order_id"])
    return read_keyed(dealt, path, ["order_id"]).select(*items.columns)


LOAD_PRINT_ITEMS_SQL = """
SELECT order_id, nullif(print_provider_id, 0) AS print_provider_id, quantity, reprint_flag
FROM print_items WHERE order_id IN (SELECT order_id FROM print_orders)
"""


def load_print_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_print_items(spark, data_dir, fresh_run_dir(spark, "load_print_items"))

