"""Merchants that are about to stop ordering."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import day_of
from tallyframe.session import checkpoint_dir, prepare
from tallyframe.sources.tables import read_table

#: From how many earlier stretches of time the chances are learned.
LESSONS = 4
#: A group's share counts as if this many more merchants had done as the wider group did.
PRIOR = 5.0


def merchant_stop_risk(print_orders: DataFrame, as_of: date | str = date(2024, 10, 1), days: int = 90) -> DataFrame:
    """The chance that a merchant places no order in the ``days`` from ``as_of`` on, learned from earlier behaviour.

    Merchants are looked at on ``as_of`` and on :data:`LESSONS` earlier days,
    ``days`` apart, whose outcome is known by ``as_of``.  On each day they
    are grouped by how many orders their pace so far suggests for the coming
    stretch, and by how long they have been quiet, both on a doubling scale.
    The chance is the share of a group that stopped before, drawn towards
    that of all merchants of the same pace, and of all merchants, where the
    group is small.  Orders from ``as_of`` on play no part.  Shares come
    from whole numbers, so every run gives the same chances.
    """
    as_of = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    checkpoint_dir(print_orders.sparkSession)
    views = [as_of - timedelta(days=days * k) for k in range(LESSONS + 1)]
    past = print_orders.filter(F.col("order_dt") < F.lit(as_of).cast("timestamp_ntz"))
    per_day = past.groupBy("merchant_id", day_of("order_dt").alias("day")).agg(F.count("order_id").alias("orders"), F.max("order_dt").alias("last"))
    age = F.date_diff("view", "day")
    known = age > 0
    merchants = (
        per_day.select("*", F.explode(F.array(*map(F.lit, views))).alias("view"))
        .filter(age > -days)
        .groupBy("view", "merchant_id")
        .agg(
            F.sum(F.when(known, F.col("orders"))).alias("orders"),
            F.max(F.when(known, F.col("last"))).alias("last"),
            F.min(F.when(known, age)).alias("quiet"),
            F.max(age).alias("tenure"),
            (F.min(age) > 0).alias("stopped"),
        )
        .filter(F.col("orders").isNotNull())
    )
    expected = F.col("orders") * days / (F.col("tenure") + days)
    groups = {"pace": F.floor(2 * F.log2(expected)), "silence": F.floor(F.log2("quiet"))}
    merchants = merchants.withColumns(groups).checkpoint(eager=True)

    lesson = F.col("view") < F.lit(as_of)
    counts = merchants.groupBy("pace", "silence").agg(F.count_if(lesson).alias("n"), F.count_if(lesson & F.col("stopped")).alias("gone"))
    pace, everyone = Window.partitionBy("pace"), Window.partitionBy()  # a few hundred groups in all
    overall = F.coalesce(F.try_divide(F.sum("gone").over(everyone), F.sum("n").over(everyone)), F.lit(0.5))
    of_pace = (F.sum("gone").over(pace) + PRIOR * overall) / (F.sum("n").over(pace) + PRIOR)
    chances = counts.select("pace", "silence", "gone", "n", of_pace.alias("wider")).select(
        "pace", "silence", ((F.col("gone") + 2 * PRIOR * F.col("wider")) / (F.col("n") + 2 * PRIOR)).alias("stop_probability")
    )
    return (
        merchants.filter(~lesson)
        .join(chances, ["pace", "silence"])
        .select("merchant_id", F.col("orders").alias("orders_count"), F.col("last").alias("last_order_at"), "stop_probability")
    )


def merchant_stop_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return merchant_stop_risk(read_table(spark, data_dir, "print_orders"))
