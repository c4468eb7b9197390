"""Metric operators: turnaround means, weighted rates, bins, shares, first exposure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` of whole numbers, rounded half away from zero.

    Both sides are taken as ``decimal(20,0)`` so the quotient keeps 18 places
    before the single rounding step; no double arithmetic is involved.
    NULL when the denominator is 0 or NULL.
    """
    n = numerator.cast("decimal(20,0)")
    d = F.nullif(denominator, F.lit(0)).cast("decimal(20,0)")
    return F.round(n / d, scale)


def mean_hours(sum_minutes: Column, count: Column, scale: int = 2) -> Column:
    """Mean of whole minutes, as hours rounded half away from zero to ``scale`` places."""
    return exact_ratio(sum_minutes, count * F.lit(60), scale)


def weighted_rate(
    flag: Column, weight: Column, scale: int = 2, empty_as_zero: bool = True
) -> Column:
    """Aggregate: percent of ``weight`` on rows where ``flag`` is true.

    A NULL flag counts as false.  NULL when the total weight is 0 or NULL.
    """
    flagged = F.sum(F.when(flag.eqNullSafe(True), weight))
    if empty_as_zero:
        flagged = F.coalesce(flagged, F.lit(0))
    return exact_ratio(flagged * F.lit(100), F.sum(weight), scale)


def assign_bins(
    df: DataFrame, value: Column, bins: Sequence[tuple[str, object, object]], label_col: str
) -> DataFrame:
    """Label each row with the first ``(label, low, high)`` range holding ``value``.

    Bounds are inclusive.  Rows outside every range drop.  The ranges become
    one ``CASE`` expression, so binning stays inside whole-stage codegen
    without a join.
    """
    expr = None
    for label, low, high in bins:
        cond = value.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(label_col, expr).filter(F.col(label_col).isNotNull())


def share_of_total(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add each group's fraction of the summed ``count_col``.

    Meant for already aggregated input with few rows (one per bin or label);
    the total is taken over the whole, small, result.
    """
    total = F.sum(F.col(count_col)).over(Window.partitionBy())
    return counts.withColumn(share_col, F.col(count_col).cast("double") / total.cast("double"))


def first_exposure(
    df: DataFrame,
    entity: str,
    arm: Column,
    ts: str,
    *,
    arm_col: str = "arm",
    control_arm: int = 1,
) -> DataFrame:
    """First exposure date per non-NULL entity and non-zero, non-NULL arm.

    Arm ``control_arm`` is labelled ``Control`` and every other arm ``Test``.
    """
    base = (
        df.withColumn(arm_col, arm)
        .filter(F.col(entity).isNotNull() & F.col(arm_col).isNotNull() & (F.col(arm_col) != 0))
        .groupBy(entity, arm_col)
        .agg(F.to_date(F.min(ts)).alias("experiment_start"))
    )
    return base.withColumn(
        "experiment_group",
        F.when(F.col(arm_col) == F.lit(control_arm), F.lit("Control")).otherwise(F.lit("Test")),
    )
