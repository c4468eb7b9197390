"""Attribution operators: credit sources with suppression, proportional shares,
weighted scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import distinct_rows, spread


def credit_events(
    primary: DataFrame,
    secondary: DataFrame,
    suppress_on: Sequence[str],
    suppressible: Column | None = None,
) -> DataFrame:
    """Union credit sources, dropping secondary credits already earned in ``primary``.

    A secondary row (only those where ``suppressible`` holds, all by default)
    is dropped when a primary row shares its ``suppress_on`` columns; rows
    with a NULL key never match.  The primary keys are reduced to a distinct
    set first and left-joined to the secondary rows with a flag, so the
    secondary source is read once.  Both sides are dealt over all shuffle
    partitions, so a task holds few of their rows.
    """
    may_drop, earned = "__suppressible", "__earned"
    keys = list(suppress_on)
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    earned_keys = distinct_rows(primary.filter(keyed).select(*keys)).withColumn(earned, F.lit(True))
    flag = F.lit(True) if suppressible is None else F.coalesce(suppressible, F.lit(False))
    kept = (
        spread(secondary.withColumn(may_drop, flag), *keys)
        .join(earned_keys, keys, "left")
        .filter(~F.col(may_drop) | F.col(earned).isNull())
        .select(*primary.columns)
    )
    return primary.unionByName(kept)


def allocate_proportionally(
    df: DataFrame,
    unit: Sequence[str],
    recipient: Sequence[str],
    weight: str,
    out: str = "share",
    amount: Column | None = None,
) -> DataFrame:
    """Share each unit's ``weight`` among recipients by their share of its rows.

    ``df`` holds one row per unit event with the unit's ``weight``, or rows
    already counted, with the count in ``amount``.  Rows are first counted
    per ``(unit, recipient)`` (a partial aggregate, so a unit with many rows
    does not reach the window raw); each count is divided by the unit's total
    and multiplied by the weight.
    """
    counts = df.groupBy(*unit, *recipient).agg(
        F.sum(F.lit(1) if amount is None else amount).alias("__n"), F.first(weight).alias(weight)
    )
    total = F.sum("__n").over(Window.partitionBy(*unit))
    return counts.withColumn(out, F.col("__n") / total * F.col(weight)).drop("__n")


def weighted_score(
    df: DataFrame,
    weights: DataFrame,
    keys: Sequence[str],
    category: str,
    amount: Column,
    out: str,
    weight_col: str = "score",
    weight_key: str = "task_type",
) -> DataFrame:
    """Sum ``amount`` x the category's weight per ``keys``.

    Amounts are summed per key and category first, then weighted; categories
    without a weight give NULL, which the final sum skips (NULL when all
    are).  Spark broadcasts the weights if they are small.
    """
    per_category = df.groupBy(*keys, category).agg(F.sum(amount).alias("__amount"))
    lookup = weights.select(F.col(weight_key).alias(category), F.col(weight_col).alias("__w"))
    weighted = per_category.join(lookup, category, "left")
    return weighted.groupBy(*keys).agg(F.sum(F.col("__amount") * F.col("__w")).alias(out))
