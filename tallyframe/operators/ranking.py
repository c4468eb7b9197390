"""Ranking within groups: top N with ties, one row per key, dominant category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank_",
) -> DataFrame:
    """Rows whose ``rank()`` within ``keys`` by ``order`` is at most ``n``.

    Ties share a rank and leave gaps, so a group may return more than ``n``
    rows.  Comparing the rank against a literal lets Catalyst insert a
    ``WindowGroupLimit`` that prunes each partition before the window shuffle.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= F.lit(n))


def first_per_group(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first by ``order`` (make ``order`` total for a stable pick)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    rn = "__row_in_group"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def most_frequent(value: str, count: str, *, count_null: bool = True) -> Column:
    """Aggregate over counted values: the ``value`` with the largest ``count``, ties to the smallest.

    NULL comes after every other value of the same count, and is left out
    without ``count_null``.  Being an aggregate, it joins others in one pass.
    """
    best = F.struct(-F.col(count), F.col(value).isNull(), F.col(value).alias("value"))
    return F.min(best if count_null else F.when(F.col(value).isNotNull(), best))["value"]


def dominant_value(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    count_of: str,
    *,
    distinct: bool = True,
    count_col: str = "value_count",
) -> DataFrame:
    """Per key, the ``value`` with the most (distinct) ``count_of``.

    NULL counts as a value of its own; ties go to the smallest value, NULL after
    every other value.  Returns ``keys``, ``value`` and ``count_col``.  The
    counting is a partially aggregated ``groupBy``, so a hot key does not
    funnel its raw rows into one task.
    """
    counter = F.count_distinct(count_of) if distinct else F.count(count_of)
    counts = df.groupBy(*keys, value).agg(counter.alias(count_col))
    return counts.groupBy(*keys).agg(most_frequent(value, count_col).alias(value), F.max(count_col).alias(count_col))


def rank_desc(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``rank()`` of non-NULL ``value`` descending within ``keys``, without a row window.

    Equal values share a rank and leave gaps.  The rank of ``v`` is one plus
    the number of rows with a larger value, so it is computed from a
    histogram of values per key and joined back.  A ``rank()`` window would
    sort every row of a key in one task; the histogram holds one row per
    distinct value, which stays small for counts and similar measures even
    when a key (such as a calendar month) spans most of the data.
    """
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__rows"))
    above = (
        Window.partitionBy(*keys)
        .orderBy(F.col(value).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = hist.withColumn(
        out, (F.coalesce(F.sum("__rows").over(above), F.lit(0)) + F.lit(1)).cast("int")
    ).drop("__rows")
    return df.join(ranks, [*keys, value], "left")
