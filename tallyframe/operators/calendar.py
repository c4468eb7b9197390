"""Calendar operators: prior-period lookups, date spines, forward fill, period grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import period_start, period_step


def attach_prior_period(
    facts: DataFrame,
    metrics: DataFrame,
    keys: Sequence[str],
    ts: str,
    *,
    period_col: str = "month_",
    months_back: int = 1,
) -> DataFrame:
    """Left-join the metrics of the calendar month before each fact's month.

    ``metrics`` holds one row per ``keys`` and ``period_col`` (a month start).
    Unlike ``lag``, a month without metrics gives NULL instead of jumping back
    to an older month.
    """
    bucket = "__prior_bucket"
    shifted = facts.withColumn(
        bucket, F.add_months(F.trunc(F.to_date(F.col(ts)), "month"), -months_back)
    )
    right = metrics.withColumnRenamed(period_col, bucket)
    return shifted.join(right, [*keys, bucket], "left").drop(bucket)


def date_spine(df: DataFrame, start: Column, end: Column, as_col: str = "date_") -> DataFrame:
    """Expand each row to one row per day from ``start`` to ``end``, both included.

    Rows with ``start`` after ``end`` produce nothing.  The expansion is a
    per-row generator: no join, no shuffle.
    """
    days = F.when(start <= end, F.sequence(start, end))
    return df.withColumn(as_col, F.explode(days))


def period_spine(
    df: DataFrame, start: Column, end: Column, period: str, as_col: str = "period_"
) -> DataFrame:
    """One row per period start touching ``[start, end]`` for each input row."""
    first = period_start(start, period)
    last = period_start(end, period)
    seq = F.when(first <= last, F.sequence(first, last, period_step(period)))
    return df.withColumn(as_col, F.explode(seq))


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    cols: Sequence[str],
    initial: object = None,
) -> DataFrame:
    """Replace NULLs in ``cols`` with the last non-NULL value within ``keys``.

    Values before the first non-NULL one become ``initial`` (NULL by default).
    One window spec is shared by every column, so Spark plans a single sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in cols:
        filled = F.last(F.col(c), ignorenulls=True).over(w)
        if initial is not None:
            filled = F.coalesce(filled, F.lit(initial))
        out = out.withColumn(c, filled)
    return out


def densify_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    period: str,
    start: object,
    end: object,
    entities: DataFrame | None = None,
) -> DataFrame:
    """Complete the ``keys`` x period grid between ``start`` and ``end``.

    Every distinct key of ``entities``, by default of ``df``, gets every
    period start; metrics of missing cells stay NULL.  The grid is generated per key with ``sequence`` rather than a
    cross join, and joined back on the full key.
    """
    entities = (df if entities is None else entities).select(*keys).distinct()
    grid = period_spine(entities, F.lit(start).cast("date"), F.lit(end).cast("date"), period, period_col)
    return grid.join(df, [*keys, period_col], "left")


def previous_in_time(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    bucket: str = "hour",
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``ts`` and ``tiebreak`` within ``keys``, ordered by both.

    Equivalent to ``lag`` over ``Window.partitionBy(keys).orderBy(ts,
    tiebreak)``, but the row window only spans one key and one time
    ``bucket`` (an hour by default), so a key holding a large share of all
    rows is spread over many tasks.  The first row of each bucket takes the
    last row of the key's previous non-empty bucket, found on a summary with
    one row per key and bucket.
    """
    b = "__bucket"
    rows = df.withColumn(b, F.date_trunc(bucket, F.col(ts)))
    point = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"))
    in_bucket = Window.partitionBy(*keys, b).orderBy(ts, tiebreak)
    rows = rows.withColumn("__prev", F.lag(point).over(in_bucket))
    last = rows.groupBy(*keys, b).agg(F.max(point).alias("__last"))
    carried = last.select(
        *keys, b, F.lag("__last").over(Window.partitionBy(*keys).orderBy(b)).alias("__carry")
    )
    firsts = rows.filter(F.col("__prev").isNull()).drop("__prev").join(carried, [*keys, b], "left")
    rest = rows.filter(F.col("__prev").isNotNull()).withColumnRenamed("__prev", "__carry")
    out = rest.unionByName(firsts)
    return out.select(
        *[c for c in df.columns],
        F.col("__carry.t").alias(f"{prefix}{ts}"),
        F.col("__carry.k").alias(f"{prefix}{tiebreak}"),
    )
