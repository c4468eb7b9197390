"""Working-time operators: shift hours with overnight carry, midnight splits,
overlap removal, interval unions and capped deductions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import minutes_between
from tallyframe.session import spread


def code_lookup(code: Column, table: Mapping[str, Decimal], default: Decimal, dtype: str) -> Column:
    """Map ``code`` through a small literal table; unknown codes (and NULL) give ``default``."""
    expr = None
    for value in sorted(set(table.values())):
        codes = sorted(k for k, v in table.items() if v == value)
        cond = code.isin(*codes)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default).cast(dtype)
    return expr.otherwise(F.lit(default)).cast(dtype)


def hours_with_carry(
    roster: DataFrame,
    entity: str,
    date: str,
    code: Column,
    same_day: Mapping[str, Decimal],
    carry: Mapping[str, Decimal],
    dtype: str = "decimal(3,1)",
) -> DataFrame:
    """Each roster row's hours: its code's same-day hours plus the previous day's carry.

    A row meets every row of the same ``entity`` on the previous day (one
    output row per pair, or the row alone when there is none); codes map
    through the small literal tables, unknown codes giving 0.  The previous
    day is found by an equi-join on the entity and the shifted date, with
    both sides dealt by these over all shuffle partitions.
    """
    zero = Decimal("0")
    today = roster.withColumn("__same", code_lookup(code, same_day, zero, dtype))
    yesterday = roster.select(
        F.date_add(F.col(date), 1).alias(date), F.col(entity), code_lookup(code, carry, zero, dtype).alias("__carry")
    )
    joined = spread(today, date, entity).join(spread(yesterday, date, entity), [date, entity], "left")
    hours = (F.col("__same") + F.coalesce(F.col("__carry"), F.lit(zero))).cast(dtype)
    return joined.withColumn("hours", hours).drop("__same", "__carry")


def split_at_midnight(
    df: DataFrame,
    start: str,
    end: str,
    *,
    date_col: str = "date_",
    piece_start: str = "piece_start",
    piece_end: str = "piece_end",
) -> DataFrame:
    """Cut each ``[start, end)`` interval into one piece per calendar day it touches.

    A piece spans the later of ``start`` and that day's midnight to the earlier
    of ``end`` and the next midnight; zero-length pieces (an interval ending
    exactly at midnight) are not emitted.  Adds ``was_split`` (more than one
    piece).  Intervals with ``end <= start`` produce nothing.  The cut is a
    per-row generator, so it never shuffles.
    """
    s, e = F.col(start), F.col(end)
    first_day, last_day = F.to_date(s), F.to_date(e)
    days = F.when(e > s, F.sequence(first_day, last_day))
    midnight = F.col(date_col).cast("timestamp_ntz")
    next_midnight = F.date_add(F.col(date_col), 1).cast("timestamp_ntz")
    pieces = (
        df.withColumn(date_col, F.explode(days))
        .withColumn(piece_start, F.greatest(s, midnight))
        .withColumn(piece_end, F.least(e, next_midnight))
        .filter(F.col(piece_end) > F.col(piece_start))
    )
    # An interval has several pieces exactly when its open end lies past the
    # first midnight after its start.
    split = e > F.date_add(first_day, 1).cast("timestamp_ntz")
    return pieces.withColumn("was_split", split)


def remove_overlap(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreak: Sequence[Column] = (),
    out: str = "credited_minutes",
) -> DataFrame:
    """Credit each interval only with time no earlier interval of its key covers.

    Intervals of one key are ordered by start, then end descending, then
    ``tiebreak``.  Each one is credited from the later of its start and the
    latest end among all earlier intervals, to its own end, at least 0.  The
    credits of a key sum to the length of the union of its intervals, and
    overlapping time goes to the first interval.  Partition ``keys`` should be
    fine-grained (a person and a day) so one sort never holds a hot entity.
    """
    order = [F.col(start).asc(), F.col(end).desc(), *tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max(F.col(end)).over(w)
    from_ts = F.when(covered.isNull(), F.col(start)).otherwise(F.greatest(F.col(start), covered))
    minutes = minutes_between(from_ts, F.col(end))
    return df.withColumn(out, F.greatest(minutes, F.lit(0.0)))


def union_minutes(
    df: DataFrame, keys: Sequence[str], start: str, end: str, out: str = "busy_minutes"
) -> DataFrame:
    """Per key, minutes covered by at least one interval, overlaps counted once."""
    credited = remove_overlap(df, keys, start, end, out="__credited")
    return credited.groupBy(*keys).agg(F.sum("__credited").alias(out))


def deduct_capped(capacity: Column, deduction: Column, cap: Decimal) -> Column:
    """``capacity`` less ``deduction`` capped at ``cap``, deducted only from positive capacity.

    A missing deduction counts as 0 before the cap is applied.
    """
    capped = F.least(F.coalesce(deduction, F.lit(0)), F.lit(cap))
    return capacity - F.when(capacity > 0, capped).otherwise(F.lit(0))
