"""Exact quantiles per group without sorting a group."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Widths of the buckets in the refined histograms; values are whole numbers from 0 up, such as microseconds.
WIDTHS = (1 << 32, 1 << 16, 1)


def exact_quantile(df: DataFrame, keys: Sequence[str], value: str, share: float, out: str, widths: Sequence[int] = WIDTHS) -> DataFrame:
    """``keys`` and the smallest ``value`` that at least ``share`` of the key's values do not exceed.

    The values of each key are counted in wide buckets first; only those in
    the bucket that holds the wanted rank are counted again in narrower ones,
    down to single values.  Counts combine before they are shuffled and no
    histogram has more than some 65,000 buckets a key, so a key that holds
    most of the rows costs no more than any other.  ``df`` is read once for
    each width: pass stored rows.  ``value`` must be whole, not negative and
    not NULL; the last width must be 1.
    """
    keys = list(keys)
    wanted = F.greatest(F.ceil(F.lit(Decimal(str(share))) * F.sum("__n").over(Window.partitionBy(*keys))), F.lit(1)).cast("bigint")
    found = None
    for width in widths:
        bucket = F.expr(f"`{value}` div {width}")
        rows = df.select(*keys, value, bucket.alias("__bucket"))
        if found is not None:
            inside = F.expr(f"`{value}` div {last}") == F.col("__held")
            rows = rows.join(found, keys).filter(inside)
        more = [] if found is None else ["__rank"]
        counts = rows.groupBy(*keys, "__bucket", *more).agg(F.count(F.lit(1)).alias("__n"))
        before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
        ranked = counts.select(
            *keys, "__bucket", "__n", (wanted if found is None else F.col("__rank")).alias("__rank"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")
        )
        holds = (F.col("__rank") > F.col("__before")) & (F.col("__rank") <= F.col("__before") + F.col("__n"))
        found = ranked.filter(holds).select(*keys, F.col("__bucket").alias("__held"), (F.col("__rank") - F.col("__before")).alias("__rank"))
        last = width
    return found.select(*keys, F.col("__held").alias(out))
