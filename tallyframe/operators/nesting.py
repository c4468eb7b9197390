"""Nesting child rows into per-parent arrays of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_records(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    array_col: str,
    count_col: str | None = None,
    *,
    as_json: bool = False,
) -> DataFrame:
    """One row per key with its child rows as a sorted array of records.

    Records are ``struct(*fields)``, repeats kept, sorted ascending by all
    fields in order with NULL first, so the array does not depend on row
    order.  ``count_col`` (when given) counts the child rows.  With
    ``as_json`` the array is rendered as a JSON string, NULL fields kept.

    The collect runs as a partial aggregate; the largest array is one key's
    children, so keys must be entities whose fan-out is bounded (an order's
    items, a user's alerts).
    """
    aggs = [F.sort_array(F.collect_list(F.struct(*fields))).alias(array_col)]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    if as_json:
        out = out.withColumn(array_col, F.to_json(F.col(array_col), {"ignoreNullFields": "false"}))
    return out
