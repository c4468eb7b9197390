"""Text operators: regex matches as rows, pattern filters, rule-based labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_matches(
    df: DataFrame, col: str, pattern: str, out: str, group: int = 0
) -> DataFrame:
    """One row per non-overlapping regex match in ``col``; rows without one drop.

    ``group`` selects the capture group returned for each match.
    """
    matches = F.regexp_extract_all(F.col(col), F.lit(pattern), group)
    return df.withColumn(out, F.explode(matches))


def filter_by_patterns(
    df: DataFrame, col: str, require: str, forbid: str | None = None
) -> DataFrame:
    """Rows whose ``col`` matches ``require`` and (when given) does not match ``forbid``."""
    cond = F.col(col).rlike(require)
    if forbid is not None:
        cond = cond & ~F.col(col).rlike(forbid)
    return df.filter(cond)


def first_match(col: str, pattern: str) -> Column:
    """The first substring of ``col`` matching ``pattern``; NULL when none."""
    return F.regexp_substr(F.col(col), F.lit(pattern))


def classify_by_rules(
    df: DataFrame, col: Column, rules: Sequence[tuple[str, Sequence[str]]], out: str
) -> DataFrame:
    """Label rows by the first rule with a matching case-insensitive LIKE pattern.

    ``rules`` is an ordered list of ``(label, patterns)``; a rule matches when
    any of its patterns does.  Rows that match no rule (NULL text included)
    drop.  The rules become one ``CASE`` expression evaluated in codegen.
    """
    expr = None
    for label, patterns in rules:
        cond = None
        for p in patterns:
            one = col.ilike(p)
            cond = one if cond is None else (cond | one)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(out, expr).filter(F.col(out).isNotNull())
