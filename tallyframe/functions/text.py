"""String column expressions used across the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_domains(email: Column | str, domains: Sequence[str]) -> Column:
    """``email`` with every occurrence of each listed domain string removed."""
    out = _c(email)
    for domain in domains:
        out = F.replace(out, F.lit(domain), F.lit(""))
    return out


def drop_suffix(s: Column | str, length: int) -> Column:
    """``s`` without its last ``length`` characters (empty when shorter)."""
    col = _c(s)
    return F.left(col, F.greatest(F.length(col) - F.lit(length), F.lit(0)))


def split_field(s: Column | str, separator: str, part: int) -> Column:
    """The ``part``-th field (1-based) of ``s`` split on the literal ``separator``.

    Empty when ``s`` has fewer fields, NULL when ``s`` is NULL.
    """
    if part == 0:
        raise ValueError("field numbers start at 1")
    return F.split_part(_c(s), F.lit(separator), F.lit(part))


# Characters treated as outer white space by the cleaning helpers.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(s: Column | str) -> Column:
    """``s`` without leading and trailing white space."""
    return F.btrim(_c(s), F.lit(WHITE_SPACE))


def normalised_code(s: Column | str) -> Column:
    """Code stripped of outer white space and upper-cased; empty becomes NULL."""
    v = F.upper(strip_space(s))
    return F.when(v != F.lit(""), v)


def clean_lower(s: Column | str) -> Column:
    """Text stripped of outer white space and lower-cased; empty becomes NULL."""
    v = F.lower(strip_space(s))
    return F.when(v != F.lit(""), v)


def whole_number(s: Column | str) -> Column:
    """``s`` read as a whole number (bigint); NULL when it is not one."""
    return _c(s).try_cast("bigint")


def decimal_number(s: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """``s`` read as a decimal number, surrounding spaces allowed; NULL when it is not one."""
    return strip_space(s).try_cast(f"decimal({precision},{scale})")


def starts_with(s: Column | str, prefix: str) -> Column:
    """True when ``s`` starts with ``prefix``; NULL for a NULL ``s``."""
    return F.startswith(_c(s), F.lit(prefix))
