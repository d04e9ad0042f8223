"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they fuse into whole-stage generated code and are
safe under ANSI mode (no division by zero, no failing casts, no out-of-range array access).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional point and digits.  Used to guard every
# text-to-number cast so that inputs such as '1d' or '29,5' never parse.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]*)?$"
DIGITS_PATTERN = r"^[0-9]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_nan(c: str | Column) -> Column:
    """NaN becomes NULL (NaN would otherwise sort above every number and survive coalesce)."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def finite(c: str | Column) -> Column:
    """NULL for NaN and for +/- infinity, the value otherwise."""
    c = col_(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: str | Column, dtype: str) -> Column:
    """NULL, or NaN for a floating column."""
    c = col_(c)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def part(c: str | Column, index: int, sep: str = "/") -> Column:
    """The ``index``-th (1-based) ``sep``-separated part, NULL when absent; '' stays ''."""
    return F.get(F.split(col_(c), sep if sep not in ".$|()[]{}^?*+\\" else "\\" + sep), index - 1)


def before_first(c: str | Column, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when there is none)."""
    return F.substring_index(col_(c), sep, 1)


def whole_number(c: str | Column) -> Column:
    """A digits-only text read as a bigint, NULL otherwise."""
    c = col_(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def decimal_number(c: str | Column) -> Column:
    """A plain decimal text read as a double, NULL otherwise."""
    c = col_(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def first_char(c: str | Column) -> Column:
    """First character, NULL for NULL or empty text."""
    c = col_(c)
    return F.nullif(F.substring(c, 1, 1), F.lit(""))


def last_token(c: str | Column) -> Column:
    """The last run of non-white-space characters; NULL when there is none."""
    return F.nullif(F.regexp_extract(col_(c), r"(\S+)\s*$", 1), F.lit(""))


def first_nonblank_char(c: str | Column) -> Column:
    return F.nullif(F.regexp_extract(col_(c), r"^\s*(\S)", 1), F.lit(""))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 otherwise (NULL counts as false)."""
    return F.when(cond, 1).otherwise(0).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def row_total(cols: Sequence[str | Column]) -> Column:
    """Left-to-right sum that skips NULL (and NaN) values; all missing gives 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(no_nan(c), F.lit(0.0))
    return total


def right_closed_bins(c: str | Column, edges: Sequence[float], labels: Sequence[str],
                      include_lowest: bool = False) -> Column:
    """Label of the bin ``(e_i, e_i+1]`` holding the value; NULL outside every bin.

    ``include_lowest`` closes the first bin on the left as well.  Built as a ``when`` chain
    because ``Bucketizer`` bins are ``[lo, hi)``.
    """
    c = col_(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower = (c >= F.lit(lo)) if (include_lowest and i == 0) else (c > F.lit(lo))
        cond = lower & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bool_text(c: str | Column) -> Column:
    """Cast to text, booleans as 'true'/'false'."""
    return col_(c).cast("string")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))
