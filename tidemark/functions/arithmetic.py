"""NULL-safe arithmetic and equal-width buckets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._cols import col


def _zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def safe_add(*fields: str | Column) -> Column:
    """Sum of the fields with NULL taken as 0; all NULL gives 0."""
    if not fields:
        raise ValueError("safe_add needs at least one field")
    return reduce(lambda a, b: a + b, [_zero_if_null(f) for f in fields])


def safe_subtract(*fields: str | Column) -> Column:
    """First field minus the others, NULL taken as 0."""
    if len(fields) < 1:
        raise ValueError("safe_subtract needs a list of fields")
    return reduce(lambda a, b: a - b, [_zero_if_null(f) for f in fields])


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Quotient, NULL when the divisor is 0 or NULL or the numerator is NULL."""
    return F.try_divide(col(numerator), col(denominator))


def width_bucket(value: str | Column, min_value, max_value, num_buckets: int) -> Column:
    """Equal-width bucket 1..n of ``value`` over [min, max), 0 below, n+1 from max up."""
    if num_buckets <= 0:
        raise ValueError("num_buckets must be positive")
    as_col = lambda v: v if isinstance(v, Column) else F.lit(v)
    return F.width_bucket(col(value), as_col(min_value), as_col(max_value), F.lit(num_buckets))
