"""Generic data checks.  Each returns the offending rows (empty means pass).

Checks that compare two tables count each side with one grouping and align
the counts with one join; set differences use a tagged union and a single
grouping rather than two anti joins.  Ordered checks use the skew-safe
neighbour operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import ntz_literal
from tidemark.operators.windows import neighbor


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Whole rows whose value lies outside the optional bounds; NULL passes."""
    c = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= _lit(min_value)) if inclusive else (c > _lit(min_value)))
    if max_value is not None:
        ok = ok & ((c <= _lit(max_value)) if inclusive else (c < _lit(max_value)))
    return df.where(~ok)


def at_least_one(df: DataFrame, column: str, group_by: list[str] = ()) -> DataFrame:
    """Groups where ``column`` has no non-NULL value, with ``n_filled`` = 0.

    Ungrouped, an empty table or an all-NULL column gives one row.
    """
    if not group_by:
        # Ungrouped, one non-NULL value settles it: stop each scan task at the first one.
        found = df.select(column).where(F.col(column).isNotNull()).limit(1)
        counted = found.agg(F.count(F.lit(1)).alias("n_filled"))
    else:
        counted = df.groupBy(*group_by).agg(F.count(column).alias("n_filled"))
    return counted.where(F.col("n_filled") == 0).select(*group_by, F.col("n_filled").cast("bigint"))


def cardinality_equality(a: DataFrame, column_a: str, b: DataFrame, column_b: str) -> DataFrame:
    """``(side, value, num_rows)`` pairs present on one side only.

    Each side is counted per value (NULL is a value); one null-safe full
    outer join on the value then finds the values whose counts differ.
    """
    ca = a.groupBy(F.col(column_a).alias("value")).agg(F.count(F.lit(1)).alias("n_a"))
    cb = b.groupBy(F.col(column_b).alias("value_b")).agg(F.count(F.lit(1)).alias("n_b"))
    joined = ca.join(cb, ca["value"].eqNullSafe(cb["value_b"]), "full")
    differ = joined.where(~F.col("n_a").eqNullSafe(F.col("n_b")))
    rows = F.array(
        F.struct(F.lit("a").alias("side"), F.col("value").alias("value"), F.col("n_a").alias("num_rows")),
        F.struct(F.lit("b").alias("side"), F.col("value_b").alias("value"), F.col("n_b").alias("num_rows")),
    )
    return differ.select(F.inline(rows)).where(F.col("num_rows").isNotNull())


def _grouped_counts(a: DataFrame, b: DataFrame, group_by: list[str]) -> DataFrame:
    ca = a.groupBy(*group_by).agg(F.count(F.lit(1)).alias("count_a"))
    cb = b.groupBy(*[F.col(g).alias(f"__b_{g}") for g in group_by]).agg(F.count(F.lit(1)).alias("count_b"))
    if not group_by:
        # Two one-row counts side by side: a union and one aggregate, no join.
        both = ca.select("count_a", F.lit(None).cast("bigint").alias("count_b")).unionByName(
            cb.select(F.lit(None).cast("bigint").alias("count_a"), "count_b"))
        return both.agg(F.max("count_a").alias("count_a"), F.max("count_b").alias("count_b"))
    cond = [ca[g] == cb[f"__b_{g}"] for g in group_by]  # NULL keys never match
    joined = ca.join(cb, cond, "full")
    return joined.select(*[F.coalesce(F.col(g), F.col(f"__b_{g}")).alias(g) for g in group_by],
                         "count_a", "count_b")


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: list[str] = ()) -> DataFrame:
    """Every group of either side with ``count_a``, ``count_b`` and ``diff_count``.

    A group missing on one side has a NULL count and difference.  The check
    fails by ``sum(diff_count)`` (see ``failures``).
    """
    counts = _grouped_counts(a, b, list(group_by))
    return counts.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def fewer_rows_than(a: DataFrame, b: DataFrame, group_by: list[str] = ()) -> DataFrame:
    """Every group with ``row_count_delta``: the excess of a over b, 1 when equal, else 0."""
    counts = _grouped_counts(a, b, list(group_by))
    ca, cb = F.col("count_a"), F.col("count_b")
    delta = F.when(ca > cb, ca - cb).when(ca == cb, F.lit(1)).when(ca < cb, F.lit(0))
    return counts.withColumn("row_count_delta", delta.cast("bigint"))


def failures(check: DataFrame, column: str) -> DataFrame:
    """One-row failure count of a count-style check: the sum of ``column``."""
    return check.agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias("failures"))


def equality(a: DataFrame, b: DataFrame, compare_columns: list[str] | None = None,
             exclude_columns: list[str] | None = None, precision: int | None = None) -> DataFrame:
    """Symmetric set difference of two tables: ``which_diff`` then the columns.

    NULLs compare equal and multiplicity is ignored.  ``precision`` rounds
    float and decimal columns first.  Runs as one tagged union and one
    grouping.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        exclude = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in a.columns if c.lower() not in exclude]
        other = [c for c in b.columns if c.lower() not in exclude]
        if {c.lower() for c in cols} != {c.lower() for c in other}:
            raise ValueError("the tables have different columns; pass compare_columns")

    def prep(df: DataFrame, tag: str) -> DataFrame:
        out = []
        types = {f.name.lower(): f.dataType for f in df.schema.fields}
        for c in cols:
            col = F.col(c)
            if precision is not None and isinstance(types.get(c.lower()), (T.FloatType, T.DoubleType, T.DecimalType)):
                col = F.round(col, precision)
            out.append(col.alias(c))
        return df.select(*out, F.lit(tag).alias("__side"))

    tagged = prep(a, "a").unionByName(prep(b, "b"))
    sides = tagged.groupBy(*cols).agg(
        F.max((F.col("__side") == "a").cast("int")).alias("__in_a"),
        F.max((F.col("__side") == "b").cast("int")).alias("__in_b"),
    )
    return sides.where(F.col("__in_a") != F.col("__in_b")).select(
        F.when(F.col("__in_a") == 1, "a_minus_b").otherwise("b_minus_a").alias("which_diff"), *cols)


def equality_failures() -> Column:
    """Aggregate over ``equality``'s rows: their number, and by how much one side has more of them."""
    sides = [F.count_if(F.col("which_diff") == side) for side in ("a_minus_b", "b_minus_a")]
    return F.count(F.lit(1)) + F.abs(sides[0] - sides[1])


def expression_is_true(df: DataFrame, expression: str, column_name: str | None = None) -> DataFrame:
    """Whole rows where the expression is false; NULL passes."""
    expr = f"{column_name} {expression}" if column_name else expression
    return df.where(~F.expr(f"({expr})"))


_GAP_RULES = {"allowed": "<=", "not_allowed": "=", "required": "<"}


def mutually_exclusive_ranges(df: DataFrame, lower_bound: str, upper_bound: str,
                              partition_by: list[str] = (), gaps: str = "allowed",
                              zero_length_range_allowed: bool = False,
                              bucket: Column | None = None) -> DataFrame:
    """Ranges that are invalid or collide with the next range of their partition.

    Bounds are columns or SQL expressions, such as ``coalesce(valid_to, ...)``
    for ranges without an end.  Rows are ordered by lower then upper bound.  A range needs
    ``lower < upper`` (``<=`` when zero length is allowed) and, unless it is
    the last, ``upper`` ``<=``, ``=`` or ``<`` the next lower bound for gaps
    ``allowed``, ``not_allowed`` or ``required``.  NULL bounds fail.
    Returns the partition columns, both bounds, the next lower bound, the
    last-row flag and the two rule results.
    """
    if gaps not in _GAP_RULES:
        raise ValueError(f"gaps must be one of {sorted(_GAP_RULES)}")
    lo, hi = F.expr(lower_bound), F.expr(upper_bound)
    base = df.select(*partition_by, lo.alias("lower_bound"), hi.alias("upper_bound"))
    with_next = neighbor(
        base, list(partition_by), ["lower_bound", "upper_bound"],
        "lower_bound", "next_lower_bound", direction="next", bucket=bucket, last_flag="is_last_record", nulls_last=True,
    )
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    nxt = F.col("next_lower_bound")
    size_ok = (lower <= upper) if zero_length_range_allowed else (lower < upper)
    gap_ok = {"<=": upper <= nxt, "=": upper == nxt, "<": upper < nxt}[_GAP_RULES[gaps]]
    checked = with_next.select(
        "*",
        F.coalesce(size_ok, F.lit(False)).alias("lower_bound_ok"),
        F.coalesce(gap_ok, F.col("is_last_record"), F.lit(False)).alias("upper_bound_ok"),
    )
    return checked.where(~(F.col("lower_bound_ok") & F.col("upper_bound_ok")))


def not_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Each forbidden value that occurs, once, as ``value_field``."""
    return df.where(F.col(column).isin(*values)).select(F.col(column).alias("value_field")).distinct()


def not_constant(df: DataFrame, column: str, group_by: list[str] = ()) -> DataFrame:
    """Groups with exactly one distinct non-NULL value (``min == max``, no distinct shuffle)."""
    c = F.col(column)
    agg = df.groupBy(*group_by).agg(
        F.min(c).alias("__lo"), F.max(c).alias("__hi"))
    return agg.where(F.col("__lo") == F.col("__hi")).select(*group_by, F.lit(1).cast("bigint").alias("filler_column_count"))


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Values equal to ``''`` (after trimming blanks if asked); NULL passes."""
    c = F.col(column)
    probe = F.trim(c) if trim_whitespace else c
    return df.where(probe == F.lit("")).select(c)


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: list[str] = ()) -> DataFrame:
    """Groups whose non-NULL share lies outside ``[at_least, at_most]``."""
    share = F.try_divide(F.count(column), F.count(F.lit(1))).cast("double")
    agg = df.groupBy(*group_by).agg(share.alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return agg.where((p < F.lit(at_least)) | (p > F.lit(at_most))).select(*group_by, p)


def recency(df: DataFrame, field: str, datepart: str, interval: int, as_of: dt.datetime | None = None,
            ignore_time_component: bool = False, group_by: list[str] = ()) -> DataFrame:
    """Groups whose latest ``field`` is before ``as_of`` minus the interval.

    Returns ``(*group_by, most_recent, threshold)``.  With
    ``ignore_time_component`` dates are compared.  Empty or all-NULL
    groups pass.
    """
    now = ntz_literal(as_of) if as_of is not None else F.localtimestamp()
    threshold = F.timestamp_add(datepart.upper(), F.lit(-int(interval)), now)
    agg = df.groupBy(*group_by).agg(F.max(field).alias("most_recent"))
    out = agg.select(*group_by, F.col("most_recent").cast("timestamp_ntz").alias("most_recent"),
                     threshold.cast("timestamp_ntz").alias("threshold"))
    if ignore_time_component:
        stale = F.to_date("most_recent") < F.to_date("threshold")
    else:
        stale = F.col("most_recent") < F.col("threshold")
    return out.where(stale)


def relationships_where(df: DataFrame, column: str, to: DataFrame, field: str,
                        from_condition: str = "1=1", to_condition: str = "1=1") -> DataFrame:
    """Non-NULL child keys missing from the parent after filtering both sides:
    ``(id, right_id)`` with ``right_id`` always NULL."""
    child = df.where(F.expr(from_condition)).where(F.col(column).isNotNull()).select(F.col(column).alias("id"))
    parent = to.where(F.expr(to_condition)).select(F.col(field).alias("__parent")) \
        .where(F.col("__parent").isNotNull()).distinct()
    orphans = child.join(parent, child["id"] == parent["__parent"], "left_anti")
    return orphans.select("id", F.lit(None).cast(child.schema["id"].dataType).alias("right_id"))


def sequential_values(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                      group_by: list[str] = (), order_by: list[Column] | None = None,
                      bucket: Column | None = None) -> DataFrame:
    """Rows whose value is not the previous value plus the step, per group.

    Output: the group columns, ``column`` and ``previous_<column>``.  The
    first row of a group passes; a repeated value fails.
    """
    prev = f"previous_{column}"
    order = order_by or [column]
    base = df.select(*group_by, column)
    with_prev = neighbor(base, list(group_by), order, column, prev, "previous", bucket=bucket)
    if datepart:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), F.col(prev))
    else:
        expected = F.col(prev) + F.lit(interval)
    return with_prev.where(~(F.col(column) == expected)).select(*group_by, column, prev)


def unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Tuples of ``columns`` occurring more than once (NULLs group together), with ``n_records``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
