"""Column selection, NULL cleaning, renaming, pivot and unpivot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import slugify_text


def filtered_columns(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    """All column names in order, minus a case-insensitive exclusion list."""
    drop = {c.lower() for c in exclude}
    return [c for c in df.columns if c.lower() not in drop]


def star_columns(df: DataFrame, exclude: list[str] = (), prefix: str = "", suffix: str = "",
                 relation_alias: str | None = None) -> list[Column]:
    """The select list of ``star``: every column of ``df`` in order except
    ``exclude`` (any case), renamed prefix + name + suffix.

    With ``relation_alias`` each column is referenced as ``alias.name``, so
    the list can be used in a select over a join where ``df`` was aliased.
    """
    ref = (lambda c: F.col(f"{relation_alias}.`{c}`")) if relation_alias else (lambda c: F.col(f"`{c}`"))
    return [ref(c).alias(f"{prefix}{c}{suffix}") for c in filtered_columns(df, exclude)]


def star(df: DataFrame, exclude: list[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns in order except ``exclude`` (any case), renamed prefix+name+suffix.

    Excluding every column is legal and gives a table with no columns.
    """
    return df.select(*star_columns(df, exclude, prefix, suffix))


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Every string column with ``''`` turned into NULL; no trimming."""
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """All columns in order with lower-cased names; two names colliding is an error."""
    lowered = [c.lower() for c in df.columns]
    seen = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide when lower-cased")
        seen[low] = original
    return df.select(*[F.col(f"`{c}`").alias(low) for c, low in zip(df.columns, lowered)])


_COMPARE = {
    "=": lambda c, v: c == v, "!=": lambda c, v: c != v, "<>": lambda c, v: c != v,
    "<": lambda c, v: c < v, "<=": lambda c, v: c <= v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
    "like": F.like, "ilike": F.ilike,
}
_AGGS = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "avg": F.avg}


def pivot(df: DataFrame, group_by: list[str], column: str, values: list, agg: str = "sum",
          cmp: str = "=", prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          quote_identifiers: bool = True, distinct: bool = False) -> DataFrame:
    """One conditional aggregate per value: ``agg(case when column cmp value then then_value else else_value)``.

    Rows that do not match contribute ``else_value`` (so a group without the
    value gets 0, not NULL, for sums).  ``cmp`` is a comparison, or ``like`` or
    ``ilike`` with the values as patterns.  Column names are
    prefix + value + suffix, slugified unless ``quote_identifiers``.  The
    values are given, not discovered, so the schema is fixed at plan time.
    """
    if agg not in _AGGS:
        raise ValueError(f"agg must be one of {sorted(_AGGS)}")
    c = F.col(column)
    then_col = then_value if isinstance(then_value, Column) else F.lit(then_value)
    else_col = else_value if isinstance(else_value, Column) else F.lit(else_value)
    aggs = []
    for v in values:
        name = f"{prefix}{v}{suffix}"
        if not quote_identifiers:
            name = slugify_text(name)
        expr = F.when(_COMPARE[cmp](c, F.lit(v)), then_col).otherwise(else_col)
        if distinct:
            if agg == "count":
                aggregate = F.count_distinct(expr)
            elif agg == "sum":
                aggregate = F.sum_distinct(expr)
            elif agg in ("min", "max"):
                aggregate = _AGGS[agg](expr)  # distinct does not change min or max
            else:
                raise ValueError("distinct pivots support count, sum, min and max")
        else:
            aggregate = _AGGS[agg](expr)
        aggs.append(aggregate.alias(name))
    return df.groupBy(*group_by).agg(*aggs)


def unpivot(df: DataFrame, exclude: list[str] = (), remove: list[str] = (), field_name: str = "field_name",
            value_name: str = "value", cast_to: str = "string") -> DataFrame:
    """Turn the remaining columns into ``(field_name, value)`` rows, one scan.

    ``exclude`` columns are kept as identifiers, ``remove`` columns dropped;
    the case of their names doesn't matter.
    Values are cast to ``cast_to`` first (dates print as ``yyyy-MM-dd``,
    booleans as ``true``/``false``); NULL values stay as rows.
    """
    kept, removed = ({c.lower() for c in names} for names in (exclude, remove))
    keep = [c for c in df.columns if c.lower() in kept]
    melt = [c for c in df.columns if c.lower() not in kept | removed]
    if not melt:
        raise ValueError("unpivot has no columns left to turn into rows")
    casted = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in melt])
    return casted.unpivot(keep, melt, field_name, value_name)
