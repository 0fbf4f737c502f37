"""Unions and set differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name of the column that records which input a unioned row came from.
SOURCE_COLUMN = "_source_relation"


def _convert(col_name: str, source_type: T.DataType, target_type: str):
    c = F.col(col_name)
    if source_type.simpleString() == target_type:
        return c
    if isinstance(source_type, T.StringType):
        # Text that does not parse (after trimming blanks) becomes NULL.
        return F.trim(c).try_cast(target_type)
    return c.try_cast(target_type)


def union_relations(relations: list[tuple[str, DataFrame]], column_override: dict[str, str] | None = None,
                    include: list[str] = (), exclude: list[str] = (),
                    source_column_name: str | None = SOURCE_COLUMN,
                    where: str | None = None) -> DataFrame:
    """Bag union of tables with differing columns.

    Columns appear in first-seen order with their first-seen type (or the
    override); inputs missing a column get NULL, and other types are
    converted.  Names match without regard to case.  An optional leading
    column names each row's origin, and ``where`` filters every input.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    if not relations:
        raise ValueError("union_relations needs at least one relation")
    overrides = {k.lower(): v for k, v in (column_override or {}).items()}
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, str] = {}
    for _, df in relations:
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc:
                continue
            if key not in types:
                order.append(f.name)
                types[key] = overrides.get(key, f.dataType.simpleString())
    if not order:
        raise ValueError("no columns left to union")
    parts = []
    for name, df in relations:
        if where:
            df = df.where(F.expr(where))
        present = {f.name.lower(): f for f in df.schema.fields}
        cols = []
        for c in order:
            target = types[c.lower()]
            f = present.get(c.lower())
            cols.append((_convert(f.name, f.dataType, target) if f is not None else F.lit(None).cast(target)).alias(c))
        if source_column_name:
            cols.insert(0, F.lit(name).alias(source_column_name))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` found nowhere in ``b``; NULLs compare equal."""
    return a.subtract(b)
