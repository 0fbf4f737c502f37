"""Find catalog tables by case-insensitive LIKE patterns and union them.

Only catalog metadata passes through the driver (schema and table names);
the union itself is a Spark plan over the matching tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.sets import SOURCE_COLUMN, union_relations


def like_to_regex(pattern: str) -> re.Pattern:
    """SQL LIKE (``%`` any run, ``_`` any one character), matched without regard to case."""
    parts = []
    for ch in pattern:
        parts.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("".join(parts), re.IGNORECASE | re.DOTALL)


def relations_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = "",
                         descending: bool = False) -> list[str]:
    """``schema.table`` names matching both patterns and not ``exclude``, in name order."""
    schema_re, table_re = like_to_regex(schema_pattern), like_to_regex(table_pattern)
    exclude_re = like_to_regex(exclude) if exclude else None
    found = []
    for db in spark.catalog.listDatabases():
        if not schema_re.fullmatch(db.name):
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary or not table_re.fullmatch(t.name):
                continue
            if exclude_re is not None and exclude_re.fullmatch(t.name):
                continue
            found.append(f"{db.name}.{t.name}")
    return sorted(found, key=str.lower, reverse=descending)


def relations_by_prefix(spark: SparkSession, schema: str, prefix: str, exclude: str = "",
                        descending: bool = False) -> list[str]:
    """Tables of ``schema`` whose name starts with ``prefix`` (``_`` stays a one-character wildcard)."""
    return relations_by_pattern(spark, schema, f"{prefix}%", exclude, descending)


def union_tables(spark: SparkSession, names: list[str], source_column_name: str | None = SOURCE_COLUMN) -> DataFrame:
    """Union the named catalog tables with an origin column."""
    if not names:
        raise ValueError("no table matches the pattern")
    return union_relations([(n, spark.table(n)) for n in names], source_column_name=source_column_name)


def union_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = "",
                     descending: bool = False) -> DataFrame:
    """All matching tables as one table with a leading ``_source_relation``."""
    return union_tables(spark, relations_by_pattern(spark, schema_pattern, table_pattern, exclude, descending))


def union_by_prefix(spark: SparkSession, schema: str, prefix: str, exclude: str = "",
                    descending: bool = False) -> DataFrame:
    """All tables of a schema starting with ``prefix`` as one table."""
    return union_tables(spark, relations_by_prefix(spark, schema, prefix, exclude, descending))
