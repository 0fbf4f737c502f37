"""Raw shop sources with declared schemas.

The three raw feeds of the shop are declared here with the column names and
types the staging models rely on.  ``read_source`` applies a declaration to
a Parquet file: it selects the declared columns (so the scan reads only
those), fails on a missing or mistyped column, and ignores extra columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceDeclaration:
    name: str          # name the source is published under
    file_table: str    # name of the Parquet table it is read from
    key: str           # key column, counted when NULL
    schema: T.StructType


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = SourceDeclaration(
    "customers", "customers", "id",
    _schema(("id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType())),
)
ORDERS = SourceDeclaration(
    "orders", "shop_orders", "id",
    _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("order_date", T.DateType()),
        ("status", T.StringType()), ("_etl_loaded_at", T.TimestampNTZType()),
    ),
)
PAYMENT = SourceDeclaration(
    "payment", "payments", "id",
    _schema(
        ("id", T.StringType()), ("orderid", T.LongType()), ("paymentmethod", T.StringType()),
        ("status", T.StringType()), ("amount", T.LongType()), ("created", T.TimestampNTZType()),
        ("_batched_at", T.TimestampNTZType()),
    ),
)
SHOP_SOURCES = (CUSTOMERS, ORDERS, PAYMENT)


def table_path(source_dir: str, table: str) -> str:
    """Path of one table in a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of a source folder as it is."""
    return spark.read.parquet(table_path(source_dir, table))


def apply_declaration(df: DataFrame, declaration: SourceDeclaration) -> DataFrame:
    """Project ``df`` to the declared columns; fail on missing or mistyped columns."""
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in declaration.schema.fields:
        found = actual.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"source {declaration.name}: " + "; ".join(problems))
    return df.select([F.col(actual[f.name.lower()].name).alias(f.name) for f in declaration.schema.fields])


def read_source(spark: SparkSession, source_dir: str, declaration: SourceDeclaration) -> DataFrame:
    """Read a declared raw source from ``source_dir``."""
    return apply_declaration(read_table(spark, source_dir, declaration.file_table), declaration)


def register_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read all three raw sources and publish each under its declared name."""
    frames = {}
    for declaration in SHOP_SOURCES:
        df = read_source(spark, source_dir, declaration)
        df.createOrReplaceTempView(declaration.name)
        frames[declaration.name] = df
    return frames


def ingest_report(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per source: rows read and rows whose key is NULL.

    Each source is scanned once by a single global aggregate; the counts are
    combined with a union of one-row results.
    """
    parts = []
    for declaration in SHOP_SOURCES:
        df = frames[declaration.name]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col(declaration.key).isNull()).alias("rows_missing_key"),
            ).select(
                F.lit(declaration.name).alias("source_table"),
                F.col("rows_read").cast("bigint"),
                F.col("rows_missing_key").cast("bigint"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
