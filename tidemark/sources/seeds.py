"""CSV seeds: headed, comma-separated UTF-8 files with per-column type overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.reshape import nullcheck_table


def read_seed_csv(spark: SparkSession, path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """Read a headed CSV with declared types (``'string'`` unless overridden).

    Only the header line is read to learn the column names; the data is
    then read once with the full schema, no inference.  Empty fields and
    empty quoted strings become NULL; text keeps its blanks.
    """
    # Inside quotes a quote is doubled, and line breaks and backslashes are text.
    reader = lambda: spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    overrides = {k.lower(): v for k, v in (column_types or {}).items()}
    header = reader().option("inferSchema", False).csv(path).columns
    ddl = ", ".join(f"`{c}` {overrides.get(c.lower(), 'string')}" for c in header)
    df = (
        reader()
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .schema(ddl)
        .csv(path)
    )
    return nullcheck_table(df)
