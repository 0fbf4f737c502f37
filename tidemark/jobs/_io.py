"""Reading a source folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.raw import read_table


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the source folder, as stored."""
    return read_table(spark, source_dir, name)
