"""Money conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidemark.functions._cols import col


def cents_to_dollars(amount: str | Column, decimals: int = 2, precision: int = 18) -> Column:
    """Whole cents to dollars, rounded to ``decimals`` places, as ``decimal(precision, decimals)``.

    The division is done in decimal arithmetic, so whole cents convert
    exactly; NULL stays NULL and the sign is kept.
    """
    cents = col(amount).cast(DecimalType(20, 0))
    dollars = F.round(cents / F.lit(100).cast(DecimalType(3, 0)), decimals)
    return dollars.cast(DecimalType(precision, decimals))
