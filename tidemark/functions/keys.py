"""Hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._cols import col

# Separator placed between the fields of a surrogate key.
KEY_SEPARATOR = "-"


def surrogate_key(*fields: str | Column, null_placeholder: str = "") -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``.

    Each field is cast to string (dates print as ``yyyy-MM-dd``) and a NULL
    becomes ``null_placeholder`` (empty by default), so rows equal in the
    fields always get equal keys.  Text is hashed as UTF-8 bytes.
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    parts = [F.coalesce(col(f).cast("string"), F.lit(null_placeholder)) for f in fields]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
