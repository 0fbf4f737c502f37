"""Identifiers from free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._cols import col


def slugify(text: str | Column) -> Column:
    """Safe lower-case identifier: spaces and dashes to ``_``, other symbols dropped.

    A leading digit gets ``_`` in front and NULL gives ``''``.
    """
    s = F.lower(col(text))
    s = F.regexp_replace(s, r"[ -]+", "_")
    s = F.regexp_replace(s, r"[^a-z0-9_]+", "")
    s = F.regexp_replace(s, r"^([0-9])", "_$1")
    return F.coalesce(s, F.lit(""))


def slugify_text(text: str | None) -> str:
    """The same rule for a Python string, used to name generated columns."""
    if not text:
        return ""
    s = re.sub(r"[ -]+", "_", text.lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    return re.sub(r"^([0-9])", r"_\1", s)
