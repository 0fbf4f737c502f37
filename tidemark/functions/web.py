"""Parts of URLs by plain text splitting (no decoding, no scheme required)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._cols import col

# Prefixes removed before the host is cut out.
HOST_PREFIXES = ("android-app://", "http://", "https://")
# Prefixes removed before the path is cut out.
PATH_PREFIXES = ("http://", "https://")


def _strip(c: Column, prefixes) -> Column:
    for prefix in prefixes:
        c = F.replace(c, F.lit(prefix), F.lit(""))
    return c


def _before(c: Column, delimiter: str) -> Column:
    """Text before the first ``delimiter`` (all of it when absent)."""
    return F.substring_index(c, delimiter, 1)


def _after_first(c: Column, delimiter: str) -> Column:
    """Text after the first ``delimiter``; ``''`` when absent."""
    pos = F.instr(c, delimiter)
    return F.when(pos > 0, F.substr(c, pos + F.lit(len(delimiter)))).otherwise(F.lit(""))


def url_host(url: str | Column) -> Column:
    """Host of a URL: scheme prefixes removed, cut at the first ``/`` then ``?``; ports kept."""
    return _before(_before(_strip(col(url), HOST_PREFIXES), "/"), "?")


def url_path(url: str | Column) -> Column:
    """Path after the first ``/`` up to ``?``, without the leading slash.

    With no ``/`` the whole text is returned if it has no ``?`` (a bare host
    gives the host), and ``''`` if it has one (``host?query``).
    """
    stripped = _strip(col(url), PATH_PREFIXES)
    return (
        F.when(F.instr(stripped, "/") > 0, _before(_after_first(stripped, "/"), "?"))
        .when(F.instr(stripped, "?") > 0, F.lit(""))
        .otherwise(stripped)
    )


def url_parameter(url: str | Column, name: str) -> Column:
    """Raw value after the first ``name=`` up to ``&``; NULL when absent or empty."""
    return F.nullif(_before(_after_first(col(url), f"{name}="), "&"), F.lit(""))
