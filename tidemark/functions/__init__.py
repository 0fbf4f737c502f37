"""Column expressions built from Spark's native functions (no Python UDFs).

Every function takes column names or ``Column`` objects and returns a
``Column``, so it can be used in ``select``, ``withColumn`` or ``agg`` and
stays inside whole-stage code generation.
"""

from tidemark.functions.arithmetic import safe_add, safe_divide, safe_subtract, width_bucket
from tidemark.functions.geo import haversine_distance
from tidemark.functions.keys import surrogate_key
from tidemark.functions.money import cents_to_dollars
from tidemark.functions.text import slugify, slugify_text
from tidemark.functions.web import url_host, url_parameter, url_path

__all__ = [
    "cents_to_dollars", "surrogate_key", "safe_add", "safe_subtract", "safe_divide",
    "width_bucket", "haversine_distance", "url_host", "url_path", "url_parameter",
    "slugify", "slugify_text",
]
