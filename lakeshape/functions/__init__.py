"""Column functions: each returns a native Spark expression (no Python UDFs)."""

from lakeshape.functions.bands import bucket_ranges
from lakeshape.functions.json import json_field, parse_json_object
from lakeshape.functions.sketches import approx_distinct

__all__ = [
    "approx_distinct",
    "bucket_ranges",
    "json_field",
    "parse_json_object",
]
