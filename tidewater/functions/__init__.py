"""Column expressions; every function returns a ``pyspark.sql.Column``.

All of them are built from Spark's own JVM functions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""
from tidewater.functions.numeric import (
    floor_mod,
    in_half_open,
    int_text,
    parse_int_text,
    plus_one_wide,
    range_bucket,
    signed_mod,
)
from tidewater.functions.text import first_token, rtrim_spaces, split_single_spaces, strip_one_cr
from tidewater.functions.timefn import bucket_last_ms, seconds_to_ms, sliding_window_starts, window_start

__all__ = [
    "bucket_last_ms",
    "first_token",
    "floor_mod",
    "in_half_open",
    "int_text",
    "parse_int_text",
    "plus_one_wide",
    "range_bucket",
    "rtrim_spaces",
    "seconds_to_ms",
    "signed_mod",
    "sliding_window_starts",
    "split_single_spaces",
    "strip_one_cr",
    "window_start",
]
