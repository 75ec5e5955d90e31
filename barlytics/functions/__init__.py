"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation and never calls
back into Python.
"""

from barlytics.functions.keys import descending_long, order_key
from barlytics.functions.numbers import percent_change, relative_change, safe_ratio
from barlytics.functions.symbols import normalize_symbol
from barlytics.functions.time import (
    calendar_strings,
    date_midnight,
    micros_of_day,
    parse_written_time,
    time_bucket,
)

__all__ = [
    "calendar_strings",
    "date_midnight",
    "descending_long",
    "micros_of_day",
    "normalize_symbol",
    "order_key",
    "parse_written_time",
    "percent_change",
    "relative_change",
    "safe_ratio",
    "time_bucket",
]
