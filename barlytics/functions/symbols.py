"""Instrument symbol spelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_symbol(col: Column | str) -> Column:
    """Upper-case a symbol and strip surrounding spaces.

    Vendors and fetch jobs spell the same instrument as ``spy``, ``SPY`` or
    ``SPY `` (trailing space); every keyed operator compares the normalized
    form.
    """
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
