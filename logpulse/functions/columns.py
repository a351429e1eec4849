"""Small column helpers shared by the other function modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five proper log levels, from finest to most severe.
LOG_LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR")
ERROR_LEVEL = "ERROR"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_error(level="level") -> Column:
    """Exact, case-sensitive ERROR match; null and variants such as ``error `` are not errors."""
    return F.coalesce(as_col(level) == F.lit(ERROR_LEVEL), F.lit(False))


def per_second_rate(count, window_seconds) -> Column:
    """Events per second over a window: ``count * 1000.0 / window_ms`` as a DOUBLE.

    The multiplication comes first; ``count * (1000.0 / ms)`` rounds differently
    for some counts, and published rates must read back as exactly this double.
    """
    if isinstance(window_seconds, int):
        window_ms = F.lit(int(window_seconds) * 1000)
    else:
        window_ms = as_col(window_seconds) * F.lit(1000)
    return as_col(count) * F.lit(1000.0) / window_ms
