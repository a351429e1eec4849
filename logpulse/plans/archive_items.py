"""The log archive with its event time parsed: the input of every archive job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.times import epoch_micros, parse_wire_time
from logpulse.sources.tables import read_log_items

# Items whose event time is more than this far after arrival come from untrusted clocks.
UNTRUSTED_AHEAD_S = 300


def timed_items(spark: SparkSession, folder: str) -> DataFrame:
    """All archived items plus ``t``, the strictly parsed event time (null when unusable)."""
    return read_log_items(spark, folder).withColumn("t", parse_wire_time("timesatmp"))


def trusted(time_col: str = "t", arrival_col: str = "received"):
    """Whether an event-time stream keeps an item: time present and at most 300 s after arrival."""
    ahead = epoch_micros(time_col) - epoch_micros(arrival_col)
    return F.col(time_col).isNotNull() & (ahead <= F.lit(UNTRUSTED_AHEAD_S * 1_000_000))


def trusted_items(items: DataFrame, time_col: str = "t", arrival_col: str = "received") -> DataFrame:
    """Items an event-time stream keeps (see :func:`trusted`)."""
    return items.where(trusted(time_col, arrival_col))


def require_event_time(items: DataFrame, time_col: str = "t", on_bad: str = "flag") -> DataFrame:
    """Items with a usable event time.

    ``on_bad="flag"`` drops the others (report them with the quarantine jobs);
    ``on_bad="fail"`` fails the job on the first item without one.
    """
    if on_bad == "fail":
        failure = F.raise_error(F.lit("log item without a usable event time"))
        return items.withColumn(time_col, F.coalesce(F.col(time_col), failure.cast("timestamp")))
    if on_bad != "flag":
        raise ValueError("on_bad must be 'flag' or 'fail'")
    return items.where(F.col(time_col).isNotNull())
