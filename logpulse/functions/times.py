"""Event-time columns: the strict wire-time parser, its formatter and UTC truncation.

Wire times look like ``2026-03-02 12:00:05.12``: date, a space, time and one
to six fraction digits, in UTC, with nothing before or after.  Everything else
(ISO ``T...Z`` forms, epoch numbers, a bare year, padding) is unusable and
parses to null.  All helpers work on epoch microseconds, so their results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logpulse.functions.columns import as_col

# Accepted wire form: yyyy-MM-dd HH:mm:ss.f with 1 to 6 fraction digits.
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"

MICROS_PER_SECOND = 1_000_000
HOUR_MICROS = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_wire_time(col) -> Column:
    """Wire time text -> TIMESTAMP (UTC), null when the text is not exactly in wire form.

    The explicit ``Z`` makes the parse independent of the session time zone;
    ``try_to_timestamp`` turns impossible dates (Feb 30) into null.
    """
    c = as_col(col)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX"))
    return F.when(c.rlike(WIRE_TIME_PATTERN), parsed)


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ (session-zone independent)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=(epoch_micros(ts) / F.lit(MICROS_PER_SECOND).cast("decimal(18,0)")).cast("decimal(18,6)"))


def format_wire_time(ts) -> Column:
    """TIMESTAMP -> wire text: cut to milliseconds, trailing zeros dropped, one digit kept.

    ``05.000`` -> ``05.0``, ``05.120`` -> ``05.12``, ``05.005`` stays.
    """
    millis = F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss.SSS")
    return F.regexp_replace(millis, "0{1,2}$", "")


def epoch_micros(ts) -> Column:
    return F.unix_micros(as_col(ts))


def floor_time(ts, step_seconds: int) -> Column:
    """Start of the epoch-aligned step (minute, hour, day...) holding ``ts``; exact integer math."""
    step = F.lit(int(step_seconds) * MICROS_PER_SECOND)
    us = epoch_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    us = epoch_micros(ts)
    day = F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(((us - F.pmod(us, day)) / day).cast("int"))


def seconds_between(later, earlier) -> Column:
    """(later - earlier) in seconds as a DOUBLE, exact to the microsecond."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
