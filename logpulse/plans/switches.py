"""The metrics of a monitor whose window and slide change at a given time.

Windows that end by then have the old length, later ones the new length.  The first new windows also count their items
from before the change, so none of them is low.  ``streaming.monitor.start_switch`` does the same to a running monitor.
"""

from __future__ import annotations

import datetime as dt
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.columns import per_second_rate
from logpulse.functions.times import MICROS_PER_SECOND
from logpulse.operators.metrics import METRIC_KEYS
from logpulse.operators.windows import check_window, pane_start
from logpulse.plans.topics import checked_records, flatten_items
from logpulse.sources.tables import read_records

UTC = dt.timezone.utc


def _windows(pane: Column, window_s: int, slide_s: int) -> Column:
    """The windows that hold a pane, as ``start`` and length ``window_s``."""
    step = slide_s * MICROS_PER_SECOND
    last = pane - F.pmod(pane, F.lit(step))
    starts = F.sequence(last - F.lit((window_s - slide_s) * MICROS_PER_SECOND), last, F.lit(step).cast("long"))
    return F.transform(starts, lambda s: F.struct(s.alias("start"), F.lit(window_s).alias("window_s")))


def switched_metrics(items: DataFrame, at: dt.datetime, old: tuple[int, int] = (60, 10), new: tuple[int, int] = (300, 60), time_col: str = "t") -> DataFrame:
    """Windowed metrics with the window and slide seconds ``old`` up to ``at`` and ``new`` from then on.

    Items are counted once, in panes that fit both slides; only these counts are copied into windows.
    """
    for setting in (old, new):
        check_window(*setting)
    panes = items.groupBy(pane_start(time_col, gcd(old[1], new[1])).alias("pane"), *METRIC_KEYS).agg(F.count("*").alias("count"))
    end = lambda w: F.timestamp_micros(w["start"] + w["window_s"] * F.lit(MICROS_PER_SECOND))
    held = F.concat(
        F.filter(_windows(F.col("pane"), *old), lambda w: end(w) <= F.lit(at)), F.filter(_windows(F.col("pane"), *new), lambda w: end(w) > F.lit(at))
    )
    counted = panes.select(*METRIC_KEYS, "count", F.explode(held).alias("w")).groupBy("w", *METRIC_KEYS).agg(F.sum("count").alias("count"))
    bounds = F.timestamp_micros("w.start").alias("window_start"), end(F.col("w")).alias("window_end")
    return counted.select(*bounds, *METRIC_KEYS, "count", per_second_rate("count", "w.window_s").alias("rate"))


def switch_monitor_window(
    spark: SparkSession,
    folder: str,
    topic: str = "applogs.main",
    at: dt.datetime = dt.datetime(2026, 3, 3, 12, tzinfo=UTC),
    old: tuple[int, int] = (60, 10),
    new: tuple[int, int] = (300, 60),
) -> DataFrame:
    """Metrics of one input topic, windowed by arrival, across a change of window and slide."""
    records = read_records(spark, folder, "log_records").where(F.col("topic") == topic)
    items = flatten_items(checked_records(records), keep=("timestamp",)).select(F.col("timestamp").alias("t"), *METRIC_KEYS)
    return switched_metrics(items, at, old, new)
