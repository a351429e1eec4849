"""Rerunning single dates of the windowed backfill.

The stored tables have one folder for each UTC date of the window start.  A rerun computes one date's
windows from all items that can lie in them, and replaces that date's folder only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.times import utc_date
from logpulse.operators.metrics import windowed_error_alerts, windowed_log_metrics
from logpulse.plans.archive_items import timed_items
from logpulse.sources.files import write_by_date
from logpulse.streaming.runs import run_folder

UTC = dt.timezone.utc


def rerun_date(items: DataFrame, date: dt.date, metrics_path: str, alerts_path: str, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0) -> None:
    """Replace the stored metrics and alerts of the windows that start on ``date`` (UTC); a date without items ends up empty.

    ``items`` has event time ``t``.  Items after midnight count in the windows of ``date`` that hold them.
    """
    midnight = dt.datetime.combine(date, dt.time(), UTC)
    held = items.where(F.col("t").between(midnight, midnight + dt.timedelta(days=1, seconds=window_s)))
    results = {
        metrics_path: windowed_log_metrics(held, "t", window_s, slide_s),
        alerts_path: windowed_error_alerts(held, "t", window_s, slide_s, threshold),
    }
    for path, rows in results.items():
        rows.where(utc_date("window_start") == F.lit(date)).write.mode("overwrite").parquet(f"{path.rstrip('/')}/date={date}")


def rerun_backfill_date(
    spark: SparkSession, folder: str, date: dt.date = dt.date(2026, 3, 3), known_until: dt.datetime = dt.datetime(2026, 3, 4, tzinfo=UTC)
) -> DataFrame:
    """The stored metrics after a backfill of what had arrived by ``known_until`` and a rerun of ``date`` with all items."""
    run = run_folder(spark, "backfill")
    items = timed_items(spark, folder)
    known = items.where(F.col("received") < F.lit(known_until))
    write_by_date(windowed_log_metrics(known, "t"), f"{run}/metrics")
    write_by_date(windowed_error_alerts(known, "t"), f"{run}/alerts")
    rerun_date(items, date, f"{run}/metrics", f"{run}/alerts")
    return spark.read.parquet(f"{run}/metrics").drop("date")
