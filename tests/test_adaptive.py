"""Adaptive thresholds flag a burst against a host's own history, not its steady error level."""

import datetime as dt
import os

from logpulse.plans.anomalies import adaptive_alert_thresholds
from logpulse.streaming.sources import LOG_ITEMS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def wire(t):
    return t.strftime("%Y-%m-%d %H:%M:%S") + ".0"


def test_burst_alerts_and_steady_noise_does_not(spark, scratch):
    rows = []
    # A noisy host: 3 errors every minute for four hours.  A quiet host: 1 error every ten minutes,
    # then a burst of 12 errors in one minute in the fourth hour.
    for minute in range(240):
        t = T0 + dt.timedelta(minutes=minute)
        for s in (5, 25, 45):
            rows.append((minute, "k", 0, wire(t + dt.timedelta(seconds=s)), "noisy", "ERROR", "x", t))
        if minute % 10 == 0:
            rows.append((minute, "k", 0, wire(t + dt.timedelta(seconds=1)), "quiet", "ERROR", "x", t))
    burst = T0 + dt.timedelta(hours=3, minutes=30)
    for i in range(12):
        rows.append((210, "k", 0, wire(burst + dt.timedelta(seconds=2 * i)), "quiet", "ERROR", "x", burst))
    spark.createDataFrame(rows, LOG_ITEMS_SCHEMA).write.parquet(os.path.join(scratch, "log_items.parquet"))
    alerts = adaptive_alert_thresholds(spark, scratch).collect()
    hosts = {r["host"] for r in alerts}
    assert hosts == {"quiet"}
    for r in alerts:
        assert r["errors"] > r["threshold"] and r["errors"] >= 5
        assert r["window_start"] <= burst.replace(tzinfo=None) + dt.timedelta(seconds=30)
