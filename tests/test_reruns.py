"""Rerunning a date replaces that date's windows and nothing else."""

import datetime as dt

from logpulse.operators.metrics import windowed_error_alerts, windowed_log_metrics
from logpulse.plans.reruns import rerun_date
from logpulse.sources.files import write_by_date

DAY = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)


def stored(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).selectExpr("date", "window_start", "host").collect())


def test_other_dates_stay_and_empty_dates_end_up_empty(spark, scratch):
    # One host fails for two minutes around each midnight.
    times = [DAY + dt.timedelta(days=d, seconds=s / 2) for d in (0, 1) for s in range(-120, 120)]
    items = spark.createDataFrame([(t, "h", "ERROR") for t in times], "t timestamp, host string, level string")
    metrics, alerts = f"{scratch}/metrics", f"{scratch}/alerts"
    write_by_date(windowed_log_metrics(items, "t"), metrics)
    write_by_date(windowed_error_alerts(items, "t"), alerts)
    before = stored(spark, metrics), stored(spark, alerts)
    rerun_date(items, DAY.date(), metrics, alerts)
    assert (stored(spark, metrics), stored(spark, alerts)) == before
    assert len({d for d, *_ in before[0]}) == 3 and before[1]
    rerun_date(items.where("false"), DAY.date(), metrics, alerts)
    assert stored(spark, metrics) == [r for r in before[0] if r[0] != DAY.date()]
    assert stored(spark, alerts) == [r for r in before[1] if r[0] != DAY.date()]
