"""Per-batch metrics and alerts with exact rows, plus window boundaries and nulls, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logpulse.operators.metrics import error_alerts, log_metrics, windowed_error_alerts, windowed_log_metrics
from logpulse.operators.windows import check_window

SCHEMA = "batch int, ts timestamp, host string, level string"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_each_batch_alerts_alone(spark):
    # "gate" reaches the limit only if batches were added up; "pump" is over it in batch 7 only.
    rows = [(b, None, "gate", "ERROR") for b in (7, 7, 8, 8)] + [(7, None, "pump", "ERROR")] * 5 + [(8, None, "pump", "DEBUG")] * 9
    got = {tuple(r) for r in error_alerts(frame(spark, rows), 4, 0.5, groups=["batch"]).collect()}
    assert got == {(7, "pump", 1.25)}


def test_metrics_group_by_value(spark):
    rows = [(b, None, h, lvl) for b in (1, 2) for h in ("gate", None) for lvl in ("INFO", None, "INFO")]
    got = {tuple(r) for r in log_metrics(frame(spark, rows), 8, groups=["batch"]).collect()}
    assert got == {(b, h, lvl, n, n / 8) for b in (1, 2) for h in ("gate", None) for lvl, n in (("INFO", 2), (None, 1))}


def _errors(spark, n, host="host1", level="ERROR"):
    return frame(spark, [(0, T0 + dt.timedelta(seconds=1 + i * 0.1), host, level) for i in range(n)])


@pytest.mark.parametrize("plan", ["direct", "panes"])
def test_threshold_is_strict(spark, plan):
    assert windowed_error_alerts(_errors(spark, 60), "ts", plan=plan).count() == 0
    rates = {r["error_rate"] for r in windowed_error_alerts(_errors(spark, 61), "ts", plan=plan).collect()}
    assert rates == {1.0166666666666666}


def test_null_host_alerts_as_one_host(spark):
    out = windowed_error_alerts(_errors(spark, 61, host=None), "ts").collect()
    assert out and all(r["host"] is None for r in out)


def test_error_match_is_exact(spark):
    rows = [(0, T0, "h", lvl) for lvl in ["error", "FATAL", None, "ERROR "]] * 30
    df = frame(spark, rows)
    assert windowed_error_alerts(df, "ts", threshold=-1.0).count() == 0
    assert windowed_log_metrics(df, "ts").select("level").distinct().count() == 4


@pytest.mark.parametrize("plan", ["direct", "panes"])
def test_item_on_slide_boundary_lies_in_six_windows(spark, plan):
    df = frame(spark, [(0, T0 + dt.timedelta(seconds=10), "h", "INFO")])
    rows = windowed_log_metrics(df, "ts", plan=plan).orderBy("window_start").collect()
    ends = [(r["window_end"] - T0.replace(tzinfo=None)).total_seconds() for r in rows]
    assert ends == [20, 30, 40, 50, 60, 70]
    assert all(r["rate"] == 1000.0 / 60000 for r in rows)


def test_tumbling_and_duplicates(spark):
    df = frame(spark, [(0, T0, "h", "INFO"), (0, T0, "h", "INFO")])
    rows = windowed_log_metrics(df, "ts", 60, 60).collect()
    assert [r["count"] for r in rows] == [2]


@pytest.mark.parametrize("window,slide", [(25, 10), (5, 10), (60, 0), (0, 0)])
def test_invalid_windows_are_refused(window, slide):
    with pytest.raises(ValueError):
        check_window(window, slide)


def test_no_items_no_rows(spark):
    assert windowed_log_metrics(frame(spark, []), "ts").count() == 0


def test_plans_agree_on_archive(spark, sf001):
    from logpulse.plans.archive_items import timed_items

    items = timed_items(spark, sf001)
    direct = windowed_log_metrics(items, "t", plan="direct")
    panes = windowed_log_metrics(items, "t", plan="panes")
    assert direct.exceptAll(panes).count() == 0 and panes.exceptAll(direct).count() == 0
    assert direct.agg(F.sum("count")).first()[0] == 6 * items.where(F.col("t").isNotNull()).count()


def test_long_slides_do_not_overflow(spark):
    df = frame(spark, [(0, T0 + dt.timedelta(seconds=5), "h", "ERROR")])
    rows = windowed_log_metrics(df, "ts", 3600, 600, plan="panes").collect()
    assert len(rows) == 6
    direct = windowed_log_metrics(df, "ts", 3600, 600, plan="direct")
    assert {tuple(r) for r in rows} == {tuple(r) for r in direct.collect()}


def test_alerts_from_metrics_picks_error_rows_and_refuses_streams(spark, scratch):
    from logpulse.operators.metrics import alerts_from_metrics

    schema = "window_start timestamp, window_end timestamp, host string, level string, count bigint, rate double"
    w = (T0, T0 + dt.timedelta(seconds=60))
    rows = [(*w, "h1", "ERROR", 61, 61 * 1000.0 / 60000), (*w, "h2", "ERROR", 60, 1.0), (*w, "h3", "WARN", 90, 1.5)]
    got = alerts_from_metrics(spark.createDataFrame(rows, schema), 1.0).collect()
    assert [(r["host"], r["error_rate"]) for r in got] == [("h1", 1.0166666666666666)]
    stream = spark.readStream.format("rate").load().selectExpr(
        "timestamp AS window_start", "timestamp AS window_end", "'h' AS host", "'ERROR' AS level", "value AS count", "1.0 AS rate"
    )
    with pytest.raises(ValueError):
        alerts_from_metrics(stream, 1.0)
