"""Incident, message and lag jobs against their DuckDB reference SQL, and incident contexts against a nested loop."""

import datetime as dt
import os

import pytest

from logpulse.plans import incidents, messages, published, reference_sql
from logpulse.plans.backfill import alert_runs
from logpulse.operators.metrics import windowed_error_alerts
from tests.compare import assert_same

JOBS = [
    (incidents, "alert_threshold_tuning"),
    (incidents, "datacenter_incidents"),
    (messages, "error_message_patterns"),
    (published, "monitor_lag_alerts"),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference_sql(spark, data_root, copy, module, name):
    folder = os.path.join(data_root, copy)
    assert assert_same(getattr(module, name)(spark, folder), folder, reference_sql(name)) > 0


def test_windows_that_touch_cover_time_once(spark):
    start = dt.datetime(2024, 1, 1)
    alerts = [(start + dt.timedelta(seconds=s), None if s < 900 else "h", rate) for s, rate in ((0, 9.0), (10, 1.0), (20, 9.0), (80, 9.0), (150, 2.0), (900, 0.5))]
    rows = incidents.compare_thresholds(spark.createDataFrame(alerts, "window_start timestamp, host string, error_rate double"), [0.5, 1.5])
    assert {tuple(r) for r in rows.collect()} == {(0.5, None, 5, 3, 200), (1.5, None, 4, 4, 200)}


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_context_equals_a_nested_loop(spark, data_root, copy):
    folder = os.path.join(data_root, copy)
    items = incidents.all_items(spark, folder)
    runs = alert_runs(windowed_error_alerts(items, "t")).collect()
    before = dt.timedelta(seconds=900)
    rows = items.where("t IS NOT NULL").select("host", "t", "level", "text", "received").collect()
    want = [(r.host, r.episode_start, *x[1:]) for r in runs for x in rows if x.host == r.host and r.episode_start - before <= x.t < r.episode_end]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in incidents.incident_context(spark, folder).collect())
    assert want


# Made-up messages.
MESSAGES = {
    "job 0aB1c2D3-0000-1111-2222-333344445555x failed 12 times\nat line 3": "job <id>x failed <n> times",
    " \t٣ items, 3items \r": "٣ items, <n>items",
    "\n": "",
    "": "",
    None: None,
}


def test_message_patterns(spark):
    rows = spark.createDataFrame([(m,) for m in MESSAGES], "text string")
    assert {r.text: r.pattern for r in rows.select("text", messages.message_pattern("text").alias("pattern")).collect()} == MESSAGES
