"""Property test: both window plans equal a brute-force count on random rows, odd values included."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from logpulse.operators.metrics import windowed_error_alerts, windowed_log_metrics

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HOSTS = st.sampled_from(["h1", "H1", "h1 ", None, "ünï"])
LEVELS = st.sampled_from(["ERROR", "error", "INFO", None, "ERROR "])
ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(-50_000_000, 400_000_000)), HOSTS, LEVELS), max_size=40)
SHAPES = st.sampled_from([(60, 10), (30, 30), (20, 5), (3600, 600)])


def brute(rows, window, slide):
    counts = Counter()
    for us, host, level in rows:
        if us is None:
            continue
        pane = us - us % (slide * 1_000_000)
        for k in range(window // slide):
            counts[(pane - k * slide * 1_000_000, host, level)] += 1
    return counts


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, shape=SHAPES)
def test_window_plans_match_brute_force(spark, rows, shape):
    window, slide = shape
    data = [(None if us is None else T0 + dt.timedelta(microseconds=us), h, lvl) for us, h, lvl in rows]
    df = spark.createDataFrame(data, "ts timestamp, host string, level string")
    want = brute(rows, window, slide)
    base = int(T0.timestamp() * 1_000_000)
    for plan in ("direct", "panes"):
        got = {}
        for r in windowed_log_metrics(df, "ts", window, slide, plan=plan).collect():
            start = int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) - base
            got[(start, r["host"], r["level"])] = r["count"]
            assert r["rate"] == r["count"] * 1000.0 / (window * 1000)
        assert got == dict(want), plan
        errors = Counter()
        for (start, host, level), n in want.items():
            if level == "ERROR":
                errors[(start, host)] += n
        alerts = {
            (int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) - base, r["host"])
            for r in windowed_error_alerts(df, "ts", window, slide, threshold=0.0, plan=plan).collect()
        }
        assert alerts == {k for k, n in errors.items() if n > 0}, plan
