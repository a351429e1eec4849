"""Records that monitors lost: against plain Python, and live across restarts."""

import datetime as dt
import json
import math
import os
import struct

import pytest

from logpulse.plans import published
from logpulse.streaming.losses import start_loss_reports
from logpulse.streaming.sources import RECORDS_SCHEMA, replay_capture
from tests import brute
from tests.fixtures import BASE, at

EPOCH = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_losses_equal_plain_python(spark, data_root, copy):
    folder = os.path.join(data_root, copy)
    measured, alerted, thresholds = {}, {}, {}
    metrics, alerts = (brute.distinct_records(folder, name) for name in ("metric_records", "alert_records"))
    for m in brute.table(folder, "monitors"):
        slide, threshold = m["slide_duration_sec"], m["alert_error_rate_thershold"]
        slide = 10 if slide is None else int(slide) if slide.isascii() and slide.isdigit() else 0
        threshold = "1.0" if threshold is None else threshold.strip()
        if not slide or not brute.NUM.match(threshold):
            continue
        thresholds[m["monitor"]] = float(threshold)
        window = lambda r: r["timestamp"] - (r["timestamp"] - EPOCH) % dt.timedelta(seconds=slide)
        for r in metrics:
            if r["topic"] is not None and r["topic"] == m["out_kafka_topic"]:
                host, level, _, rate, status = brute.decode_metric(r)
                if status != "bad_key" and level == "ERROR" and rate is not None:
                    key = m["monitor"], window(r), host
                    measured[key] = max(rate, measured.get(key, rate))
        for r in alerts:
            if r["topic"] is not None and r["topic"] == m["alert_kafka_topic"] and r["value"] is not None and len(r["value"]) == 8:
                rate = struct.unpack(">d", r["value"])[0]
                if not math.isnan(rate):
                    key = m["monitor"], window(r), None if r["key"] is None else r["key"].decode()
                    alerted[key] = max(rate, alerted.get(key, rate))
    want = {(*k, "metric", rate) for k, rate in alerted.items() if k not in measured}
    want |= {(*k, "alert", rate) for k, rate in measured.items() if k not in alerted and rate > thresholds[k[0]]}
    rows = [tuple(r) for r in published.lost_monitor_records(spark, folder).collect()]
    assert set(rows) == want and len(rows) == len(want) and want


def metric(second, host, rate, level="ERROR"):
    key, value = ({"host": host, "level": level}, {"count": 1, "rate": rate})
    return json.dumps(key).encode(), json.dumps(value).encode(), "m", 0, second, at(second), 0


def alert(second, host, rate):
    return host and host.encode(), struct.pack(">d", rate), "a", 0, second, at(second), 0


def test_a_stream_reports_each_loss_once(spark, scratch):
    settings = "monitor string, out_kafka_topic string, alert_kafka_topic string, slide_duration_sec string, alert_error_rate_thershold string"
    monitors = spark.createDataFrame([("one", "m", "a", None, None)], settings)
    # Each pair of files is read by a run of its own; alerts and metrics of one window may come in different runs.
    runs = [
        ([metric(1, "x", 2.0), metric(2, "y", 3.0), metric(3, "z", 0.5)], [alert(4, None, 4.0)]),
        ([metric(11, "x", 2.0)], [alert(5, "x", 2.0), alert(12, "x", 2.0)]),
        ([metric(60, "x", 0.1, "INFO")], [alert(22, "w", 5.0)]),
        ([metric(90, "x", 0.1, "INFO")], [alert(90, "v", 6.0)]),
        ([metric(200, "x", 0.1, "INFO")], [alert(200, "v", 6.0)]),
    ]
    reports = []
    for metrics, alerts in runs:
        for name, rows in (("metrics", metrics), ("alerts", alerts)):
            spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        streams = (replay_capture(spark, f"{scratch}/{name}") for name in ("metrics", "alerts"))
        start_loss_reports(*streams, monitors, f"{scratch}/out", f"{scratch}/ckpt", lateness_s=10, trigger={"availableNow": True}).awaitTermination()
        rows = spark.read.parquet(f"{scratch}/out").collect()
        reports.append(sorted(((r.window_end - BASE.replace(tzinfo=None)).seconds, str(r.host), r.missing, r.error_rate) for r in rows))
    early = [(0, "None", "metric", 4.0), (0, "y", "alert", 3.0)]
    assert reports[1] == [] and reports[3] == [*early, (20, "w", "metric", 5.0)]
    assert reports[-1] == [*reports[3], (90, "v", "metric", 6.0)]
