"""Backfill jobs against their DuckDB reference SQL on the sf0.01 tables."""

import os

import pytest

from logpulse.plans import backfill, reference_sql
from tests.compare import assert_same

JOBS = [
    "backfill_log_metrics",
    "backfill_error_alerts",
    "processing_time_log_metrics",
    "processing_time_error_alerts",
    "per_batch_log_metrics",
    "per_batch_error_alerts",
    "daily_log_metrics",
    "datacenter_log_metrics",
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_metric_records_match_reference_sql_as_parsed_json(spark, data_root, copy):
    folder = os.path.join(data_root, copy)
    df = backfill.backfill_metric_records(spark, folder)
    n = assert_same(df, folder, reference_sql("backfill_metric_records"), json_cols=("key", "value"))
    assert n > 0


def test_alert_records_decode_back_to_alerts(spark, sf001):
    import struct

    records = {(r["window_start"], None if r["key"] is None else bytes(r["key"]).decode()): struct.unpack(">d", bytes(r["value"]))[0]
               for r in backfill.backfill_alert_records(spark, sf001).collect()}
    alerts = {(r["window_start"], r["host"]): r["error_rate"] for r in backfill.backfill_error_alerts(spark, sf001).collect()}
    assert records == alerts and alerts
