"""Writers: date-partitioned replace, run folders, rejects tables, idempotent upserts, late-drop reports."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from logpulse.operators.state_tables import read_state
from logpulse.plans import backfill, topics
from logpulse.sources.files import write_by_date, write_run_folder
from logpulse.streaming.monitor import FileSinks, LateRows, event_time_items, quarantined_rows, start_monitor
from logpulse.streaming.sources import replay_archive
from tests.fixtures import write_archive

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _alerts(spark, days):
    rows = [(T0 + dt.timedelta(days=d), T0 + dt.timedelta(days=d, seconds=60), f"h{d}", 1.5) for d in days]
    return spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, host string, error_rate double")


def test_rerunning_a_date_replaces_only_that_date(spark, scratch):
    out = os.path.join(scratch, "alerts")
    write_by_date(_alerts(spark, [0, 1]), out)
    rerun = _alerts(spark, [1]).withColumn("error_rate", F.lit(2.5))
    write_by_date(rerun, out)
    rows = {(r["host"], r["error_rate"]) for r in spark.read.parquet(out).collect()}
    assert rows == {("h0", 1.5), ("h1", 2.5)}


def test_run_folder_is_replaced_whole(spark, scratch):
    out = os.path.join(scratch, "records")
    write_run_folder(_alerts(spark, [0, 1, 2]), out)
    write_run_folder(_alerts(spark, [5]), out)
    assert [r["host"] for r in spark.read.parquet(out).collect()] == ["h5"]


def test_storing_the_same_alert_state_twice_changes_nothing(spark, sf001, scratch):
    table = os.path.join(scratch, "state")
    state = backfill.host_alert_state(spark, sf001)
    for _ in range(2):
        backfill.store_alert_state(state, table)
        assert {tuple(r) for r in read_state(spark, table).collect()} == {tuple(r) for r in state.collect()}


def test_stored_metrics_are_replaced_by_later_ones_only(spark, scratch):
    table = os.path.join(scratch, "metrics")
    schema = "topic string, host string, level string, timestamp timestamp, count bigint, rate double"

    def store(*rows):
        topics.store_current_metrics(spark.createDataFrame([("m", h, "INFO", T0 + dt.timedelta(seconds=s), n, 0.1) for h, s, n in rows], schema), table)
        return {(r["host"], r["count"]) for r in read_state(spark, table).collect()}

    assert store(("h", 50, 5)) == {("h", 5)}
    assert store(("h", 0, 9), (None, 0, 1)) == {("h", 5), (None, 1)}
    os.makedirs(os.path.join(table, "version=2"))  # a write that was cut off
    assert store(("h", 50, 6)) == {("h", 6), (None, 1)}


def test_decoded_alerts_split_into_table_and_rejects(spark, sf001, scratch):
    decoded = topics.decode_alert_records(spark, sf001)
    ok, bad = os.path.join(scratch, "ok"), os.path.join(scratch, "bad")
    topics.write_decoded_alerts(decoded, ok, bad)
    assert spark.read.parquet(ok).count() + spark.read.parquet(bad).count() == decoded.count()
    assert spark.read.parquet(bad).where(F.col("status") == "ok").count() == 0


def test_quarantine_reasons(spark, sf001):
    rows = quarantined_rows(topics.read_records(spark, sf001, "log_records"))
    reasons = {r["reason"] for r in rows.select("reason").distinct().collect()}
    assert "no_event_time" in reasons and reasons & {"not_json", "null_value", "items_missing", "null_item", "items_not_array"}


def test_late_drops_are_reported(spark, scratch):
    write_archive(spark, scratch)
    late = LateRows()
    spark.streams.addListener(late)
    try:
        items = event_time_items(replay_archive(spark, os.path.join(scratch, "batches"), files_per_trigger=1))
        q = start_monitor(items, FileSinks(os.path.join(scratch, "out")), os.path.join(scratch, "ckpt"), 60, 10, 1.0,
                          lateness_s=10, trigger={"availableNow": True})
        q.awaitTermination()
        deadline = time.time() + 60
        while q.id not in late.ended and time.time() < deadline:  # reports arrive after the query has ended
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(late)
    reported = sum(op["numRowsDroppedByWatermark"] for p in q.recentProgress for op in p["stateOperators"])
    assert late.dropped[q.id] == reported >= 1


def test_compacted_archive_has_a_folder_per_date_and_one_without(spark, sf001, scratch):
    from logpulse.plans.archive_reports import compact_archive_by_event_date, write_compacted_archive

    out = os.path.join(scratch, "compacted")
    compacted = compact_archive_by_event_date(spark, sf001)
    write_compacted_archive(compacted, out)
    folders = sorted(os.listdir(out))
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in folders
    assert sum(f.startswith("event_date=20") for f in folders) >= 3
    back = spark.read.parquet(out)
    assert back.count() == compacted.count()


def test_batch_ingest_rerun_does_not_duplicate(spark, sf001, scratch):
    items, rejects = os.path.join(scratch, "items"), os.path.join(scratch, "rejects")
    checked = topics.checked_records(topics.read_records(spark, sf001, "log_records"))
    topics.write_ingest(checked, items, rejects)
    first = spark.read.parquet(items).count()
    topics.write_ingest(checked, items, rejects)
    assert spark.read.parquet(items).count() == first == topics.ingest_log_records(spark, sf001).count()
    assert spark.read.parquet(rejects).count() == topics.quarantine_bad_envelopes(spark, sf001).count()
