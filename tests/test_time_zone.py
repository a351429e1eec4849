"""Jobs give the same instants, dates and wire texts whatever the session time zone."""

import pytest
from pyspark.sql import functions as F

from logpulse.plans import archive_reports, backfill, lateness, stream_replay

JOBS = [backfill.daily_log_metrics, archive_reports.stamp_wire_times, archive_reports.compact_archive_by_event_date,
        archive_reports.silent_hosts, lateness.event_lag_percentiles, stream_replay.stream_log_metrics]


def portable(df):
    """Timestamps as epoch microseconds and dates as epoch days, which do not depend on the session zone."""
    cols = []
    for c, t in df.dtypes:
        cols.append(F.unix_micros(c).alias(c) if t == "timestamp" else F.unix_date(c).alias(c) if t == "date" else F.col(c))
    return {tuple(r) for r in df.select(*cols).collect()}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_time_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = portable(job(spark, sf001))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = portable(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted and utc
