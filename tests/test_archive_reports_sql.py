"""Archive report jobs against their DuckDB reference SQL on the sf0.01 tables."""

import os

import pytest

from logpulse.plans import archive_reports, reference_sql
from tests.compare import assert_same

JOBS = [
    "host_activity_summary",
    "level_vocabulary_report",
    "unknown_hosts_report",
    "time_quality_by_host",
    "dedupe_archived_items",
    "envelope_integrity",
    "compact_archive_by_event_date",
    "retired_hosts_logging",
    "silent_hosts",
    "stamp_wire_times",
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_root, copy, name):
    folder = os.path.join(data_root, copy)
    df = getattr(archive_reports, name)(spark, folder)
    n = assert_same(df, folder, reference_sql(name))
    assert n > 0
