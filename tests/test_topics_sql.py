"""Topic capture and monitor settings jobs against their DuckDB reference SQL on the sf0.01 tables."""

import os

import pytest

from logpulse.plans import fleet, reference_sql, topics
from tests.compare import assert_same

JOBS = [
    (topics, "quarantine_bad_envelopes"),
    (topics, "ingest_log_records"),
    (topics, "input_topic_throughput"),
    (topics, "offset_gaps"),
    (fleet, "monitor_settings_check"),
    (topics, "redelivery_report"),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference_sql(spark, data_root, copy, module, name):
    folder = os.path.join(data_root, copy)
    df = getattr(module, name)(spark, folder)
    n = assert_same(df, folder, reference_sql(name))
    assert n > 0
