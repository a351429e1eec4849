"""A synthetic input load for a monitor, as large as the host registry calls for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logpulse.sources.synthetic import DEFAULT_START, generate_records
from logpulse.sources.tables import read_hosts

ENVELOPES_PER_HOST = 50


def generate_synthetic_records(
    spark: SparkSession,
    folder: str,
    seed: int = 42,
    level: str | None = None,
    start: dt.datetime = DEFAULT_START,
    envelopes: int | None = None,
) -> DataFrame:
    """Seeded envelopes with hosts drawn from the registry; by default ``ENVELOPES_PER_HOST`` for each of its rows."""
    hosts = read_hosts(spark, folder)
    if envelopes is None:
        envelopes = ENVELOPES_PER_HOST * hosts.count()
    return generate_records(spark, hosts, envelopes, seed=seed, level=level, start=start)
