"""Small log tables built by the tests, with odd rows: late, early, duplicated, unparsable and null values."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from logpulse.streaming.sources import LOG_ITEMS_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def wire(seconds: float) -> str:
    """A wire-format time ``seconds`` after BASE, trailing zeros dropped."""
    t = at(seconds)
    frac = f"{t.microsecond // 1000:03d}".rstrip("0") or "0"
    return t.strftime("%Y-%m-%d %H:%M:%S") + "." + frac


# (batch, received second, event time text, host, level)
ARCHIVE_ROWS = [
    (0, 30, wire(5.1), "host1", "INFO"),
    (0, 30, wire(12), "host1", "ERROR"),
    (0, 30, wire(12), "host1", "ERROR"),
    (0, 30, wire(13), "host2", "WARN"),
    (0, 30, None, "host2", "ERROR"),
    (0, 30, "2024-01-01T00:00:05Z", "host1", "ERROR"),
    (1, 90, wire(80), "host1", "ERROR"),
    (1, 90, wire(2), "host2", "INFO"),
    (1, 90, wire(81), None, "ERROR"),
    (1, 90, wire(82), None, "ERROR"),
    (2, 150, wire(5), "host3", "DEBUG"),
    (2, 150, wire(85), "host1", "ERROR"),
    (2, 150, wire(65), "host1", "ERROR"),
    (2, 150, wire(86), "HOST1 ", "ERROR"),
    (3, 210, wire(210 + 400), "host1", "ERROR"),
    (3, 210, wire(160), "host4", "error"),
    (3, 210, wire(161), "host4", "ERROR"),
    (3, 210, wire(161), "host4", "ERROR"),
    (3, 210, wire(162.123), "host4", None),
    (4, 330, wire(300), "host5", "INFO"),
    (4, 330, wire(10), "host6", "INFO"),
]


def archive_rows():
    rows = []
    for i, (batch, recv, ts, host, level) in enumerate(ARCHIVE_ROWS):
        rows.append((batch, f"env-{batch}", i, ts, host, level, f"message {i}", at(recv)))
    return rows


def write_archive(spark: SparkSession, folder: str):
    """The archive as ``folder/log_items.parquet`` and as one file per batch under ``folder/batches``."""
    df = spark.createDataFrame(archive_rows(), LOG_ITEMS_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "log_items.parquet"))
    batches = sorted({r[0] for r in ARCHIVE_ROWS})
    for b in batches:
        write_batch_file(spark, folder, b)
    return batches


def write_batch_file(spark: SparkSession, folder: str, batch: int) -> None:
    rows = [r for r in archive_rows() if r[0] == batch]
    out = os.path.join(folder, "staging", f"b{batch}")
    spark.createDataFrame(rows, LOG_ITEMS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(out)
    part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
    os.makedirs(os.path.join(folder, "batches"), exist_ok=True)
    target = os.path.join(folder, "batches", f"batch-{batch:04d}.parquet")
    os.link(os.path.join(out, part), target)
    stamp = 1_700_000_000 + batch * 100
    os.utime(target, (stamp, stamp))
