"""File and Kafka sinks for job results.

File forms are idempotent: a date-partitioned result replaces only the dates it
holds (dynamic partition overwrite), and a run folder is replaced whole, so a
rerun or retried task leaves no duplicates.  Kafka writes ask for
acknowledgement from all in-sync replicas; Kafka consumers must tolerate the
duplicates an at-least-once retry can produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.times import utc_date

# Tasks (and so files) each output partition value is spread over.
SPREAD = 16


def spread_by(df: DataFrame, col: str, buckets: int = SPREAD) -> DataFrame:
    """Cluster rows by ``col`` for a partitioned write, each value split over ``buckets`` tasks.

    Every task then writes few partition folders (no file per task and date), and
    a value holding a third of all rows still goes to ``buckets`` tasks, not one.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    return df.repartition(F.col(col), salt)


def write_by_date(df: DataFrame, path: str, time_col: str = "window_start", date_col: str = "date") -> None:
    """Write ``df`` partitioned by the UTC date of ``time_col``; rerunning a date replaces that date only."""
    (
        spread_by(df.withColumn(date_col, utc_date(time_col)), date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def write_run_folder(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as one folder, replacing the folder whole on rerun."""
    if partition_by:
        df = spread_by(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def kafka_writer_options(servers: str, topic: str) -> dict[str, str]:
    """Options of Spark's Kafka sink: explicit topic, acknowledgement from all replicas."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all"}


def write_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value`` binary records to a Kafka topic (needs the spark-sql-kafka package)."""
    records.select("key", "value").write.format("kafka").options(**kafka_writer_options(servers, topic)).save()
