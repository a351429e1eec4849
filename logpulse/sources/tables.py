"""Readers for the stored tables: the log archive, topic captures, host registry and monitor settings.

Every reader takes the folder holding the tables; columns are selected lazily,
so Catalyst prunes the Parquet scan to what each job reads.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.operators.sizing import broadcast_if_small, materialize

LOG_ITEM_COLUMNS = ("batch_id", "envelope_key", "position", "timesatmp", "host", "level", "text", "received")
RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
RECORD_ID = ("topic", "partition", "offset")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_log_items(spark: SparkSession, folder: str) -> DataFrame:
    """The log archive: one row per item, as written by an at-least-once ingest."""
    return read_table(spark, folder, "log_items")


def read_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hosts")


def read_monitors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monitors")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a captured record delivered twice is one record."""
    return records.dropDuplicates(list(RECORD_ID))


def read_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A topic capture (``log_records``, ``metric_records`` or ``alert_records``), duplicates removed.

    Copies are found by the three id columns alone, and left out by their places in the files, so the
    records' contents are neither sorted nor shuffled.
    """
    rows = read_table(spark, folder, name).withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    places = rows.select(*RECORD_ID, "_place")
    again = places.groupBy(*[F.col(c).alias(f"_{c}") for c in RECORD_ID]).count().where("count > 1")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RECORD_ID])
    nth = F.row_number().over(Window.partitionBy(*RECORD_ID).orderBy("_place"))
    copies = places.join(again, same, "left_semi").withColumn("_nth", nth).where("_nth > 1")
    return rows.join(broadcast_if_small(materialize(copies.select("_place"))), "_place", "left_anti").drop("_place")
