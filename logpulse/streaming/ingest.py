"""Continuous ingest of input topics into the log table, with a rejects table.

A record delivered twice (same topic, partition and offset) is written once, however late its copy
comes.  Each micro-batch also writes the ids of its records; the next batches leave out ids that an
earlier one holds, reading only their own range of offsets.  All folders are ``<table>/batch_id=N``, in
overwrite mode, so a retried batch replaces its files; the checkpoint makes a restart resume after the
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.plans.topics import bad_records, checked_records, flatten_items
from logpulse.sources.tables import RECORD_ID, distinct_records
from logpulse.streaming.sources import is_directory


def new_records(batch: DataFrame, ids_path: str, batch_id: int) -> DataFrame:
    """The distinct records of ``batch`` that no other batch has written."""
    spark = batch.sparkSession
    batch = distinct_records(batch)
    if not is_directory(spark, ids_path):
        return batch
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    written = spark.read.parquet(ids_path).where((F.col("batch_id") != batch_id) & F.col("offset").between(low, high))
    return batch.join(written.select(*RECORD_ID), list(RECORD_ID), "left_anti")


def start_ingest(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest: good items to ``path/items``, bad records with a reason to ``path/rejects``."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = checked_records(new_records(batch, f"{base}/ids", batch_id)).persist()
        flatten_items(checked).write.mode("overwrite").parquet(f"{base}/items/batch_id={batch_id}")
        bad_records(checked).write.mode("overwrite").parquet(f"{base}/rejects/batch_id={batch_id}")
        checked.select(*RECORD_ID).write.mode("overwrite").parquet(f"{base}/ids/batch_id={batch_id}")
        checked.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
