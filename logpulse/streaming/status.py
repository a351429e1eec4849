"""A current-status table per host and level, merged from the event-time metrics stream.

Each micro-batch merges its closed windows into the table and writes the version that has its number,
keeping per host and level the row with the latest window.  ``operators.state_tables.read_state`` reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logpulse.operators.state_tables import upsert_state
from logpulse.streaming.monitor import windowed_stream_metrics

STATUS_COLUMNS = ("host", "level", "window_start", "window_end", "count", "rate")


def start_status_upsert(
    items: DataFrame,
    path: str,
    checkpoint: str,
    window_s: int = 60,
    slide_s: int = 10,
    lateness_s: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start merging each micro-batch's closed windows into the status table at ``path``."""
    metrics = windowed_stream_metrics(items, window_s, slide_s, lateness_s)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_state(batch.select(*STATUS_COLUMNS), path, ["host", "level"], ["window_start"], version=batch_id)

    writer = metrics.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(merge)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
