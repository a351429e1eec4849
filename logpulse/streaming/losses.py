"""Metrics records and alerts that monitors lost, reported from their topics while they run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logpulse.plans.published import lost_records


def start_loss_reports(
    metrics: DataFrame, alerts: DataFrame, monitors: DataFrame, path: str, checkpoint: str, lateness_s: int = 60, trigger: dict | None = None
) -> StreamingQuery:
    """Write each row of ``lost_records`` once to the table at ``path``; a restart from the same checkpoint goes on where it stopped."""
    found = lost_records(metrics, alerts, monitors, lateness_s)
    writer = found.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
