"""Notices for the people on call: one when a host's incident opens, one when it closes.

The alerts of closed windows feed a second stateful step that keeps each host's open incident.  A timer on the
watermark closes an incident whose next window passes without an alert, also when its host falls silent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from logpulse.functions.columns import is_error, per_second_rate
from logpulse.streaming.monitor import windowed_items

NOTICES = "host string, incident_start timestamp, notice string, at timestamp"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _Incidents(StatefulProcessor):
    """The open incident of a host, as the starts of its first and last window in milliseconds."""

    def __init__(self, window_ms: int, slide_ms: int) -> None:
        self.window_ms, self.slide_ms = window_ms, slide_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.incident = handle.getValueState("incident", "first long, last long")

    def notice(self, key: tuple, first: int, notice: str, at: int) -> Row:
        start, at = (dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc) for ms in (first, at))
        return Row(host=key[0], incident_start=start, notice=notice, at=at)

    def closes(self, last: int) -> int:
        """When the window after the last alerting one ends."""
        return last + self.slide_ms + self.window_ms

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        first, last = self.incident.get() if self.incident.exists() else (None, None)
        for start in sorted(row.start for row in rows):
            if first is None or start != last + self.slide_ms:
                if first is not None:
                    yield self.notice(key, first, "closed", self.closes(last))
                first = start
                yield self.notice(key, first, "opened", start + self.window_ms)
            last = start
        if self.closes(last) <= timerValues.getCurrentWatermarkInMs():
            yield self.notice(key, first, "closed", self.closes(last))
            self.incident.clear()
        else:
            self.incident.update((first, last))
            self.handle.registerTimer(self.closes(last))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        first, last = self.incident.get() if self.incident.exists() else (None, None)
        # The timer of an incident that went on, or closed, means nothing.
        if last is not None and self.closes(last) == expiredTimerInfo.getExpiryTimeInMs():
            self.incident.clear()
            yield self.notice(key, first, "closed", self.closes(last))

    def close(self) -> None:
        pass


def incident_notice_stream(
    items: DataFrame, window_s: int = 60, slide_s: int = 10, threshold: float = 1.0, lateness_s: int = 10, dedupe_keys=None
) -> DataFrame:
    """``host, incident_start, notice, at`` of a stream of items with event time ``t``, for append mode.

    An incident is a run of windows over ``threshold`` errors per second with starts one slide apart.
    """
    errors = windowed_items(items, window_s, slide_s, lateness_s, dedupe_keys).groupBy("w", "host").agg(F.count_if(is_error()).alias("n"))
    alerts = errors.where((F.col("n") >= 1) & (per_second_rate("n", window_s) > float(threshold)))
    alerts = alerts.select("host", F.unix_millis("w.start").alias("start"), F.window_time("w").alias("t"))
    return alerts.groupBy("host").transformWithState(_Incidents(window_s * 1000, slide_s * 1000), NOTICES, "append", "eventTime")


def start_notices(notices: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each notice once to the table at ``path``; a restart from the same checkpoint goes on where it stopped.

    The session's state store must be RocksDB: ``spark.sql.streaming.stateStore.providerClass`` set to ``ROCKSDB``.
    """
    writer = notices.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
