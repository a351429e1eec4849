"""Every valid monitor as its own Structured Streaming query.

Each row of the monitor settings becomes one monitoring query with its own
window, slide, threshold, sinks and checkpoint (``<checkpoint_base>/<monitor>``);
invalid rows are refused before anything starts (see
``plans.fleet.monitor_settings_check`` for the reasons).  Input records come from
a caller-supplied function of the input topic (a Kafka subscription, or a stored
capture filtered to the topic), so the same code runs live and in replays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logpulse.plans.fleet import resolved_settings
from logpulse.streaming.monitor import RECORD_ITEM_ID, KafkaSinks, record_slides, start_monitor


def monitor_plan(monitors: DataFrame) -> list[dict]:
    """The valid monitors as plain settings (a configuration table of a few rows)."""
    settings = resolved_settings(monitors, digits_only=True).where("valid AND input_kafka_topic IS NOT NULL")
    return [r.asDict() for r in settings.collect()]


def kafka_sinks_for(default_servers: str) -> Callable[[dict], KafkaSinks]:
    """Sinks on each monitor's own broker (or ``default_servers``) and its metrics and alerts topics."""

    def make(m: dict) -> KafkaSinks:
        return KafkaSinks(m.get("kafka_broker_server") or default_servers, m["out_kafka_topic"], m["alert_kafka_topic"])

    return make


def start_fleet(
    monitors: DataFrame,
    records_for: Callable[[str], DataFrame],
    sinks_for: Callable[[dict], object],
    checkpoint_base: str,
    trigger: dict | None = None,
) -> dict[str, StreamingQuery]:
    """Start one monitoring query per valid monitor; returns the queries by monitor name.

    Lateness is each monitor's slide; copies of a record count once.
    """
    queries = {}
    for m in monitor_plan(monitors):
        name = m["monitor"]
        queries[name] = start_monitor(
            record_slides(records_for(m["input_kafka_topic"]), int(m["slide_s"])),
            sinks_for(m),
            f"{checkpoint_base.rstrip('/')}/{name}",
            int(m["window_s"]),
            int(m["slide_s"]),
            float(m["threshold"]),
            trigger=trigger,
            dedupe_keys=RECORD_ITEM_ID,
        )
    return queries
