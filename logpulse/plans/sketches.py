"""Sketch-based and heavy-hitter reports.

* Distinct hosts per sliding window: one HyperLogLog sketch per slide-long
  pane, merged into each of the ``W / S`` windows holding the pane.  Sketches
  are fixed-size, so the work per window does not grow with traffic.
* Heavy hitters per hour: hosts with at least a given share of the hour's
  ERROR items.  Counts come from a partial + final aggregate per (hour, host),
  exact and therefore within any error bound; a hot host is absorbed by the
  map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.columns import ERROR_LEVEL
from logpulse.functions.times import floor_time
from logpulse.operators.windows import check_window, expand_panes, pane_start, with_window_bounds
from logpulse.plans.archive_items import timed_items

HOUR_S = 3600


def approx_distinct_hosts_per_window(
    spark: SparkSession, folder: str, window_s: int = 60, slide_s: int = 10, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct non-null hosts per sliding window (HLL, relative standard error ~0.8% at k=14)."""
    check_window(window_s, slide_s)
    items = timed_items(spark, folder)
    # The sketch skips empty strings, so each host gets a letter before it.
    # Rows without time or host are counted out after aggregating, not filtered first, so the
    # event-time parse is not copied into a pushed-down filter.
    kept = F.col("t").isNotNull() & F.col("host").isNotNull()
    panes = items.groupBy(pane_start("t", slide_s).alias("pane_us")).agg(
        F.hll_sketch_agg(F.when(kept, F.concat(F.lit("h"), "host")), lg_config_k).alias("_sk"), F.count_if(kept).alias("_rows")
    ).where(F.col("_rows") > 0)
    windows = expand_panes(panes, "pane_us", window_s, slide_s)
    merged = windows.groupBy("window_start_us").agg(F.hll_union_agg("_sk").alias("_sk"))
    out = with_window_bounds(merged, window_s)
    return out.select("window_start", "window_end", F.hll_sketch_estimate("_sk").cast("double").alias("hosts_estimate"))


def heavy_hitter_hosts(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Per event-time hour, hosts sending at least ``min_share`` of the hour's ERROR items, with their counts."""
    errors = timed_items(spark, folder).where(F.col("level") == ERROR_LEVEL)
    per_host = errors.groupBy(floor_time("t", HOUR_S).alias("hour"), "host").agg(
        F.count_if(F.col("t").isNotNull()).alias("errors_estimate")
    ).where(F.col("errors_estimate") >= 1)
    totals = per_host.groupBy("hour").agg(F.sum("errors_estimate").alias("_total"))
    shares = per_host.join(totals, "hour")
    return shares.where(F.col("errors_estimate") >= F.lit(min_share) * F.col("_total")).select(
        "hour", "host", "errors_estimate"
    )
