"""Append-mode stream results computed over a stored archive in one batch job.

An event-time stream replayed one micro-batch per ingest batch behaves as
follows (Structured Streaming's watermark rules):

* the watermark before batch ``b`` is the greatest event time of all earlier
  batches minus the allowed lateness (none before the first batch);
* a row adds to one of its windows only if that window ends after the
  watermark in force when the row's batch starts, otherwise the row is dropped
  from that window as late;
* a window is emitted, once, when it ends at or before the watermark, so after
  the last batch exactly the windows ending by the final watermark are out.

These functions compute the same rows, and the late drops, with joins and
aggregates over the whole archive instead of one trigger per batch.  The
per-batch watermark table is one row per batch; its prefix maximum is taken in
blocks so no step sees all batches in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.times import MICROS_PER_SECOND, epoch_micros
from logpulse.operators.sizing import broadcast_if_small, materialize
from logpulse.operators.windows import check_window, expand_panes, pane_start, with_window_bounds

# Batches per block in the blocked prefix maximum.
PREFIX_BLOCK = 4096


def prefix_max_before(table: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows with a smaller ``order_col`` (null for the first).

    Two levels: the maximum of each block of :data:`PREFIX_BLOCK` consecutive
    orders, a prefix over the (few) blocks, then a prefix inside each block.
    """
    blocked = table.withColumn("_block", F.floor(F.col(order_col) / F.lit(PREFIX_BLOCK)))
    blocks = blocked.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    before_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before_block", F.max("_block_max").over(before_blocks)).drop("_block_max")
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    with_inside = blocked.withColumn("_before_inside", F.max(value_col).over(inside))
    joined = with_inside.join(broadcast_if_small(blocks), "_block")
    return joined.withColumn(out_col, F.greatest("_before_block", "_before_inside")).drop(
        "_block", "_before_block", "_before_inside"
    )


class Replay:
    """Watermarks of an archive replayed one micro-batch per ``batch_col`` value.

    ``keep`` says which rows the stream keeps (event time present, untrusted
    clocks removed); the others are carried with zero weight and their groups
    dropped after aggregating, rather than filtered first, so the event-time
    parse is not copied into a pushed-down filter.  ``watermarks`` has one row per batch
    with ``watermark_us`` (epoch micros, null before the first batch);
    ``final_watermark_us`` is the watermark after the last batch.
    """

    def __init__(
        self,
        rows: DataFrame,
        batch_col: str,
        time_col: str,
        lateness_s: int = 10,
        keep: Column | None = None,
    ):
        keep = F.col(time_col).isNotNull() if keep is None else (keep & F.col(time_col).isNotNull())
        self.rows = rows.withColumn("_keep", F.coalesce(keep, F.lit(False)))
        self.batch_col = batch_col
        self.time_col = time_col
        delay = lateness_s * MICROS_PER_SECOND
        kept_us = F.when(F.col("_keep"), epoch_micros(time_col))
        per_batch = self.rows.groupBy(batch_col).agg(F.max(kept_us).alias("_max_us"))
        # One row per batch: materialised once, so the prefix steps below read it, not the archive.
        per_batch = materialize(per_batch.where(F.coalesce(F.col("_max_us").isNotNull(), F.lit(False))))
        before = self.latest_before(per_batch)
        table = materialize(before.select(batch_col, (F.col("_before_us") - F.lit(delay)).alias("watermark_us"), "_max_us"))
        summary = table.agg(F.max("_max_us").alias("final"), F.count(F.lit(1)).alias("batches")).first()
        self.final_watermark_us = None if summary["final"] is None else summary["final"] - delay
        self.watermarks = broadcast_if_small(table.select(batch_col, "watermark_us"), rows=summary["batches"])

    def latest_before(self, per_batch: DataFrame) -> DataFrame:
        """Adds ``_before_us``: the greatest event time of all earlier batches, which sets a batch's watermark."""
        return prefix_max_before(per_batch, self.batch_col, "_max_us", "_before_us")

    def pane_sums(self, keys: Sequence[str], slide_s: int, weights: Mapping[str, Column]) -> DataFrame:
        """Weights summed per batch, slide-long pane and key, with the batch's watermark."""
        kept = F.col("_keep")
        panes = self.rows.groupBy(self.batch_col, pane_start(self.time_col, slide_s).alias("pane_us"), *keys).agg(
            *[F.sum(F.when(kept, w).otherwise(0)).alias(n) for n, w in weights.items()],
            F.count_if(kept).alias("_rows"),
        )
        return panes.where(F.col("_rows") > 0).join(self.watermarks, self.batch_col)

    def _windows(self, keys, window_s, slide_s, weights) -> DataFrame:
        check_window(window_s, slide_s)
        windows = expand_panes(self.pane_sums(keys, slide_s, weights), "pane_us", window_s, slide_s)
        end_us = F.col("window_start_us") + F.lit(window_s * MICROS_PER_SECOND)
        return windows.withColumn(
            "_late", F.coalesce(end_us <= F.col("watermark_us"), F.lit(False))
        )

    def window_sums(self, keys: Sequence[str], window_s: int, slide_s: int, weights: Mapping[str, Column]) -> DataFrame:
        """The rows the append-mode stream emits: ``window_start, window_end, *keys, *weights``."""
        keys = list(keys)
        counted = self._windows(keys, window_s, slide_s, weights).where(~F.col("_late"))
        out = counted.groupBy("window_start_us", *keys).agg(*[F.sum(n).alias(n) for n in weights])
        closed = self._closed(out, window_s)
        return with_window_bounds(closed, window_s).select("window_start", "window_end", *keys, *weights.keys())

    def late_sums(self, keys: Sequence[str], window_s: int, slide_s: int, weights: Mapping[str, Column]) -> DataFrame:
        """Weights the stream drops as late, per window and key (all windows, closed or not)."""
        keys = list(keys)
        late = self._windows(keys, window_s, slide_s, weights).where(F.col("_late"))
        out = late.groupBy("window_start_us", *keys).agg(*[F.sum(n).alias(n) for n in weights])
        return with_window_bounds(out, window_s).select("window_start", "window_end", *keys, *weights.keys())

    def _closed(self, df: DataFrame, window_s: int) -> DataFrame:
        if self.final_watermark_us is None:
            return df.where(F.lit(False))
        end_us = F.col("window_start_us") + F.lit(window_s * MICROS_PER_SECOND)
        # Null-tolerant on purpose: a strict comparison would let the optimizer infer a not-null
        # filter on the pane and push it, with the event-time parse, below the aggregates.
        return df.where(F.coalesce(end_us <= F.lit(self.final_watermark_us), F.lit(False)))
