"""Sliding and tumbling event-time windows over row weights.

Windows are ``[start, start + W)`` with ``start`` a multiple of the slide ``S``
counted from the epoch, so each row lies in ``W / S`` windows.  Two plans give
the same rows:

* ``direct``: Spark's ``window`` expression expands each row into its windows
  and a partial + final hash aggregate sums the weights.
* ``panes``: rows are first summed per tumbling pane of length ``S`` (one
  partial aggregate over raw rows), and only the pane sums are expanded into
  the ``W / S`` windows (Li et al., "No Pane, No Gain", SIGMOD Record 2005).
  Raw rows are never copied, which matters when ``W / S`` is large.

Weights are per-row numbers that add up (1 for a count, 0/1 for a filtered count).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.times import MICROS_PER_SECOND, epoch_micros

# Slides per window above which the pane plan is used by default.
PANE_THRESHOLD = 2


def check_window(window_s: int, slide_s: int) -> None:
    """A window must be a positive whole number of positive slides."""
    if not isinstance(window_s, int) or not isinstance(slide_s, int):
        raise ValueError("window and slide must be whole seconds")
    if slide_s <= 0 or window_s <= 0:
        raise ValueError(f"window {window_s}s and slide {slide_s}s must be positive")
    if slide_s > window_s or window_s % slide_s:
        raise ValueError(f"window {window_s}s is not a multiple of slide {slide_s}s")


def pane_start(ts, slide_s: int) -> Column:
    """Epoch microseconds of the start of the slide-long pane holding ``ts``."""
    us = epoch_micros(ts)
    return us - F.pmod(us, F.lit(slide_s * MICROS_PER_SECOND))


def expand_panes(panes: DataFrame, pane_col: str, window_s: int, slide_s: int) -> DataFrame:
    """Replace ``pane_col`` (epoch micros) with ``window_start`` for each of the W/S windows holding it."""
    n = window_s // slide_s
    step = slide_s * MICROS_PER_SECOND
    offsets = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    return panes.select("*", offsets.alias("_k")).withColumn(
        "window_start_us", F.col(pane_col) - F.col("_k") * F.lit(step).cast("bigint")
    ).drop("_k")


def with_window_bounds(df: DataFrame, window_s: int, start_us: str = "window_start_us") -> DataFrame:
    return df.withColumn("window_start", F.timestamp_micros(F.col(start_us))).withColumn(
        "window_end", F.timestamp_micros(F.col(start_us) + F.lit(window_s * MICROS_PER_SECOND))
    )


def window_sums(
    rows: DataFrame,
    time_col: str,
    keys: Sequence[str],
    window_s: int,
    slide_s: int,
    weights: Mapping[str, Column],
    plan: str = "auto",
) -> DataFrame:
    """Sum ``weights`` per window and key: ``window_start, window_end, *keys, *weights``.

    Rows with a null time are left out.  Only (window, key) groups holding at
    least one row appear.
    """
    check_window(window_s, slide_s)
    if plan == "auto":
        plan = "panes" if window_s // slide_s > PANE_THRESHOLD else "direct"
    keys = list(keys)
    # Rows without a time are not filtered out before aggregating: the optimizer would copy the
    # (costly) time parse into a pushed-down filter.  They land in a null pane with a zero row
    # count instead, and groups without counted rows are dropped after the aggregate, where no
    # filter can be pushed below it.
    present = F.col(time_col).isNotNull().cast("int")
    sums = {**weights, "_rows": present}
    if plan == "direct":
        win = F.window(time_col, f"{window_s} seconds", f"{slide_s} seconds")
        out = rows.groupBy(win.alias("w"), *keys).agg(*[F.sum(w).alias(n) for n, w in sums.items()])
        return out.where(F.col("_rows") > 0).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, *weights.keys()
        )
    if plan != "panes":
        raise ValueError(f"unknown plan {plan!r}")
    panes = rows.groupBy(pane_start(time_col, slide_s).alias("pane_us"), *keys).agg(
        *[F.sum(w).alias(n) for n, w in sums.items()]
    )
    windows = expand_panes(panes, "pane_us", window_s, slide_s)
    out = windows.groupBy("window_start_us", *keys).agg(*[F.sum(n).alias(n) for n in sums])
    out = out.where(F.col("_rows") > 0)
    return with_window_bounds(out, window_s).select("window_start", "window_end", *keys, *weights.keys())
