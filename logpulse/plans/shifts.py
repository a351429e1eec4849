"""Lasting changes of a host's error rate, as against single bad hours."""

from __future__ import annotations

import datetime as dt
from bisect import insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.columns import ERROR_LEVEL
from logpulse.functions.times import epoch_micros
from logpulse.plans.archive_items import timed_items

UTC = dt.timezone.utc
HOUR_S = 3600


def best_cuts(counts: list[int], shortest: int = 6, cut_cost: int = 5) -> list[int]:
    """Where to cut ``counts`` into runs of at least ``shortest`` so that the total cost is least.

    A run costs its distance from its median, a cut ``cut_cost`` times one more than the mean step between neighbours.
    Of equal costs, the fewest cuts count, then the earliest.  All costs are multiplied by the number of steps, which
    keeps them whole.
    """
    n, steps = len(counts), max(1, len(counts) - 1)
    cut = cut_cost * (steps + sum(abs(b - a) for a, b in zip(counts, counts[1:])))
    best: list[tuple | None] = [(0, 0, ())] + [None] * n
    for begin in range(n):
        if best[begin] is None:
            continue
        cost, cuts, places = best[begin]
        if begin:
            cost, cuts, places = cost + cut, cuts + 1, (*places, begin)
        run: list[int] = []
        apart = 0
        for end in range(begin, n):
            # A new value adds its distance from the median, which lies between the two middle ones.
            x, size = counts[end], len(run)
            if size:
                low, high = run[(size - 1) // 2], run[size // 2]
                apart += low - x if x < low else x - high if x > high else 0
            insort(run, x)
            if end + 1 - begin >= shortest:
                found = cost + apart * steps, cuts, places
                if best[end + 1] is None or found < best[end + 1]:
                    best[end + 1] = found
    return list(best[n][2]) if best[n] else []


def error_rate_shifts(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=UTC),
    hours: int = 144,
    shortest: int = 6,
    cut_cost: int = 5,
) -> DataFrame:
    """When each host's hourly ERROR count changed for good, with the rates before and after.

    Items are counted by Spark; what is searched for cuts is one short row of hourly counts for each host.
    """
    hour = F.floor((epoch_micros("t") - int(start.timestamp()) * 1_000_000) / (HOUR_S * 1_000_000)).cast("int")
    counted = timed_items(spark, folder).where(F.col("level") == ERROR_LEVEL).groupBy("host", hour.alias("hour")).agg(F.count("*").alias("n"))
    counted = counted.where(F.col("hour").between(0, hours - 1))
    by_host = counted.groupBy("host").agg(F.collect_list(F.struct("hour", "n")).alias("found"))

    @F.udf("array<struct<hour: int, before: double, after: double>>", useArrow=True)
    def shifts(found):
        counts = [0] * hours
        for row in found:
            counts[row["hour"]] = row["n"]
        ends = [0, *best_cuts(counts, shortest, cut_cost), hours]
        rates = [sum(counts[a:b]) * 1000.0 / ((b - a) * HOUR_S * 1000) for a, b in zip(ends, ends[1:])]
        return list(zip(ends[1:-1], rates, rates[1:]))

    rows = by_host.select("host", F.inline(shifts("found")))
    shift_at = F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("hour") * HOUR_S)
    return rows.select("host", shift_at.alias("shift_at"), F.col("before").alias("rate_before"), F.col("after").alias("rate_after"))
