"""Exact order statistics per group without sorting a whole group in one task.

The k-th smallest value of each group is found by narrowing a value range.
A pass counts a group's values per bucket of its current range (a partial +
final aggregate), a running sum over the (at most ``buckets``) bucket counts
locates the bucket holding rank k, and the next pass looks only inside that
bucket, whose bounds are the least and greatest values it holds.

Only the first pass reads all rows.  The rows lying in a chosen bucket are then
materialised, a small fraction of the input, and later passes read only those.
Values are whole numbers (microseconds here), so the search ends once a bucket
holds a single distinct value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators.sizing import broadcast_if_small, materialize

BUCKETS = 1 << 16


def _width(buckets: int) -> Column:
    """Bucket width covering ``[_lo, _hi]`` in at most ``buckets`` buckets."""
    return F.expr(f"greatest(CAST(1 AS BIGINT), div(_hi - _lo, {int(buckets)}) + 1)")


def _locate(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bucket counts (``keys, k, _b, _n, _bmin, _bmax``) -> the bucket holding rank ``k`` per key."""
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    located = counts.withColumn("_cum", F.sum("_n").over(running)).withColumn("_before", F.col("_cum") - F.col("_n"))
    hit = located.where((F.col("_before") < F.col("k")) & (F.col("_cum") >= F.col("k")))
    return hit.select(*keys, (F.col("k") - F.col("_before")).alias("k"), F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"))


def kth_smallest(
    rows: DataFrame,
    groups: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    buckets: int = BUCKETS,
) -> DataFrame:
    """Per group: ``*groups, rows`` and one column per entry of ``ranks`` holding the value of that rank.

    ``ranks`` maps an output name to an expression of ``rows`` (the group's row
    count) giving a 1-based rank.  ``value_col`` is a BIGINT; null values are
    ignored, and groups without any value give no row.  Nulls are counted out
    after aggregating rather than filtered first, so an expensive value
    expression is not copied into a pushed-down filter.
    """
    groups = list(groups)
    keys = [*groups, "q"]
    vals = rows.select(*groups, F.col(value_col).alias("_v"))
    stats = materialize(
        vals.groupBy(*groups)
        .agg(F.count("_v").alias("rows"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        .where(F.col("rows") > 0)
    )
    per_group = broadcast_if_small(stats.select(*groups, "_lo", _width(buckets).alias("_w")))

    # Pass 1 over all rows: one histogram per group serves every rank.
    bucket = F.expr("div(_v - _lo, _w)").alias("_b")
    hist = vals.join(per_group, groups).groupBy(*groups, bucket).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
    ).where(F.col("_n") > 0)
    wanted = stats.select(
        *groups,
        F.explode(F.array(*[F.struct(F.lit(n).alias("q"), r.cast("bigint").alias("k")) for n, r in ranks.items()])).alias("_t"),
    ).select(*groups, "_t.q", "_t.k")
    targets = materialize(_locate(hist.join(broadcast_if_small(wanted), groups), keys))

    # Later passes read only the rows inside the chosen buckets.
    chosen = broadcast_if_small(targets.where(F.col("_lo") < F.col("_hi")))
    candidates = materialize(
        vals.join(chosen, groups).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).select(*keys, "_v")
    )
    while targets.where(F.col("_lo") < F.col("_hi")).limit(1).count():
        done = targets.where(F.col("_lo") >= F.col("_hi"))
        open_t = broadcast_if_small(
            targets.where(F.col("_lo") < F.col("_hi")).withColumn("_w", _width(buckets))
        )
        inside = candidates.join(open_t, keys).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        counts = inside.groupBy(*keys, "k", bucket).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
        )
        targets = materialize(done.unionByName(_locate(counts, keys)))
        narrowed = broadcast_if_small(targets.where(F.col("_lo") < F.col("_hi")))
        candidates = materialize(
            candidates.join(narrowed.select(*keys, "_lo", "_hi"), keys)
            .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            .select(*keys, "_v")
        )
    picked = targets.groupBy(*groups).pivot("q", list(ranks)).agg(F.first("_lo"))
    return stats.select(*groups, "rows").join(picked, groups, "left")
