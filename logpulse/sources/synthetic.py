"""Seeded synthetic input records for loading a monitor.

Each envelope gets 1 to 9 items (uniform) with hosts drawn uniformly from the
host registry, levels drawn uniformly from the five proper levels (or one fixed
level, not validated), a UUID as text and a UUID record key.  Every draw is a
hash of (seed, envelope id, item position, purpose), so the rows do not depend
on partitioning, task order or cluster size.  Hosts are numbered by hash bucket and
name, and each item joins the host whose number it drew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.codecs import utf8
from logpulse.functions.columns import LOG_LEVELS
from logpulse.functions.envelopes import envelope_json
from logpulse.functions.times import MICROS_PER_SECOND, format_wire_time
from logpulse.operators.sizing import broadcast_if_small

MAX_ITEMS = 9
# Groups in which hosts are numbered.
HOST_BUCKETS = 1024
DEFAULT_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def draw(seed: int, *parts) -> Column:
    """A deterministic 48-bit unsigned draw from the hash of ``seed`` and ``parts``."""
    text = F.concat_ws("|", F.lit(str(seed)), *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("bigint")


def uuid4_text(seed: int, *parts) -> Column:
    """Version-4 UUID text from a hash: version nibble 4, variant bits 10."""
    h = F.sha2(F.concat_ws("|", F.lit(str(seed)), *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts]), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )


def generate_records(
    spark: SparkSession,
    hosts: DataFrame,
    envelopes: int,
    seed: int = 42,
    level: str | None = None,
    start: dt.datetime = DEFAULT_START,
    spacing_ms: int = 1000,
    partitions: int | None = None,
) -> DataFrame:
    """``envelope_id, key, value, n_items``: ``envelopes`` keyed JSON envelopes starting at ``start``.

    Envelope ``i`` is stamped ``start + i * spacing_ms`` plus a drawn jitter below
    ``spacing_ms``; its items follow one millisecond apart.
    """
    registry = numbered_hosts(hosts)
    n_hosts = registry.count()
    if n_hosts == 0:
        raise ValueError("the host registry is empty")
    ids = spark.range(0, envelopes, numPartitions=partitions) if partitions else spark.range(0, envelopes)
    env = ids.withColumnRenamed("id", "envelope_id")
    eid = F.col("envelope_id")
    n_items = (draw(seed, eid, "n") % MAX_ITEMS + 1).cast("int")
    start_us = int(start.timestamp() * MICROS_PER_SECOND)
    env_us = F.lit(start_us) + eid * F.lit(spacing_ms * 1000) + (draw(seed, eid, "jitter") % spacing_ms) * F.lit(1000)
    levels = F.array(*[F.lit(v) for v in LOG_LEVELS])

    pos = F.col("position")
    lvl = F.lit(level) if level is not None else F.element_at(levels, (draw(seed, eid, pos, "level") % 5 + 1).cast("int"))
    items = env.select("envelope_id", F.explode(F.sequence(F.lit(0), n_items - 1)).alias("position")).select(
        "envelope_id",
        "position",
        (draw(seed, eid, pos, "host") % F.lit(n_hosts)).alias("number"),
        format_wire_time(F.timestamp_micros(env_us + pos.cast("bigint") * F.lit(1000))).alias("timesatmp"),
        lvl.alias("level"),
        uuid4_text(seed, eid, pos, "text").alias("text"),
    )
    item = F.struct("position", F.struct("timesatmp", "host", "level", "text").alias("item"))
    packed = items.join(broadcast_if_small(registry, rows=n_hosts), "number").groupBy("envelope_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return packed.select(
        "envelope_id",
        utf8(uuid4_text(seed, eid, "key")).alias("key"),
        utf8(envelope_json(F.transform("items", lambda x: x["item"]))).alias("value"),
        F.size("items").alias("n_items"),
    )


def numbered_hosts(hosts: DataFrame) -> DataFrame:
    """``number`` (0, 1, 2, …) and ``host`` of each distinct non-null host, the same for any partitioning."""
    names = hosts.select("host").where(F.col("host").isNotNull()).distinct()
    names = names.withColumn("bucket", F.pmod(F.xxhash64("host"), F.lit(HOST_BUCKETS)))
    sizes = names.groupBy("bucket").count()
    before = sizes.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("before"))
    nth = F.row_number().over(Window.partitionBy("bucket").orderBy("host"))
    return names.withColumn("nth", nth).join(before, "bucket").select((F.col("before") + F.col("nth") - 1).alias("number"), "host")
