"""Stored tables of the latest state per key.

A table is a folder of complete versions, ``path/version=N``.  An upsert merges its rows into the latest
version and writes the next one, so readers never meet a half-written table, and an older row never
replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def merge_latest(current: DataFrame, updates: DataFrame, keys, order_cols) -> DataFrame:
    """Per key the row with the greatest ``order_cols``; among equal ones, an update."""
    both = current.withColumn("_update", F.lit(0)).unionByName(updates.withColumn("_update", F.lit(1)))
    payload = [c for c in current.columns if c not in keys]
    best = F.max_by(F.struct(*payload), F.struct(*order_cols, "_update"))
    merged = both.groupBy(*keys).agg(best.alias("_b"))
    return merged.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in payload])


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions at ``path`` and whether each was written to its end."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    versions = {p.getName().removeprefix("version="): p for p in found if p.getName().startswith("version=")}
    return {int(v): fs.exists(hadoop.Path(p, "_SUCCESS")) for v, p in versions.items()}


def read_state(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The latest complete version (below version ``before``, if given); None without one."""
    versions = [v for v, whole in _versions(spark, path).items() if whole and (before is None or v < before)]
    return spark.read.parquet(f"{path}/version={max(versions)}") if versions else None


def upsert_state(updates: DataFrame, path: str, keys, order_cols, version: int | None = None) -> None:
    """Merge ``updates`` into the table at ``path`` and write the result as its next version.

    A stream passes its batch number as ``version``: a retried batch then rewrites its own version from the
    same earlier one.
    """
    spark = updates.sparkSession
    current = read_state(spark, path, before=version)
    merged = merge_latest(updates.limit(0) if current is None else current, updates, list(keys), list(order_cols))
    if version is None:
        merged.write.parquet(f"{path}/version={max(_versions(spark, path), default=-1) + 1}")
    else:
        merged.write.mode("overwrite").parquet(f"{path}/version={version}")
