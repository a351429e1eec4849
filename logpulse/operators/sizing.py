"""Size-checked broadcasts and lineage cuts for the small tables jobs derive.

A side is broadcast only after its row count is measured below a bound; beyond
it the join stays a shuffle join.  Small derived tables are materialised once,
in the cluster's checkpoint folder, so a lost executor does not re-run the scan
that produced them.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor by the size-checked joins.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_dir(spark) -> str | None:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``), if any."""
    try:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:  # some session kinds refuse unknown keys instead of returning the default
        configured = None
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext
        return None


def shared_folder(spark) -> str:
    """The checkpoint folder; a local session without one gets a scratch folder.

    A cluster session must name one, since its executors cannot see this machine's disk.
    """
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="logpulse-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage; its rows are kept in the checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Hint a broadcast when ``df`` holds at most ``max_rows`` rows; otherwise leave it to a shuffle join.

    ``rows`` is the row count when the caller already measured it.
    """
    if (df.count() if rows is None else rows) <= max_rows:
        return F.broadcast(df)
    return df
