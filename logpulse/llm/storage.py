"""Intermediate tables in the storage that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from logpulse.operators.sizing import shared_folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps start from the files, so a lost executor never repeats the work before them, and
    steps that could order rows differently on a second run are run once only.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
