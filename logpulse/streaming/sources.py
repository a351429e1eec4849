"""Streaming sources: Kafka topics, and stored tables replayed as streams.

Kafka needs the ``org.apache.spark:spark-sql-kafka-0-10`` package on the
cluster; the reader gives the Kafka source layout (``key, value, topic,
partition, offset, timestamp, timestampType``) that every job here reads.
Stored captures in that layout, and the log archive, can be replayed through
Spark's file source.  By default one trigger reads all files there are: the
watermark rises between triggers, so a limit would make rows late only because
of the file they are stored in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("envelope_key", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("timesatmp", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("received", T.TimestampType()),
    ]
)

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def kafka_reader_options(servers: str, topics: str, starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source.  Offsets live in the query checkpoint, not in consumer groups."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topics, "startingOffsets": starting_offsets}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_topic(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics (comma-separated) as a stream in the Kafka source layout."""
    opts = kafka_reader_options(servers, topics, starting_offsets, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load()


def replay_files(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Stored Parquet files as a stream; with ``files_per_trigger``, so many per micro-batch in arrival order."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def replay_archive(spark: SparkSession, path: str, files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """The log archive as a stream."""
    return replay_files(spark, path, LOG_ITEMS_SCHEMA, files_per_trigger, glob)


def replay_capture(spark: SparkSession, path: str, files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """A topic capture in the Kafka source layout as a stream."""
    return replay_files(spark, path, RECORDS_SCHEMA, files_per_trigger, glob)


def heartbeat(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """A ``rate`` stream to union with processing-time input, so windows keep closing when input stops."""
    return spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second)).load()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system the cluster uses."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory())


def replay_table(spark: SparkSession, folder: str, table: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table ``folder/<table>.parquet``, written either as a folder of files or as one file.

    The file source needs a folder: a table folder is read as it is, a single
    file through its parent folder with a file-name filter.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        return replay_files(spark, path, schema, files_per_trigger)
    return replay_files(spark, folder, schema, files_per_trigger, glob=f"{table}.parquet")
