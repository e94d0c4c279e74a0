"""Message-topic sources.

Jobs work on *records*: ``(topic, kpartition, koffset, key, value, msg_time)``
with binary key and value.  ``read_topic`` subscribes to a Kafka cluster with
Spark's Kafka source and renames its columns to this layout; a captured topic
stored as a table has the same layout already.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.topics import FOLDER_SCHEMA, FolderTopic
from tidewater.sources.tables import read_table

RECORD_COLUMNS = ["topic", "kpartition", "koffset", "key", "value", "msg_time"]


def records_from_kafka(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the record layout."""
    return df.select(
        "topic",
        F.col("partition").alias("kpartition"),
        F.col("offset").alias("koffset"),
        "key",
        "value",
        F.col("timestamp").alias("msg_time"),
    )


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    options: Optional[dict] = None,
) -> DataFrame:
    """Records of ``topics`` (comma-separated) from the earliest offset of every partition.

    As a stream, progress is kept in the query's checkpoint: a restarted
    query resumes after the last committed batch, and only a new query starts
    from ``starting_offsets``.  Needs the Spark Kafka connector on the
    classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if not streaming:
        reader = reader.option("endingOffsets", "latest")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return records_from_kafka(reader.load())


def stream_folder_topic(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Records of a folder topic as a stream, from the earliest on.

    The query's checkpoint holds which files it has read, so a restarted query goes on after them.  A batch that its
    publisher repeats comes again, as with a message broker; readers tell records apart by the ``seq`` in their headers.
    """
    # The folder must exist before its first record; names with an underscore hold no records.
    spark.range(0).write.mode("ignore").parquet(f"{topic.folder.rstrip('/')}/_created")
    reader = spark.readStream.schema(FOLDER_SCHEMA).option("recursiveFileLookup", "true")
    return reader.parquet(topic.folder)


def read_captured_topic(spark: SparkSession, data_dir: str, name: str = "topic_messages") -> DataFrame:
    """A topic captured into a table with the record layout."""
    return read_table(spark, data_dir, name)
