"""Typed readers for the sensor tables.

Every reader declares its schema instead of inferring it, so a job fails fast on
a schema change and the scan reads only the columns a query uses (Catalyst
prunes the declared schema down to the referenced columns and pushes filters
into the Parquet reader).
"""

from __future__ import annotations

import posixpath
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the tables the jobs read.
SCHEMAS = {
    "sensor_readings": "seq bigint, id int, ts bigint, vc int, arrival_time timestamp",
    "sensor_lines": "seq bigint, value string, arrival_time timestamp",
    "text_lines": "seq bigint, value string",
    "numbers": "seq bigint, value int",
    "keyed_lines": "seq bigint, side int, value string",
    "control_values": "seq bigint, value string, arrival_time timestamp",
    "topic_messages": "topic string, kpartition int, koffset bigint, key binary, value binary, msg_time timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a Parquet file or folder)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: Optional[int] = None,
) -> DataFrame:
    """The same table as a stream of files.

    New Parquet files that appear for the table are picked up by later
    micro-batches; the source records which files it has read in the query's
    checkpoint, so a restart reads no file twice.
    """
    path = table_path(data_dir, name)
    # A glob lets the file source watch a single-file table as well as a folder.
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
