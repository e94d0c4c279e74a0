"""File sinks: hourly folders of JSON lines, and exactly-once batch folders.

Spark's streaming file sink logs every committed file in the output folder's
``_spark_metadata``; batch readers of that folder list only committed files,
so lines of an unfinished micro-batch are never visible.  A micro-batch is
the unit of rolling and of commit: files close at every trigger, and
``maxRecordsPerFile`` caps their size.
"""

from __future__ import annotations

import uuid
from typing import Optional

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions._cols import ColumnOrName, col

# Folder name of an arrival hour: UTC date and hour.
HOUR_BUCKET = "yyyy-MM-dd HH"
# About 1 MiB of ~50-byte JSON lines per file.
RECORDS_PER_FILE = 20_000


def hour_bucket(time_col: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH`` of a timestamp, in the session zone (UTC)."""
    return F.date_format(col(time_col), HOUR_BUCKET)


def start_bucketed_lines(
    lines: DataFrame,
    output_dir: str,
    checkpoint: str,
    bucket: str = "bucket",
    trigger_seconds: Optional[int] = 2,
    available_now: bool = False,
    records_per_file: int = RECORDS_PER_FILE,
) -> StreamingQuery:
    """Write a stream of ``(bucket, value)`` text lines, one folder per bucket.

    Files are committed with every micro-batch (every ``trigger_seconds``) and
    a restarted query resumes from ``checkpoint`` without losing or repeating
    committed lines.
    """
    writer = (
        lines.select(bucket, "value")
        .writeStream.format("text")
        .partitionBy(bucket)
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", records_per_file)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def read_committed_lines(spark: SparkSession, output_dir: str, bucket: str = "bucket") -> DataFrame:
    """``(bucket, line)`` of every committed line under ``output_dir``."""
    df = spark.read.schema(f"value string, {bucket} string").option("lineSep", "\n").text(output_dir)
    return df.select(bucket, F.col("value").alias("line"))


def deliver_routes(df: DataFrame, output_dir: str, route: str) -> DataFrame:
    """Write each row into the folder of its ``route`` in one pass, and read the folders back.

    A filter on ``route`` then reads that route's files only.
    """
    df.write.partitionBy(route).parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


BATCH = "batch"
ATTEMPT = "attempt"
COMMITS = "_commits"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written yet; any other error must not pass for an empty table."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_batch_once(
    df: DataFrame, output_dir: str, batch_id: int, fmt: str = "parquet", partition_by: Optional[list] = None
) -> None:
    """Write one micro-batch so that replays of the same batch cannot double it.

    Every attempt writes its own ``batch=<id>/attempt=<uuid>`` folder (nothing
    is deleted or overwritten) and, once that write has committed, a marker
    under ``_commits``.  ``read_batches_once`` keeps one marked attempt per
    batch, so an attempt cut short by a crash is never read.  A replayed batch
    reads the same source offsets, so any marked attempt holds the same rows.
    """
    base = output_dir.rstrip("/")
    attempt = uuid.uuid4().hex
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{base}/{BATCH}={int(batch_id)}/{ATTEMPT}={attempt}")
    marker = df.sparkSession.createDataFrame([(True,)], "done boolean")
    marker.write.mode("errorifexists").parquet(f"{base}/{COMMITS}/{BATCH}={int(batch_id)}/{ATTEMPT}={attempt}")


def read_batches_once(
    spark: SparkSession, output_dir: str, schema: str, fmt: str = "parquet", options: Optional[dict] = None
) -> DataFrame:
    """All rows written by ``write_batch_once``, one committed attempt per batch."""
    base = output_dir.rstrip("/")
    reader = spark.read.format(fmt).schema(f"{schema}, {BATCH} bigint, {ATTEMPT} string").option("basePath", base)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    try:
        df = reader.load(base)
        commits = (
            spark.read.schema(f"done boolean, {BATCH} bigint, {ATTEMPT} string")
            .option("basePath", f"{base}/{COMMITS}")
            .parquet(f"{base}/{COMMITS}")
        )
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")
    # One row per micro-batch; adaptive execution broadcasts it while it is small.
    chosen = commits.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))
    return df.join(chosen, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)


def last_batch(spark: SparkSession, output_dir: str, before: Optional[int] = None) -> Optional[int]:
    """Number of the latest micro-batch committed by ``write_batch_once``, or of the latest one ``before`` another."""
    commits = f"{output_dir.rstrip('/')}/{COMMITS}"
    try:
        numbers = spark.read.schema(f"done boolean, {BATCH} bigint, {ATTEMPT} string").option("basePath", commits).parquet(commits)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    if before is not None:
        numbers = numbers.where(F.col(BATCH) < before)
    return numbers.agg(F.max(BATCH)).first()[0]
