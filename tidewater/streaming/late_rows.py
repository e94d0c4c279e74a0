"""Readings that came after their window had closed: the rows themselves, and how many there were in each micro-batch.

Spark's own count of late rows is taken after rows of one window were combined, so five late readings may count as one.
Here every reading meets the watermark of all that arrived before it, in this batch and earlier ones, and is counted by itself.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.event_time import counts_in_window, with_row_watermark
from tidewater.operators.windows import assign_event_windows
from tidewater.sinks.files import BATCH, last_batch, read_batches_once, write_batch_once
from tidewater.streaming.tables import run_batches

DROPPED = "seq bigint, ts bigint, window_start bigint, watermark bigint"
PROGRESS = "readings bigint, dropped bigint, newest bigint"


def start_late_rows(
    readings: DataFrame, folder: str, size_ms: int = 5000, delay_ms: int = 3000, available_now: bool = False, trigger_seconds: int = 2
) -> StreamingQuery:
    """Store the late rows of a stream of readings whose files come in order of arrival, and the counts of every batch."""
    progress = posixpath.join(folder, "progress")

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        last = last_batch(spark, progress, before=batch_id)
        newest = read_batches_once(spark, progress, PROGRESS).where(F.col(BATCH) == last).first()["newest"] if last is not None else None
        rows = with_row_watermark(batch, "ts", delay_ms, ["arrival_time", "seq"], chunk_by="seq")
        earlier = F.lit(newest).cast("bigint") - delay_ms
        rows = assign_event_windows(rows.withColumn("watermark", F.greatest("watermark", earlier)), "ts", size_ms)
        rows = rows.withColumn("late", ~counts_in_window("watermark", "window_end"))
        counts = Observation("late readings")
        seen = rows.observe(counts, F.count("*").alias("readings"), F.count(F.when(F.col("late"), 1)).alias("dropped"), F.max("ts").alias("newest"))
        write_batch_once(seen.where("late").select("seq", "ts", "window_start", "watermark"), posixpath.join(folder, "dropped"), batch_id)
        found = counts.get
        newest = max(t for t in (newest, found["newest"]) if t is not None)
        write_batch_once(spark.createDataFrame([(found["readings"], found["dropped"], newest)], PROGRESS), progress, batch_id)

    timed = readings.where("ts is not null").select("seq", "ts", "arrival_time")
    return run_batches(timed, each, posixpath.join(folder, "checkpoint"), available_now, trigger_seconds)


def read_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``(seq, ts, window_start, watermark)`` of every late reading."""
    return read_batches_once(spark, posixpath.join(folder, "dropped"), DROPPED).drop(BATCH)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch its readings, how many of them were late, and the newest event time so far."""
    return read_batches_once(spark, posixpath.join(folder, "progress"), PROGRESS)
