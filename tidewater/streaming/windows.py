"""Event-time window counts on a stream: dropped late rows and allowed lateness.

Spark keeps a window's state until the watermark (largest event time seen,
minus the tolerated delay) passes the window's end, then drops rows for it
and counts them in the query's progress (``numRowsDroppedByWatermark``).

* ``append`` mode emits each window once, when it closes; rows arriving later
  are dropped and counted.
* ``update`` mode with ``lateness`` keeps each window ``lateness`` longer than
  the delay alone would, and re-emits a window's updated count in every
  micro-batch that changes it -- so each late but accepted row re-emits its
  window, and rows later than that are dropped and counted.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sinks.files import BATCH, read_batches_once, write_batch_once


def _seconds(ms: int) -> str:
    return f"{ms / 1000:g} seconds"


def window_count_stream(
    readings: DataFrame,
    size_ms: int = 5000,
    delay_ms: int = 3000,
    lateness_ms: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """``(window_start, keys..., cnt)`` per tumbling event-time window of a reading stream."""
    ev = readings.where(F.col("ts").isNotNull()).withColumn("event_time", F.timestamp_millis("ts"))
    counts = (
        ev.withWatermark("event_time", _seconds(delay_ms + lateness_ms))
        .groupBy(F.window("event_time", _seconds(size_ms)).alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return counts.select(F.unix_millis(F.col("w.start")).alias("window_start"), *keys, "cnt")


def start_window_counts(
    readings: DataFrame,
    output_dir: str,
    checkpoint: str,
    size_ms: int = 5000,
    delay_ms: int = 3000,
    lateness_ms: Optional[int] = None,
    keys: Sequence[str] = (),
    available_now: bool = False,
    trigger_seconds: int = 1,
) -> StreamingQuery:
    """Run the window counts; with ``lateness_ms`` in update mode, else in append mode.

    Every emitted result is written once per micro-batch under ``output_dir``.
    """
    counts = window_count_stream(readings, size_ms, delay_ms, lateness_ms or 0, keys)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, output_dir, batch_id)

    writer = (
        counts.writeStream.outputMode("update" if lateness_ms else "append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def emitted_counts(spark: SparkSession, output_dir: str, schema: str = "window_start bigint, cnt bigint") -> DataFrame:
    """Every emission with the micro-batch that made it: ``(..., batch)``."""
    return read_batches_once(spark, output_dir, schema)


def latest_counts(spark: SparkSession, output_dir: str, keys: Sequence[str] = (), schema: str = "window_start bigint, cnt bigint") -> DataFrame:
    """The last emitted count of every window."""
    e = emitted_counts(spark, output_dir, schema)
    return e.groupBy("window_start", *keys).agg(F.max_by("cnt", BATCH).alias("cnt"))


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as too late, over its recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total
