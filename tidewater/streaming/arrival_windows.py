"""Windows over arrival time on a stream: tumbling, sliding and sessions.

Readings arrive in order of their arrival time, so a window is complete once a later reading has
passed its end; it is then written once.  State holds one summary per open window and key.

Files may come in another order than their readings.  A window therefore stays open for ``how_late`` after its end;
readings of files that are later still are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sinks.files import BATCH, read_batches_once, write_batch_once

SCHEMA = "k int, window_start timestamp, window_end timestamp, cnt bigint, min_vc int, max_vc int"


def tumbling(size: str, time: str = "arrival_time") -> Column:
    """Windows of ``size``, such as ``5 seconds``, one after the other."""
    return F.window(time, size)


def sliding(size: str, slide: str, time: str = "arrival_time") -> Column:
    """Windows of ``size`` that start every ``slide``."""
    return F.window(time, size, slide)


def sessions(gap: str, time: str = "arrival_time") -> Column:
    """Windows that close after ``gap`` without a reading of the key."""
    return F.session_window(time, gap)


def start_arrival_windows(
    readings: DataFrame,
    window: Column,
    key: Column,
    output_dir: str,
    checkpoint: str,
    time: str = "arrival_time",
    available_now: bool = False,
    trigger_seconds: int = 1,
    how_late: str = "1 hour",
) -> StreamingQuery:
    """Summarise ``vc`` per ``key`` (an int) and ``window``; a restart goes on with the windows still open."""
    summaries = (
        readings.withWatermark(time, how_late)
        .groupBy(key.cast("int").alias("k"), window.alias("w"))
        .agg(F.count("*").alias("cnt"), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"))
        .select("k", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt", "min_vc", "max_vc")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, output_dir, batch_id)

    writer = summaries.writeStream.outputMode("append").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def closed_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every window closed so far."""
    return read_batches_once(spark, output_dir, SCHEMA).drop(BATCH)
