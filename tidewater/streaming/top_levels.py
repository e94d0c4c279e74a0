"""Continuous top levels per sliding window, published once each window closes.

Two chained stateful aggregations in append mode: counts per (window, level),
emitted when the watermark passes the window's end, then one ranking per
window.  Both stay in the JVM; the file sink commits rankings exactly once and
the checkpoint resumes the job after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.parsing import parse_sensor_lines


def top_levels_stream(
    readings: DataFrame,
    delay: str = "3 seconds",
    size: str = "10 seconds",
    slide: str = "5 seconds",
    n: int = 2,
) -> DataFrame:
    """``(window_end, rnk, vc, cnt)`` for a stream of readings with ``ts`` in epoch ms."""
    ev = readings.where(F.col("ts").isNotNull() & F.col("vc").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("ts")
    )
    counts = (
        ev.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", size, slide).alias("w"), "vc")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("cnt")).alias("neg"), F.col("vc")))), 1, n)
    ranked = counts.groupBy("w").agg(best.alias("top"))
    return ranked.select(
        F.unix_millis(F.col("w.end")).alias("window_end"), F.posexplode("top").alias("p", "e")
    ).select(
        "window_end",
        (F.col("p") + 1).cast("int").alias("rnk"),
        F.col("e.vc").alias("vc"),
        (-F.col("e.neg")).alias("cnt"),
    )


def readings_from_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed readings ``(id, ts, vc)`` of the valid raw lines of a stream; ``ts`` in seconds becomes ms.

    Invalid lines are left out; route them to quarantine with
    ``tidewater.streaming.ingest`` when they must be kept.
    """
    parsed = parse_sensor_lines(lines, value)
    return parsed.where(F.col("ok")).select("id", F.col("ts_ms").alias("ts"), "vc")


def start_top_levels(
    readings: DataFrame,
    output_dir: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int = 5,
) -> StreamingQuery:
    """Publish each window's ranking once it closes, as Parquet files under ``output_dir``."""
    writer = (
        top_levels_stream(readings)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def read_rankings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed rankings: ``(window_end, rnk, vc, cnt)``."""
    return spark.read.schema("window_end bigint, rnk int, vc int, cnt bigint").parquet(output_dir)
