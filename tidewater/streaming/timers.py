"""Event-time timers on a stream: a fixed deadline per key, and one alert per occupied bucket.

Both run as stateful processors in event-time mode.  Timers live in the
state store with the key, so they survive restarts, and a timer fires once
the stream's watermark passes it.  Spark fires a timer registered for ``T``
when the watermark reaches ``T``; to alert only after every row up to ``T``
could still arrive, timers are registered for ``T + 1`` and reported as ``T``.

Each operator has two outputs in one stream: the input rows as they came, with a null ``fire_ts``, and the alerts, which have
only their key and ``fire_ts``.  ``start_timers`` stores them apart.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from tidewater.session import use_rocksdb_state
from tidewater.streaming.capture import start_capture


def _passed(rows: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """Input rows unchanged."""
    return rows[["k", *columns]].assign(fire_ts=pd.array([pd.NA] * len(rows), "Int64"))


def _alert(key: tuple, timer: ExpiredTimerInfo, columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame({"k": [int(key[0])], **{c: [None] for c in columns}, "fire_ts": [timer.getExpiryTimeInMs() - 1]})


class DeadlineAlert(StatefulProcessor):
    """Register one timer at the deadline for every key seen before the watermark passes it."""

    def __init__(self, deadline_ms: int, columns: list[str]):
        self.deadline_ms = deadline_ms
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.armed = handle.getValueState("armed", StructType([StructField("v", BooleanType(), False)]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            yield _passed(pdf, self.columns)
        watermark = timerValues.getCurrentWatermarkInMs()
        if not self.armed.exists() and watermark <= self.deadline_ms:
            self.handle.registerTimer(self.deadline_ms + 1)
            self.armed.update((True,))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield _alert(key, expiredTimerInfo, self.columns)

    def close(self) -> None:
        pass


class BucketEndAlert(StatefulProcessor):
    """Register a timer at the last millisecond of each occupied bucket; equal timers collapse."""

    def __init__(self, size_ms: int, columns: list[str]):
        self.size_ms = size_ms
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        ends = set()
        for pdf in rows:
            yield _passed(pdf, self.columns)
            ts = pdf["ts"].astype("int64")
            ends.update((ts - ts % self.size_ms + self.size_ms - 1).tolist())
        for end in sorted(ends):
            self.handle.registerTimer(int(end) + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield _alert(key, expiredTimerInfo, self.columns)

    def close(self) -> None:
        pass


def _with_timers(readings: DataFrame, key: F.Column, delay: str, processor) -> DataFrame:
    use_rocksdb_state(readings.sparkSession)
    columns = readings.columns
    rows = readings.where(F.col("id").isNotNull() & F.col("ts").isNotNull()).withColumns({"k": key.cast("int"), "event_time": F.timestamp_millis("ts")})
    schema = StructType([StructField("k", IntegerType()), *readings.schema.fields, StructField("fire_ts", LongType())])
    return rows.withWatermark("event_time", delay).groupBy("k").transformWithStateInPandas(
        statefulProcessor=processor(columns), outputStructType=schema, outputMode="Append", timeMode="EventTime"
    )


def deadline_timers(readings: DataFrame, key: F.Column, deadline_ms: int, delay: str = "0 seconds") -> DataFrame:
    """All readings with an id and a time, and one alert per key seen while the watermark had not passed ``deadline_ms``."""
    return _with_timers(readings, key, delay, lambda columns: DeadlineAlert(deadline_ms, columns))


def bucket_end_timers(readings: DataFrame, key: F.Column, size_ms: int = 5000, delay: str = "0 seconds") -> DataFrame:
    """All readings with an id and a time, and one alert per key and occupied bucket, at the bucket's last millisecond."""
    return _with_timers(readings, key, delay, lambda columns: BucketEndAlert(size_ms, columns))


def deadline_alerts_stream(readings: DataFrame, key: F.Column, deadline_ms: int, delay: str = "0 seconds") -> DataFrame:
    """The alerts of ``deadline_timers``: ``(k, fire_ts)``."""
    return deadline_timers(readings, key, deadline_ms, delay).where("fire_ts is not null").select("k", "fire_ts")


def bucket_end_alerts_stream(readings: DataFrame, key: F.Column, size_ms: int = 5000, delay: str = "0 seconds") -> DataFrame:
    """The alerts of ``bucket_end_timers``: ``(k, fire_ts)``."""
    return bucket_end_timers(readings, key, size_ms, delay).where("fire_ts is not null").select("k", "fire_ts")


def start_timers(timed: DataFrame, output_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Store the rows of an operator with timers in ``alert=false`` and its alerts in ``alert=true``."""
    routed = timed.withColumn("alert", F.col("fire_ts").isNotNull())
    return start_capture(routed, output_dir, checkpoint, available_now, route="alert")
