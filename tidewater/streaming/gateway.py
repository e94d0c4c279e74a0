"""Live load and sessions of the gateway, both from one table of one-second panes.

A pane holds what arrived within one second.  Windows that overlap share their panes, and all arrivals of a pane belong to
one session, so neither needs the readings again.  A pane is stored in ``PARTS`` rows by arrival counter: busy seconds are
spread over tasks, and repeats of a delivery meet in one row.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import scan
from tidewater.sinks.files import BATCH, last_batch, read_batches_once, write_batch_once
from tidewater.streaming.tables import MergedTable, run_batches

PARTS = 16
SECOND_US = 1_000_000
_PROGRESS = "newest bigint, open_since bigint"
LOAD = "window_start timestamp, window_end timestamp, deliveries bigint, repeats bigint, sensors bigint"
SESSIONS = "session_start timestamp, session_end timestamp, deliveries bigint, sensors bigint, min_vc int, max_vc int"


def _union(column: str):
    return F.array_distinct(F.flatten(F.collect_list(column))).alias(column)


def pane_table(folder: str) -> MergedTable:
    """What arrived in each second: times in microseconds, arrival counters and sensors without repeats."""
    return MergedTable(
        posixpath.join(folder, "panes"),
        "second bigint, part int, first_us bigint, last_us bigint, deliveries bigint, seqs array<bigint>, ids array<int>, min_vc int, max_vc int",
        ("second", "part"),
        lambda: [
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
            F.sum("deliveries").alias("deliveries"),
            _union("seqs"),
            _union("ids"),
            F.min("min_vc").alias("min_vc"),
            F.max("max_vc").alias("max_vc"),
        ],
    )


def _panes(readings: DataFrame) -> DataFrame:
    us = F.unix_micros("arrival_time")
    return readings.groupBy(F.floor(us / SECOND_US).alias("second"), F.pmod(F.xxhash64("seq"), F.lit(PARTS)).cast("int").alias("part")).agg(
        F.min(us).alias("first_us"),
        F.max(us).alias("last_us"),
        F.count("*").alias("deliveries"),
        F.collect_set("seq").alias("seqs"),
        F.collect_set("id").alias("ids"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
    )


def window_load(panes: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Deliveries, repeats and distinct sensors of each window with an arrival; windows start at multiples of ``slide`` seconds."""
    last = F.col("second") - F.pmod("second", F.lit(slide))
    first = F.col("second") - size + 1
    starts = F.sequence(first + F.pmod(-first, F.lit(slide)), last, F.lit(slide).cast("bigint"))
    parts = panes.withColumn("start", F.explode(starts)).groupBy("start", "part").agg(F.sum("deliveries").alias("deliveries"), _union("seqs"), _union("ids"))
    load = parts.groupBy("start").agg(F.sum("deliveries").alias("deliveries"), F.sum(F.size("seqs")).alias("distinct"), _union("ids"))
    return load.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size).alias("window_end"),
        "deliveries",
        (F.col("deliveries") - F.col("distinct")).alias("repeats"),
        F.size("ids").cast("bigint").alias("sensors"),
    )


def arrival_sessions(panes: DataFrame, gap_us: int = 3 * SECOND_US) -> DataFrame:
    """Spells of deliveries, each ended by more than ``gap_us`` without any (a second at least)."""
    seconds = panes.groupBy("second").agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.sum("deliveries").alias("deliveries"),
        _union("ids"),
        F.min("min_vc").alias("min_vc"),
        F.max("max_vc").alias("max_vc"),
    )
    width = scan.scan_width(seconds, "second")
    before = scan.prefix_scan(seconds, ["second"], {"before": scan.maximum("last_us")}, width=width, inclusive=False)
    starts = F.when(F.col("before").isNull() | (F.col("first_us") - F.col("before") > gap_us), F.col("first_us"))
    tagged = scan.prefix_scan(before.withColumn("start", starts), ["second"], {"session": scan.last_non_null("start")}, width=width)
    return tagged.groupBy("session").agg(
        F.max("last_us").alias("last_us"),
        F.sum("deliveries").alias("deliveries"),
        _union("ids"),
        F.min("min_vc").alias("min_vc"),
        F.max("max_vc").alias("max_vc"),
    ).select(
        F.timestamp_micros("session").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + gap_us).alias("session_end"),
        "deliveries",
        F.size("ids").cast("bigint").alias("sensors"),
        "min_vc",
        "max_vc",
    )


def start_gateway(readings: DataFrame, folder: str, available_now: bool = False, trigger_seconds: int = 2) -> StreamingQuery:
    """Keep the panes of a stream of readings, and publish each window and session once arrival time has passed its end.

    What is published goes to ``ended_windows`` and ``ended_sessions``.  A batch reads the panes since the open session
    began.  Readings of older files still correct the panes, and with them ``read_load`` and ``read_sessions``.
    """
    table = pane_table(folder)
    progress = posixpath.join(folder, "progress")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table.add(_panes(batch), batch_id)
        last = last_batch(spark, progress, before=batch_id)
        done = read_batches_once(spark, progress, _PROGRESS).where(F.col(BATCH) == last).first() if last is not None else None
        panes = table.read(spark)
        if done is not None and done["newest"] is not None:
            panes = panes.where(F.col("second") >= min(done["open_since"], done["newest"] - 10 * SECOND_US) // SECOND_US)
        newest = panes.agg(F.max("last_us")).first()[0]
        passed = done["newest"] if done is not None else None

        def ended(results: DataFrame, end: str) -> DataFrame:
            at = F.unix_micros(end)
            return results.where((at <= newest) & (at > passed if passed is not None else F.lit(True)))

        sessions = arrival_sessions(panes)
        write_batch_once(ended(window_load(panes), "window_end"), posixpath.join(folder, "ended_windows"), batch_id)
        write_batch_once(ended(sessions, "session_end"), posixpath.join(folder, "ended_sessions"), batch_id)
        open_since = sessions.agg(F.unix_micros(F.max("session_start"))).first()[0]
        write_batch_once(spark.createDataFrame([(newest, open_since)], _PROGRESS), progress, batch_id)

    return run_batches(readings, each, posixpath.join(folder, "checkpoint"), available_now, trigger_seconds)


def read_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every window with an arrival so far, the open ones included."""
    return window_load(pane_table(folder).read(spark))


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every session so far, the open one included."""
    return arrival_sessions(pane_table(folder).read(spark))


def read_ended(spark: SparkSession, folder: str, what: str) -> DataFrame:
    """What was published: ``what`` is ``windows`` or ``sessions``."""
    schema = LOAD if what == "windows" else SESSIONS
    return read_batches_once(spark, posixpath.join(folder, f"ended_{what}"), schema).drop(BATCH)
