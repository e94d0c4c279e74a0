"""Alarms for high water levels, under thresholds that an operator can change at any time.

An alarm is a run of a sensor's readings above the threshold.  Within a micro-batch runs are found by an ordered scan, so
a busy sensor is spread over tasks; alarms still open at the end of a batch are stored and go on in the next.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.numeric import parse_int_text
from tidewater.operators import scan
from tidewater.sinks.files import BATCH, last_batch, read_batches_once, write_batch_once
from tidewater.streaming.capture import deduplicate_stream
from tidewater.streaming.tables import run_batches

ALARMS = "id int, raised_seq bigint, raised_at timestamp, cleared_at timestamp, readings bigint, peak int"
ERROR_LEVEL = -1


def with_threshold(readings: DataFrame, control: DataFrame, width: int) -> DataFrame:
    """Readings with the last valid control value before them as ``threshold``; at equal times control comes first.

    A control value is valid if it is an integer, spaces around it aside; others change nothing.  ``width`` is the
    ``scan_width`` of the readings' ``arrival_time``.
    """
    rows = readings.select("seq", "id", "vc", "arrival_time", F.lit(1).alias("side"), F.lit(None).cast("int").alias("limit"))
    values = control.select(
        "seq",
        F.lit(None).cast("int").alias("id"),
        F.lit(None).cast("int").alias("vc"),
        "arrival_time",
        F.lit(0).alias("side"),
        parse_int_text(F.trim("value")).alias("limit"),
    ).where("limit is not null")
    # Older control values count from the first reading on, which keeps the scan's chunks within this batch.
    at = F.greatest(F.unix_micros("arrival_time"), F.lit(getattr(width, "lowest", None)).cast("bigint"))
    seen = scan.prefix_scan(rows.unionAll(values), ["arrival_time", "side", "seq"], {"threshold": scan.last_non_null("limit")}, chunk_by=at, width=width)
    return seen.where("side = 1").select("seq", "id", "vc", "arrival_time", "threshold")


def alarm_parts(readings: DataFrame, width: int) -> DataFrame:
    """Runs of high readings within spans of ``width`` microseconds, with the low reading that ends them.

    Readings have their ``threshold``.  A span's first reading is kept even if it is low, because it may end a run of the
    span before; other low readings after a low one end nothing.
    """
    high = F.coalesce(F.col("vc") > F.col("threshold"), F.lit(False))
    rows = readings.withColumn("high", high).withColumn("span", F.expr(f"unix_micros(arrival_time) div {int(width)}"))
    in_order = Window.partitionBy("id", "span").orderBy("arrival_time", "seq")
    placed = scan.spread(rows, getattr(width, "rows", 0), "id", "span").select(
        "*",
        F.row_number().over(in_order).alias("place"),
        F.lag("high", 1, True).over(in_order).alias("after_high"),
        F.count(F.when(~F.col("high"), 1)).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("part"),
    )
    return placed.where("high or after_high").groupBy("id", "span", "part").agg(
        F.min_by("seq", F.when(F.col("high"), F.col("place"))).alias("raised_seq"),
        F.min(F.when(F.col("high"), F.col("arrival_time"))).alias("raised_at"),
        F.max(F.when(~F.col("high"), F.col("arrival_time"))).alias("cleared_at"),
        F.sum(F.col("high").cast("bigint")).alias("readings"),
        F.max(F.when(F.col("high"), F.col("vc"))).alias("peak"),
    )


def find_alarms(parts: DataFrame, still_open: DataFrame) -> DataFrame:
    """Alarms from their ``alarm_parts``, those ``still_open`` from before included; ``cleared_at`` is null while open.

    The parts of an alarm have equally many ended ones before them.
    """
    runs = scan.prefix_scan(parts, ["span", "part"], {"run": scan.count("cleared_at")}, keys=["id"], width=1, inclusive=False)
    raised = F.when(F.col("readings") > 0, F.struct("raised_at", "raised_seq")).alias("raised")
    columns = ["id", "run", raised, "cleared_at", "readings", "peak"]
    first = still_open.withColumn("run", F.lit(0).cast("bigint"))
    alarms = runs.select(columns).unionAll(first.select(columns)).groupBy("id", "run").agg(
        F.min("raised").alias("raised"), F.max("cleared_at").alias("cleared_at"), F.sum("readings").alias("readings"), F.max("peak").alias("peak")
    )
    return alarms.where("readings > 0").select("id", "raised.raised_seq", "raised.raised_at", "cleared_at", "readings", "peak")


@contextmanager
def _kept(df: DataFrame) -> Iterator[DataFrame]:
    """Keep the rows of ``df`` while several steps read them."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def start_alarms(readings: DataFrame, read_control: Callable[[], DataFrame], folder: str, available_now: bool = False, trigger_seconds: int = 2) -> StreamingQuery:
    """Keep the alarms of a stream of readings whose files come in order of arrival.

    Every batch asks ``read_control`` for the control values, so new thresholds apply without a restart.  Repeated
    deliveries count once; readings without id or level and error values are skipped.
    """
    alarms = posixpath.join(folder, "alarms")
    good = readings.where("id is not null").where(F.col("vc") != ERROR_LEVEL).select("seq", "id", "vc", "arrival_time")

    def each(batch: DataFrame, batch_id: int) -> None:
        # Several steps read the batch; without this each would look up all its rows among the deliveries seen before.
        with _kept(batch):
            if batch.isEmpty():
                return
            spark = batch.sparkSession
            last = last_batch(spark, alarms, before=batch_id)
            still_open = read_batches_once(spark, alarms, ALARMS).where((F.col(BATCH) == last) & F.col("cleared_at").isNull())
            width = scan.scan_width(batch, "arrival_time")
            with _kept(alarm_parts(with_threshold(batch, read_control(), width), width)) as parts:
                write_batch_once(find_alarms(parts, still_open), alarms, batch_id)

    return run_batches(deduplicate_stream(good, "seq"), each, posixpath.join(folder, "checkpoint"), available_now, trigger_seconds)


def read_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Every alarm so far; those that are still open have no ``cleared_at``."""
    alarms = posixpath.join(folder, "alarms")
    rows = read_batches_once(spark, alarms, ALARMS)
    return rows.where(F.col("cleared_at").isNotNull() | (F.col(BATCH) == last_batch(spark, alarms))).drop(BATCH)
