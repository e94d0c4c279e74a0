"""Stored tables about sensors, kept up to date while readings stream in, in whatever order they come."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.capture import deduplicate_stream
from tidewater.streaming.tables import MergedTable, run_batches

MINUTE_MS = 60_000
#: Event times from 0 up to this are in seconds.
SECONDS_BELOW = 100_000_000_000
ERROR_LEVEL, SPIKE_LEVEL = -1, 900

_NEWEST = "struct<ts:bigint,arrival_time:timestamp,seq:bigint,vc:int>"


def minute_table(folder: str) -> MergedTable:
    """Level statistics for each sensor and minute of event time, in a form that more readings can correct."""
    return MergedTable(
        posixpath.join(folder, "minutes"),
        f"id int, minute_start bigint, readings bigint, min_vc int, max_vc int, total_vc bigint, last {_NEWEST}",
        ("id", "minute_start"),
        lambda: [
            F.sum("readings").alias("readings"),
            F.min("min_vc").alias("min_vc"),
            F.max("max_vc").alias("max_vc"),
            F.sum("total_vc").alias("total_vc"),
            F.max("last").alias("last"),
        ],
    )


def start_minute_rollup(readings: DataFrame, folder: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``minute_table`` of a stream of readings.

    Repeated deliveries count once.  Readings without id, time or level, error values and spikes are left out.  A reading
    corrects its minute however late it comes.
    """
    table = minute_table(folder)
    ts = F.when(F.col("ts").between(0, SECONDS_BELOW - 1), F.col("ts") * 1000).otherwise(F.col("ts"))
    good = readings.where("id is not null and ts is not null").where((F.col("vc") != ERROR_LEVEL) & (F.col("vc") < SPIKE_LEVEL))
    once = deduplicate_stream(good, "seq").withColumn("ts", ts)

    def each(batch: DataFrame, batch_id: int) -> None:
        one = batch.select(
            "id",
            (F.col("ts") - F.pmod("ts", F.lit(MINUTE_MS))).alias("minute_start"),
            F.lit(1).cast("bigint").alias("readings"),
            F.col("vc").alias("min_vc"),
            F.col("vc").alias("max_vc"),
            F.col("vc").cast("bigint").alias("total_vc"),
            F.struct("ts", "arrival_time", "seq", "vc").alias("last"),
        )
        table.add(table.combine(one), batch_id)

    return run_batches(once, each, posixpath.join(folder, "checkpoint"), available_now)


def read_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, minute_start, readings, min_vc, max_vc, avg_vc, last_vc)``."""
    average = (F.col("total_vc") / F.col("readings")).alias("avg_vc")
    minutes = minute_table(folder).read(spark)
    return minutes.select("id", "minute_start", "readings", "min_vc", "max_vc", average, F.col("last.vc").alias("last_vc"))


def newest_table(folder: str) -> MergedTable:
    """The newest reading of each sensor; an older one can't replace it."""
    return MergedTable(posixpath.join(folder, "newest"), f"id int, last {_NEWEST}", ("id",), lambda: [F.max("last").alias("last")])


def start_latest_state(readings: DataFrame, folder: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``newest_table`` of a stream of readings; those without id, time or level are skipped."""
    table = newest_table(folder)
    whole = readings.where("id is not null and ts is not null and vc is not null")

    def each(batch: DataFrame, batch_id: int) -> None:
        table.add(table.combine(batch.select("id", F.struct("ts", "arrival_time", "seq", "vc").alias("last"))), batch_id)

    return run_batches(whole, each, posixpath.join(folder, "checkpoint"), available_now)


def read_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, ts, vc, seq, arrival_time)`` of each sensor's newest reading."""
    last = [F.col(f"last.{name}").alias(name) for name in ("ts", "vc", "seq", "arrival_time")]
    return newest_table(folder).read(spark).select("id", *last)
