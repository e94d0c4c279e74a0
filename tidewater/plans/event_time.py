"""Event-time jobs: watermark audit, window counts with dropping, lateness, timers.

Every job here sees the watermark a live job would: the largest event time of
the rows that arrived earlier (arrival order ``(arrival_time, seq)``), minus
the tolerated disorder.  It is computed once per row with the chunked ordered
scan, over the rows the job actually receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import signed_mod
from tidewater.operators import scan
from tidewater.operators.event_time import (
    bucket_end_alerts,
    deadline_alerts,
    lateness_status,
    with_row_watermark,
    windowed_counts,
)
from tidewater.operators.windows import assign_event_windows
from tidewater.session import new_run_dir, use_utc
from tidewater.sinks.files import deliver_routes
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming import late_rows

ARRIVAL = ["arrival_time", "seq"]
WINDOW_MS = 5_000
DELAY_MS = 3_000
LATENESS_MS = 5_000
# Deadline of the alert timer: 5 s after the readings' span starts (2026-05-04 00:00:05 UTC).
DEADLINE_MS = 1_777_852_805_000


def _watermarked(spark: SparkSession, data_dir: str, delay_ms: int, need_id: bool = False) -> DataFrame:
    use_utc(spark)
    raw = read_table(spark, data_dir, "sensor_readings")
    width = scan.scan_width(raw, "seq")
    rows = raw.where(F.col("ts").isNotNull())
    if need_id:
        rows = rows.where(F.col("id").isNotNull())
    return with_row_watermark(rows, "ts", delay_ms, ARRIVAL, chunk_by="seq", width=width)


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's event time against the watermark it met (3 s tolerance).

    ``watermark`` follows the convention of reporting the last closed
    millisecond, ``w - 1``; ``behind`` tells whether the row was already
    behind it.
    """
    df = _watermarked(spark, data_dir, DELAY_MS)
    wm = F.col("watermark") - F.lit(1)
    return df.select("seq", "ts", wm.alias("watermark"), (F.col("ts") <= wm).alias("behind"))


def watermark_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s window counts when event time is assumed never to go back (no tolerance)."""
    df = _watermarked(spark, data_dir, 0)
    return windowed_counts(df, "ts", WINDOW_MS, watermark="watermark").select("window_start", "cnt")


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s window counts per ``id mod 3`` with 3 s of disorder tolerated."""
    df = _watermarked(spark, data_dir, DELAY_MS, need_id=True).withColumn("k", signed_mod("id", 3))
    return windowed_counts(df, "ts", WINDOW_MS, keys=["k"], watermark="watermark").select("window_start", "k", "cnt")


def idle_key_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor 5 s counts under one global watermark, so quiet sensors' windows still close."""
    df = _watermarked(spark, data_dir, DELAY_MS, need_id=True)
    rows = read_table(spark, data_dir, "sensor_readings").count()
    counts = windowed_counts(df, "ts", WINDOW_MS, ["id"], watermark="watermark", spread_by=["id", "window_start"], rows=rows)
    return counts.select("id", "window_start", "cnt")


def late_rows_dropped(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Readings discarded because the watermark had already passed their window's end.

    The readings stream in; ``output_dir`` also holds how many were dropped in each micro-batch.
    """
    use_utc(spark)
    folder = output_dir or new_run_dir(spark, "late-rows")
    readings = stream_table(spark, data_dir, "sensor_readings")
    late_rows.start_late_rows(readings, folder, WINDOW_MS, DELAY_MS, available_now=True).awaitTermination()
    return late_rows.read_late_rows(spark, folder)


def _status(spark: SparkSession, data_dir: str, need_id: bool) -> DataFrame:
    df = assign_event_windows(_watermarked(spark, data_dir, DELAY_MS, need_id=need_id), "ts", WINDOW_MS)
    return df.withColumn("status", lateness_status("watermark", "window_end", LATENESS_MS))


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading labelled on time, late but accepted (within 5 s), or dropped."""
    return _status(spark, data_dir, need_id=True).select("seq", "window_start", "status")


def late_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5 s window, how many readings were on time, late but accepted, or dropped."""
    df = _status(spark, data_dir, need_id=False)
    s = F.col("status")
    return df.groupBy("window_start").agg(
        F.count(F.when(s == "on_time", 1)).alias("on_time"),
        F.count(F.when(s == "late", 1)).alias("late"),
        F.count(F.when(s == "dropped", 1)).alias("dropped"),
    )


def _with_rows(rows: DataFrame, alerts: DataFrame, output_dir: str | None) -> DataFrame:
    """Deliver the rows unchanged to ``alert=false`` and the alerts to ``alert=true``; returns the alerts."""
    both = rows.withColumn("alert", F.lit(False)).unionByName(alerts.withColumn("alert", F.lit(True)), allowMissingColumns=True)
    folder = output_dir or new_run_dir(rows.sparkSession, "timers")
    return deliver_routes(both, folder, "alert").where("alert").select("k", "fire_ts")


def deadline_timer(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One alert per id parity seen before the watermark (no tolerance) passed the deadline.

    All readings with an id and a time pass on unchanged, to ``alert=false`` under ``output_dir``.
    """
    df = _watermarked(spark, data_dir, 0, need_id=True).withColumn("k", signed_mod("id", 2))
    return _with_rows(df.drop("k", "watermark"), deadline_alerts(df, "k", "watermark", DEADLINE_MS), output_dir)


def bucket_end_timer(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One alert per id parity and occupied 5 s bucket, at the bucket's last millisecond; rows pass on as in ``deadline_timer``."""
    use_utc(spark)
    df = read_table(spark, data_dir, "sensor_readings").where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return _with_rows(df, bucket_end_alerts(df.withColumn("k", signed_mod("id", 2)), "k", "ts", WINDOW_MS), output_dir)


# Expected-result SQL (DuckDB), used by the tests.  ``wm`` is the watermark a row
# meets: the largest event time among earlier rows in arrival order, minus the delay.


def _watermarked_sql(delay_ms: int, need_id: bool) -> str:
    cond = "ts is not null" + (" and id is not null" if need_id else "")
    return (
        "select *, ts - (((ts % 5000) + 5000) % 5000) as ws, "
        "max(ts) over (order by arrival_time, seq rows between unbounded preceding and 1 preceding) "
        f"- {delay_ms} as wm from sensor_readings where {cond}"
    )


WATERMARK_TRACE_SQL = f"""
select seq, ts, wm - 1 as watermark, ts <= wm - 1 as behind from ({_watermarked_sql(3000, False)})
"""

WATERMARK_MONOTONIC_SQL = f"""
select ws as window_start, count(*) as cnt from ({_watermarked_sql(0, False)})
where wm is null or wm < ws + 5000 group by ws
"""

WATERMARK_BOUNDED_SQL = f"""
select ws as window_start, id % 3 as k, count(*) as cnt from ({_watermarked_sql(3000, True)})
where wm is null or wm < ws + 5000 group by ws, id % 3
"""

IDLE_KEY_WINDOWS_SQL = f"""
select id, ws as window_start, count(*) as cnt from ({_watermarked_sql(3000, True)})
where wm is null or wm < ws + 5000 group by id, ws
"""

LATE_ROWS_DROPPED_SQL = f"""
select seq, ts, ws as window_start, wm as watermark from ({_watermarked_sql(3000, False)})
where wm is not null and wm >= ws + 5000
"""

_STATUS = (
    "case when wm is null or wm < ws + 5000 then 'on_time' "
    "when wm < ws + 10000 then 'late' else 'dropped' end"
)

ALLOWED_LATENESS_SQL = f"""
select seq, ws as window_start, {_STATUS} as status from ({_watermarked_sql(3000, True)})
"""

LATE_DATA_REPORT_SQL = f"""
select ws as window_start,
       count(*) filter (where {_STATUS} = 'on_time') as on_time,
       count(*) filter (where {_STATUS} = 'late') as late,
       count(*) filter (where {_STATUS} = 'dropped') as dropped
from ({_watermarked_sql(3000, False)}) group by ws
"""

DEADLINE_TIMER_SQL = f"""
select distinct id % 2 as k, cast({DEADLINE_MS} as bigint) as fire_ts from ({_watermarked_sql(0, True)})
where wm is null or wm <= {DEADLINE_MS}
"""

BUCKET_END_TIMER_SQL = r"""
select distinct id % 2 as k, ts - (((ts % 5000) + 5000) % 5000) + 4999 as fire_ts
from sensor_readings where id is not null and ts is not null
"""
