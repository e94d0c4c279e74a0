"""Window jobs over sensor readings: arrival-time and event-time windows, sessions, sketches.

Every window is a grouping key, so windows spread over all tasks.  Counts and
sketches are combined per task before the shuffle; window contents (lists) are
gathered after one shuffle by window key and sorted by arrival order
``(arrival_time, seq)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import signed_mod
from tidewater.functions.readings import format_millis
from tidewater.operators import scan
from tidewater.operators.approx import approx_distinct, approx_quantiles
from tidewater.operators.windows import (
    assign_event_windows,
    assign_time_windows,
    group_lists,
    ordered_list,
    session_ids,
)
from tidewater.session import use_utc
from tidewater.sources.tables import read_table

ARRIVAL = ["arrival_time", "seq"]
SESSION_GAP_US = 3_000_000


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "sensor_readings")


def tumble_arrival_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All levels per 5 s processing-time window, without a key."""
    w = assign_time_windows(_readings(spark, data_dir), "arrival_time", "5 seconds")
    out = group_lists(w, ["window_start", "window_end"], ordered_list(ARRIVAL, "vc").alias("vcs"), rows=w.count())
    return out.select("window_start", "window_end", "vcs", F.size("vcs").cast("bigint").alias("cnt"))


def _arrival_keyed(spark: SparkSession, data_dir: str, size: str, slide: str | None) -> DataFrame:
    df = _readings(spark, data_dir).where(F.col("id").isNotNull()).withColumn("k", signed_mod("id", 2))
    w = assign_time_windows(df, "arrival_time", size, slide)
    out = group_lists(w, ["window_start", "k", "window_end"], ordered_list(ARRIVAL, "id").alias("ids"))
    return out.select("window_start", "k", "window_end", "ids", F.size("ids").cast("bigint").alias("cnt"))


def tumble_arrival_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids per id parity in 10 s processing-time windows."""
    return _arrival_keyed(spark, data_dir, "10 seconds", None)


def slide_arrival_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids per id parity in 5 s processing-time windows sliding every 2 s."""
    return _arrival_keyed(spark, data_dir, "5 seconds", "2 seconds")


def arrival_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over all readings, closed by more than 3 s without arrivals: bounds, rows, sensors and levels.

    Summaries are combined per task, so a session may hold any share of the readings.
    """
    df = _readings(spark, data_dir).where(F.col("arrival_time").isNotNull())
    tagged = session_ids(df, "arrival_time", SESSION_GAP_US, ARRIVAL, chunk_by="seq", width=scan.scan_width(df, "seq"))
    return tagged.groupBy("session_start").agg(
        (F.max("arrival_time") + F.expr("INTERVAL 3 SECONDS")).alias("session_end"),
        F.count("*").alias("cnt"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
        F.sum(F.col("vc").cast("bigint")).alias("total_vc"),
    )


def session_arrival_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-time sessions over all readings, closed by more than 3 s without arrivals.

    Sessions depend on the global arrival order, so they are found with two
    chunked scans (previous arrival, then latest session start) rather than
    one sort of the whole table.  A session's contents are gathered per
    ``(session, chunk)`` first and concatenated in chunk order afterwards.
    """
    df = _readings(spark, data_dir)
    width = scan.scan_width(df, "seq")
    tagged = session_ids(df, "arrival_time", SESSION_GAP_US, ARRIVAL, chunk_by="seq", width=width, keep_chunk=True)
    # rows are still clustered by chunk here, so the pieces are gathered in place
    pieces = tagged.groupBy("session_start", scan.CHUNK).agg(
        ordered_list(ARRIVAL, "vc").alias("piece"),
        F.max("arrival_time").alias("last"),
        F.count(F.lit(1)).alias("n"),
    )
    sessions = pieces.groupBy("session_start").agg(
        F.sort_array(F.collect_list(F.struct(F.col(scan.CHUNK).alias("c"), F.col("piece").alias("p")))).alias("ps"),
        F.max("last").alias("last"),
        F.sum("n").alias("cnt"),
    )
    return sessions.select(
        "session_start",
        (F.col("last") + F.expr("INTERVAL 3 SECONDS")).alias("session_end"),
        "cnt",
        F.flatten(F.transform("ps", lambda e: e["p"])).alias("vcs"),
    )


def tumble_event_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All levels per 5 s event-time window, without a key (batch, no dropping)."""
    df = _readings(spark, data_dir).where(F.col("ts").isNotNull())
    w = assign_event_windows(df, "ts", 5000)
    vcs = ordered_list(ARRIVAL, "vc").alias("vcs")
    out = group_lists(w, ["window_start", "window_end"], F.count(F.lit(1)).alias("cnt"), vcs, rows=df.count())
    return out.select("window_start", "window_end", "cnt", "vcs")


def tumble_event_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids per key ``id mod 3`` in 5 s event-time windows (batch, no dropping)."""
    df = _readings(spark, data_dir).where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    w = assign_event_windows(df.withColumn("k", signed_mod("id", 3)), "ts", 5000)
    out = group_lists(
        w, ["window_start", "k", "window_end"], F.count(F.lit(1)).alias("cnt"), ordered_list(ARRIVAL, "id").alias("ids")
    )
    return out.select("window_start", "k", "window_end", "cnt", "ids")


def slide_event_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids per level in 10 s event-time windows sliding every 5 s (batch, no dropping)."""
    df = _readings(spark, data_dir).where(F.col("vc").isNotNull() & F.col("ts").isNotNull())
    w = assign_event_windows(df, "ts", 10_000, 5_000)
    out = group_lists(
        w, ["window_start", "vc", "window_end"], F.count(F.lit(1)).alias("cnt"), ordered_list(ARRIVAL, "id").alias("ids")
    )
    return out.select("window_start", "vc", "window_end", "cnt", "ids")


def _keyed_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _readings(spark, data_dir).where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return assign_event_windows(df.withColumn("k", signed_mod("id", 3)), "ts", 5000, start="start", end="end")


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and last millisecond of each 5 s window per key ``id mod 3``, with its row count."""
    w = _keyed_event_windows(spark, data_dir)
    out = w.groupBy("k", "start", "end").agg(F.count(F.lit(1)).alias("cnt"))
    return out.select("k", "start", "end", (F.col("end") - F.lit(1)).alias("max_ts"), "cnt")


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 5 s window: bounds as UTC text, row count, and the readings in arrival order."""
    w = _keyed_event_windows(spark, data_dir)
    row = F.struct("id", "ts", "vc")
    out = group_lists(w, ["k", "start", "end"], F.count(F.lit(1)).alias("cnt"), ordered_list(ARRIVAL, row).alias("rows"))
    return out.select(
        "k", format_millis("start").alias("start_text"), format_millis("end").alias("end_text"), "cnt", "rows"
    )


def approx_distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct sensors per 10 s window sliding every 5 s."""
    df = _readings(spark, data_dir).where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    w = assign_event_windows(df, "ts", 10_000, 5_000)
    return approx_distinct(w, ["window_end"], "id").select("window_end", "rows", "sensors")


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of the level per sensor per minute."""
    df = _readings(spark, data_dir).where(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull()
    )
    w = assign_event_windows(df, "ts", 60_000)
    out = approx_quantiles(w, ["id", "window_start"], "vc", [0.5, 0.95], ["p50", "p95"])
    return out.select("id", "window_start", "cnt", "p50", "p95")


# Expected-result SQL (DuckDB), used by the tests.

TUMBLE_ARRIVAL_ALL_SQL = r"""
with x as (select *, epoch_us(arrival_time) as us from sensor_readings),
y as (select *, us - (((us % 5000000) + 5000000) % 5000000) as s from x)
select make_timestamp(s) as window_start, make_timestamp(s + 5000000) as window_end,
       list(vc order by arrival_time, seq) as vcs, count(*) as cnt
from y group by s
"""

TUMBLE_ARRIVAL_KEYED_SQL = r"""
with x as (select *, epoch_us(arrival_time) as us, id % 2 as k from sensor_readings where id is not null),
y as (select *, us - (((us % 10000000) + 10000000) % 10000000) as s from x)
select make_timestamp(s) as window_start, k, make_timestamp(s + 10000000) as window_end,
       list(id order by arrival_time, seq) as ids, count(*) as cnt
from y group by s, k
"""

SLIDE_ARRIVAL_KEYED_SQL = r"""
with x as (select *, epoch_us(arrival_time) as us, id % 2 as k from sensor_readings where id is not null),
y as (select x.*, us - (((us % 2000000) + 2000000) % 2000000) - i * 2000000 as s
      from x, (values (0), (1), (2)) t(i))
select make_timestamp(s) as window_start, k, make_timestamp(s + 5000000) as window_end,
       list(id order by arrival_time, seq) as ids, count(*) as cnt
from y where s + 5000000 > us group by s, k
"""

SESSION_ARRIVAL_ALL_SQL = r"""
with o as (select *, lag(arrival_time) over (order by arrival_time, seq) as prev from sensor_readings),
s as (select *, sum(case when prev is null or arrival_time - prev > interval 3 seconds then 1 else 0 end)
                over (order by arrival_time, seq rows between unbounded preceding and current row) as sid
      from o)
select min(arrival_time) as session_start, max(arrival_time) + interval 3 seconds as session_end,
       count(*) as cnt, list(vc order by arrival_time, seq) as vcs
from s group by sid
"""

TUMBLE_EVENT_ALL_SQL = r"""
with x as (select *, ts - (((ts % 5000) + 5000) % 5000) as s from sensor_readings where ts is not null)
select s as window_start, s + 5000 as window_end, count(*) as cnt, list(vc order by arrival_time, seq) as vcs
from x group by s
"""

TUMBLE_EVENT_KEYED_SQL = r"""
with x as (select *, ts - (((ts % 5000) + 5000) % 5000) as s, id % 3 as k
           from sensor_readings where ts is not null and id is not null)
select s as window_start, k, s + 5000 as window_end, count(*) as cnt, list(id order by arrival_time, seq) as ids
from x group by s, k
"""

SLIDE_EVENT_KEYED_SQL = r"""
with x as (select r.*, ts - (((ts % 5000) + 5000) % 5000) - i * 5000 as s
           from sensor_readings r, (values (0), (1)) t(i) where ts is not null and vc is not null)
select s as window_start, vc, s + 10000 as window_end, count(*) as cnt, list(id order by arrival_time, seq) as ids
from x group by s, vc
"""

WINDOW_BOUNDS_SQL = r"""
with x as (select id % 3 as k, ts - (((ts % 5000) + 5000) % 5000) as s
           from sensor_readings where ts is not null and id is not null)
select k, s as start, s + 5000 as "end", s + 4999 as max_ts, count(*) as cnt from x group by k, s
"""

ARRIVAL_SESSIONS_SQL = """
with g as (select *, coalesce(arrival_time - lag(arrival_time) over (order by arrival_time, seq)
                              > interval 3 seconds, true) as opens
           from sensor_readings where arrival_time is not null),
s as (select *, count(*) filter (where opens) over (order by arrival_time, seq rows unbounded preceding) as n from g)
select min(arrival_time) as session_start, max(arrival_time) + interval 3 seconds as session_end, count(*) as cnt,
       min(vc) as min_vc, max(vc) as max_vc, cast(sum(vc) as bigint) as total_vc
from s group by n
"""
