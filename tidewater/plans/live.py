"""Jobs that keep tables while their input streams in, and return what is stored.

Each takes an optional ``output_dir`` for its tables and checkpoint.  A second run with the same folder goes on where the
first one stopped and reads only what is new; without a folder every run starts afresh.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import signed_mod
from tidewater.session import new_run_dir, use_rocksdb_state, use_utc
from tidewater.sinks.compaction import compact_lines, read_lines
from tidewater.sinks.files import BATCH, read_batches_once, start_bucketed_lines, write_batch_once
from tidewater.sinks.topics import FolderTopic
from tidewater.sources.tables import read_table, stream_table
from tidewater.sources.topics import stream_folder_topic
from tidewater.streaming import alarms, gateway, relay, sensor_tables, topic_tables
from tidewater.streaming.fanout import json_lines
from tidewater.streaming.tables import run_batches


def _started(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    use_utc(spark)
    use_rocksdb_state(spark)
    return output_dir or new_run_dir(spark, purpose)


def threshold_alarms(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Runs of readings above the operator's current threshold, per sensor, with their peak and when they cleared."""
    folder = _started(spark, output_dir, "alarms")
    readings = stream_table(spark, data_dir, "sensor_readings")
    alarms.start_alarms(readings, lambda: read_table(spark, data_dir, "control_values"), folder, available_now=True).awaitTermination()
    return alarms.read_alarms(spark, folder)


def readings_minute_rollup(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Level statistics per sensor and minute of event time, corrected by late readings."""
    folder = _started(spark, output_dir, "minutes")
    sensor_tables.start_minute_rollup(stream_table(spark, data_dir, "sensor_readings"), folder, available_now=True).awaitTermination()
    return sensor_tables.read_minutes(spark, folder)


def sensor_latest_state(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The newest reading of every sensor."""
    folder = _started(spark, output_dir, "latest-state")
    sensor_tables.start_latest_state(stream_table(spark, data_dir, "sensor_readings"), folder, available_now=True).awaitTermination()
    return sensor_tables.read_latest_state(spark, folder)


def _gateway(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    folder = _started(spark, output_dir, "gateway")
    gateway.start_gateway(stream_table(spark, data_dir, "sensor_readings"), folder, available_now=True).awaitTermination()
    return folder


def gateway_sessions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each unbroken spell of deliveries, ended by 3 s without any: bounds, deliveries, sensors and levels."""
    return gateway.read_sessions(spark, _gateway(spark, data_dir, output_dir))


def gateway_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Deliveries, repeats and reporting sensors of 5 s, every 2 s."""
    return gateway.read_load(spark, _gateway(spark, data_dir, output_dir))


def topic_chain_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Integers published to a topic, then read back into a history per key (value mod 3)."""
    folder = _started(spark, output_dir, "topic-chain")
    topic = FolderTopic(posixpath.join(folder, "topic"), "integers")
    numbers = stream_table(spark, data_dir, "numbers")
    relay.start_keyed_relay(numbers, topic, posixpath.join(folder, "published"), available_now=True).awaitTermination()
    topic_tables.start_history(stream_folder_topic(spark, topic), folder, available_now=True).awaitTermination()
    return topic_tables.read_history(spark, folder)


def value_occurrences(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per key (value mod 5) a map from each value to its first and last arrival and its count.

    The map is state of the stream.  A micro-batch writes the entries it changed; the latest one of each value counts.
    """
    folder = _started(spark, output_dir, "occurrences")
    rows = stream_table(spark, data_dir, "numbers").where("value is not null").withColumn("k", signed_mod("value", 5))
    entries = rows.groupBy("k", "value").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count("*").alias("cnt"))
    changes = posixpath.join(folder, "entries")

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, changes, batch_id)

    run_batches(entries, each, posixpath.join(folder, "checkpoint"), available_now=True, output_mode="update").awaitTermination()
    stored = read_batches_once(spark, changes, "k int, value int, first_seq bigint, last_seq bigint, cnt bigint")
    latest = stored.groupBy("k", "value").agg(F.max_by(F.struct("first_seq", "last_seq", "cnt"), BATCH).alias("entry"))
    return latest.select("k", "value", "entry.*")


def compact_hourly_files(spark: SparkSession, data_dir: str, output_dir: str | None = None, records_per_file: int = 20_000) -> DataFrame:
    """Readings in hourly folders of JSON lines, whose many small files are merged; the lines read back."""
    folder = _started(spark, output_dir, "compacted-files")
    files = posixpath.join(folder, "files")
    lines = json_lines(stream_table(spark, data_dir, "sensor_readings"))
    start_bucketed_lines(lines, files, posixpath.join(folder, "checkpoint"), available_now=True, records_per_file=records_per_file).awaitTermination()
    compact_lines(spark, files)
    return read_lines(spark, files)


# Expected-result SQL (DuckDB), used by the tests.

_ONCE = "(select distinct seq, id, ts, vc, arrival_time from sensor_readings)"

THRESHOLD_ALARMS_SQL = rf"""
with c as (
  select arrival_time, seq, try_cast(trim(value, ' ') as integer) as limit_vc from control_values
  where regexp_full_match(trim(value, ' '), '[+-]?[0-9]+') and try_cast(trim(value, ' ') as integer) is not null),
o as (
  select arrival_time, 0 as side, seq, null as id, null as vc, limit_vc from c
  union all
  select arrival_time, 1, seq, id, vc, null from {_ONCE} where id is not null and vc is not null and vc <> -1),
t as (select *, last_value(limit_vc ignore nulls) over (order by arrival_time, side, seq) as threshold from o),
h as (select *, coalesce(vc > threshold, false) as high from t where side = 1),
r as (
  select *, lead(arrival_time) over w as next_at,
         sum(case when high then 0 else 1 end) over (partition by id order by arrival_time, seq) as run
  from h window w as (partition by id order by arrival_time, seq))
select id, arg_min(seq, (arrival_time, seq)) as raised_seq, min(arrival_time) as raised_at,
       arg_max(struct_pack(a := next_at), (arrival_time, seq)).a as cleared_at, count(*) as readings, max(vc) as peak
from r where high group by id, run
"""

READINGS_MINUTE_ROLLUP_SQL = rf"""
with g as (
  select seq, id, vc, arrival_time, case when ts between 0 and 99999999999 then ts * 1000 else ts end as ts
  from {_ONCE} where id is not null and ts is not null and vc is not null and vc <> -1 and vc < 900)
select id, ts - ((ts % 60000) + 60000) % 60000 as minute_start, count(*) as readings, min(vc) as min_vc, max(vc) as max_vc,
       avg(vc) as avg_vc, arg_max(vc, (ts, arrival_time, seq)) as last_vc
from g group by 1, 2
"""

SENSOR_LATEST_STATE_SQL = rf"""
select id, ts, vc, seq, arrival_time from {_ONCE} where id is not null and ts is not null and vc is not null
qualify row_number() over (partition by id order by ts desc, arrival_time desc, seq desc) = 1
"""

GATEWAY_SESSIONS_SQL = r"""
with g as (select *, arrival_time - lag(arrival_time) over (order by arrival_time, seq) > interval 3 seconds as gap from sensor_readings),
s as (select *, sum(case when gap then 1 else 0 end) over (order by arrival_time, seq) as session from g)
select min(arrival_time) as session_start, max(arrival_time) + interval 3 seconds as session_end, count(*) as deliveries,
       count(distinct id) as sensors, min(vc) as min_vc, max(vc) as max_vc
from s group by session
"""

GATEWAY_LOAD_SQL = r"""
with w as (
  select *, unnest(range(0, 3)) as back, epoch_us(arrival_time) // 2000000 * 2 as even from sensor_readings)
select make_timestamp((even - 2 * back) * 1000000) as window_start, make_timestamp((even - 2 * back + 5) * 1000000) as window_end,
       count(*) as deliveries, count(*) - count(distinct seq) as repeats, count(distinct id) as sensors
from w where epoch_us(arrival_time) < (even - 2 * back + 5) * 1000000 group by 1, 2
"""

TOPIC_CHAIN_HISTORY_SQL = r"""
select seq, value % 3 as k, row_number() over (partition by value % 3 order by seq) - 1 as pos, value
from numbers where value is not null
"""
