"""Row-wise jobs over typed sensor readings, plus per-sensor running minimum and dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import signed_mod
from tidewater.functions.readings import flatten_fields as fields_array
from tidewater.functions.readings import format_millis, reading_json, render_reading
from tidewater.operators import routing, scan
from tidewater.sinks.console import labelled, start_console
from tidewater.session import use_utc
from tidewater.sources.tables import read_table, stream_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "sensor_readings")


def readings_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as one compact JSON object; null fields left out."""
    return _readings(spark, data_dir).select("seq", reading_json().alias("json"))


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three text rows per reading: positions 0, 1, 2 for id, ts and vc."""
    df = _readings(spark, data_dir)
    return df.select("seq", F.posexplode(fields_array()).alias("pos", "value"))


def even_sensor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose sensor id is even, all columns unchanged."""
    df = _readings(spark, data_dir)
    return df.where(signed_mod("id", 2) == 0)


def partition_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Readings co-located by sensor id over ``n`` tasks, tagged with the task index."""
    df = _readings(spark, data_dir).select("seq", "id")
    return routing.partition_by_key(df, n, "id").select("seq", "id", "part")


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times as ``yyyy-MM-dd HH:mm:ss.SSS`` UTC text."""
    return _readings(spark, data_dir).select("seq", "ts", format_millis("ts").alias("ts_text"))


def render_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as ``WaterSensor(id=.., ts=.., vc=..)`` text."""
    return _readings(spark, data_dir).select("seq", render_reading().alias("text"))


def running_min_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the lowest level so far after each reading, with the sensor's first ``ts``.

    Arrival order is ``(arrival_time, seq)``.  This is a running minimum, not
    an arg-min: ``ts`` stays that of the sensor's first reading.
    """
    df = _readings(spark, data_dir).where(F.col("id").isNotNull())
    width = scan.scan_width(df, "seq")
    out = scan.prefix_scan(
        df,
        ["arrival_time", "seq"],
        {"first_ts": scan.first("ts"), "min_vc": scan.minimum("vc")},
        keys=["id"],
        chunk_by="seq",
        width=width,
    )
    return out.select("seq", "id", F.col("first_ts").alias("ts"), "min_vc")


def deduplicate_deliveries(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per delivery id; the rows of one id are identical copies.

    ``dropDuplicates`` on the id alone hashes one column.  Nearly every row has an id of its own, so the
    rows of a large table are first dealt by id over tasks of bounded size.
    """
    return scan.spread(df, df.count(), key).dropDuplicates([key])


def dedup_redelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with repeated deliveries removed, one row per ``seq``."""
    return deduplicate_deliveries(_readings(spark, data_dir)).select("seq", "id", "ts", "vc", "arrival_time")


def console_output(spark: SparkSession, data_dir: str, label: str = "readings", most: int | None = 20) -> DataFrame:
    """Print the reading stream as labelled lines, ``label> WaterSensor(...)``, and return the lines.

    Of each micro-batch the first ``most`` lines are printed, or all with ``None``.
    """
    stream = stream_table(spark, data_dir, "sensor_readings")
    start_console(stream, render_reading(), label, available_now=True, most=most).awaitTermination()
    return labelled(_readings(spark, data_dir), render_reading(), label)


# Expected-result SQL (DuckDB), used by the tests.

READINGS_TO_JSON_SQL = r"""
select seq, '{' || concat_ws(',', '"id":' || id, '"ts":' || ts, '"vc":' || vc) || '}' as json
from sensor_readings
"""

FLATTEN_FIELDS_SQL = r"""
select seq, cast(unnest([0, 1, 2]) as integer) as pos,
       unnest([cast(id as varchar), cast(ts as varchar), cast(vc as varchar)]) as value
from sensor_readings
"""

EVEN_SENSOR_FILTER_SQL = "select seq, id, ts, vc, arrival_time from sensor_readings where id % 2 = 0"

FORMAT_TIMESTAMPS_SQL = r"""
select seq, ts, strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%g') as ts_text from sensor_readings
"""

RENDER_RECORDS_SQL = r"""
select seq, 'WaterSensor(id=' || coalesce(cast(id as varchar), 'null') || ', ts=' || coalesce(cast(ts as varchar), 'null')
            || ', vc=' || coalesce(cast(vc as varchar), 'null') || ')' as text
from sensor_readings
"""

RUNNING_MIN_LEVEL_SQL = r"""
select seq, id,
       first_value(ts) over w as ts,
       min(vc) over w as min_vc
from sensor_readings where id is not null
window w as (partition by id order by arrival_time, seq rows between unbounded preceding and current row)
"""

DEDUP_REDELIVERED_READINGS_SQL = "select distinct seq, id, ts, vc, arrival_time from sensor_readings"

CONSOLE_OUTPUT_SQL = r"""
select 'readings> WaterSensor(id=' || coalesce(cast(id as varchar), 'null') || ', ts=' || coalesce(cast(ts as varchar), 'null')
       || ', vc=' || coalesce(cast(vc as varchar), 'null') || ')' as line
from sensor_readings
"""
