"""Raw sensor lines: strict parsing with a quarantine route, and time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timefn import bucket_last_ms
from tidewater.operators.parsing import parse_sensor_lines as parse_staged
from tidewater.session import use_utc
from tidewater.sources.tables import read_table

BUCKET_MS = 5_000


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(seq, ok, id, ts_ms, vc, raw)``: typed fields for valid lines, the raw text for the rest.

    Every input row gives exactly one output row, so valid and quarantined
    rows add up to the input.
    """
    parsed = parse_staged(lines.select("seq", value), value)
    return parsed.select(
        "seq", "ok", "id", "ts_ms", "vc", F.when(~F.col("ok"), F.col(value)).alias("raw")
    )


def valid_readings(parsed: DataFrame) -> DataFrame:
    """The typed readings ``(seq, id, ts_ms, vc)`` of the valid lines."""
    return parsed.where(F.col("ok")).select("seq", "id", "ts_ms", "vc")


def quarantined(parsed: DataFrame) -> DataFrame:
    """The quarantine route: ``(seq, raw)`` of every line that did not parse."""
    return parsed.where(~F.col("ok")).select("seq", "raw")


def parse_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings for valid lines and the raw text of every unparseable line."""
    use_utc(spark)
    return parse_lines(read_table(spark, data_dir, "sensor_lines"))


def time_bucket_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time in ms and the last millisecond of its 5 s bucket, for each valid line."""
    use_utc(spark)
    valid = valid_readings(parse_lines(read_table(spark, data_dir, "sensor_lines")))
    return valid.select("seq", "ts_ms", bucket_last_ms("ts_ms", BUCKET_MS).alias("bucket_last"))


# Expected-result SQL (DuckDB), used by the tests.

# One row per line: typed fields for valid lines, the raw text otherwise.
PARSE_SENSOR_LINES_SQL = r"""
with s as (
  select seq, value,
         case when suffix(value, chr(13)) then left(value, length(value) - 1) else value end as v
  from sensor_lines),
g as (
  select seq, value, len(string_split(v, ',')) as n,
         regexp_extract(string_split(v, ',')[1], '^ *([+-]?[0-9]+) *$', 1) as a,
         regexp_extract(string_split(v, ',')[2], '^ *([+-]?[0-9]+) *$', 1) as b,
         regexp_extract(string_split(v, ',')[3], '^ *([+-]?[0-9]+) *$', 1) as c
  from s),
p as (
  select seq, value,
         case when n = 3 and a <> '' then try_cast(a as integer) end as id,
         case when n = 3 and b <> '' then try_cast(b as hugeint) end as ts_s,
         case when n = 3 and c <> '' then try_cast(c as integer) end as vc
  from g),
q as (
  select *, coalesce(id is not null and vc is not null
                     and ts_s between -9223372036854775 and 9223372036854775, false) as ok
  from p)
select seq, ok,
       case when ok then id end as id,
       case when ok then cast(ts_s * 1000 as bigint) end as ts_ms,
       case when ok then vc end as vc,
       case when not ok then value end as raw
from q
"""

# Event time and last millisecond of its 5 s bucket, for valid lines.
TIME_BUCKET_END_SQL = f"""
select seq, ts_ms, ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 4999 as bucket_last
from ({PARSE_SENSOR_LINES_SQL}) where ok
"""
