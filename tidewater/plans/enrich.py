"""Enrichment jobs: keyed latest-value lookup and broadcast control history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import first_token
from tidewater.operators import enrich, scan
from tidewater.session import use_utc
from tidewater.sources.tables import read_table

UPDATE_SIDE = 1
PROBE_SIDE = 2


def first_token_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key of each keyed line: the text before its first space."""
    use_utc(spark)
    return read_table(spark, data_dir, "keyed_lines").select("seq", first_token("value").alias("key"))


def join_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe line with the latest update line of the same key that arrived before it."""
    use_utc(spark)
    lines = read_table(spark, data_dir, "keyed_lines")
    width = scan.scan_width(lines, "seq")
    keyed = lines.withColumn("key", first_token("value"))
    out = enrich.join_latest_value(
        keyed, "key", F.col("side") == F.lit(UPDATE_SIDE), "value", ["seq"], width=width
    )
    return out.where(F.col("side") == F.lit(PROBE_SIDE)).select(
        "seq", "key", F.col("value").alias("probe"), "latest"
    )


def join_broadcast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with every control value that arrived before it, in arrival order."""
    use_utc(spark)
    data = read_table(spark, data_dir, "sensor_readings").select("seq", "arrival_time")
    control = read_table(spark, data_dir, "control_values")
    out = enrich.join_broadcast_history(data, control, "arrival_time", "arrival_time", "seq", "value")
    return out.select("seq", "thresholds")


# Expected-result SQL (DuckDB), used by the tests.

FIRST_TOKEN_KEY_SQL = "select seq, split_part(value, ' ', 1) as key from keyed_lines"

JOIN_LATEST_VALUE_SQL = r"""
with k as (select *, split_part(value, ' ', 1) as key from keyed_lines),
l as (select *, last_value(case when side = 1 then value end ignore nulls)
                over (partition by key order by seq rows between unbounded preceding and 1 preceding) as latest
      from k)
select seq, key, value as probe, latest from l where side = 2
"""

JOIN_BROADCAST_HISTORY_SQL = r"""
select d.seq,
       (select list(c.value order by c.arrival_time, c.seq) from control_values c
        where c.arrival_time <= d.arrival_time) as thresholds
from sensor_readings d
"""
