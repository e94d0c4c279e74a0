"""Jobs over an integer stream: routing, conversions, keyed running state, count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.binary import decode_utf8_lenient
from tidewater.functions.numeric import int_text, in_half_open, parse_int_text, plus_one_wide, range_bucket, signed_mod
from tidewater.operators import routing, scan
from tidewater.operators.windows import count_windows, ordered_list_by_key
from tidewater.session import new_run_dir, use_utc
from tidewater.sinks.files import deliver_routes
from tidewater.sources.tables import read_table

# Cut points of the two range routers: "below 4, below 8, rest" and
# "at most 5, at most 10, rest".
BUCKET_CUTS_EXCLUSIVE = [4, 8]
TASK_CUTS_INCLUSIVE = [5, 10]


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "numbers")


def _non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _numbers(spark, data_dir).where(F.col("value").isNotNull())


def parity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even and odd branches from independent filters over one scan."""
    v = F.col("value")
    branches = {"even": signed_mod(v, 2) == 0, "odd": signed_mod(v, 2) != 0}
    return routing.split_by_predicates(_numbers(spark, data_dir), branches).select("branch", "seq", "value")


def parity_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odd (and null) values on the main route, even values on the side route, each in its own folder."""
    df = routing.route(_numbers(spark, data_dir), signed_mod("value", 2) == 0, "side", "main")
    return deliver_routes(df, new_run_dir(spark, "parity"), "route").select("route", "seq", "value")


def range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket 0 below 4, bucket 1 below 8, bucket 2 for the rest and for nulls."""
    df = _numbers(spark, data_dir)
    return df.select("seq", "value", range_bucket("value", BUCKET_CUTS_EXCLUSIVE).alias("bucket"))


def modulo_routing(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Route each non-null value to partition ``value mod n`` (remainder keeps the value's sign)."""
    df = _non_null(spark, data_dir).withColumn("target", signed_mod("value", n))
    routed = df.repartitionById(n, F.pmod(F.col("target"), F.lit(n)))
    return routed.select("seq", "value", "target")


def replicate_rows(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Every row once per downstream target."""
    return routing.replicate(_numbers(spark, data_dir), n).select("seq", "target", "value")


def rebalance_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Rows spread round-robin over ``n`` tasks, tagged with the task."""
    return routing.rebalance(_numbers(spark, data_dir), n).select("seq", "value", "part")


def range_partition_tags(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Range-route values to tasks and tag each row with the task that handled it."""
    df = _numbers(spark, data_dir).withColumn("_tw_b", range_bucket("value", TASK_CUTS_INCLUSIVE, inclusive=True))
    tagged = routing.route_to_tasks(df, n, "_tw_b")
    return tagged.select("seq", "value", "task", F.lit(n).alias("n_tasks"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two integer streams merged, repeats and nulls kept."""
    use_utc(spark)
    a = read_table(spark, data_dir, "numbers").select(F.lit("numbers").alias("src"), "seq", "value")
    b = read_table(spark, data_dir, "sensor_readings").select(
        F.lit("sensor_readings").alias("src"), "seq", F.col("vc").alias("value")
    )
    return routing.union_all([a, b])


def union_coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers as they are plus integer texts from a topic, each through its own conversion."""
    use_utc(spark)
    a = _non_null(spark, data_dir).select(F.lit("numbers").alias("src"), "value")
    msgs = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == "counter-values")
    b = msgs.select(F.lit("topic").alias("src"), parse_int_text(decode_utf8_lenient("value")).alias("value"))
    return routing.union_all([a, b.where(F.col("value").isNotNull())])


def cast_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer to decimal text and back."""
    df = _numbers(spark, data_dir).select("seq", int_text("value").alias("text"))
    return df.withColumn("back", F.col("text").cast("int"))


def modulo_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remainder keys by 2, 3 and 5 (sign of the value), ``value + 1`` and a range test."""
    v = F.col("value")
    return _numbers(spark, data_dir).select(
        "seq",
        signed_mod(v, 2).alias("m2"),
        signed_mod(v, 3).alias("m3"),
        signed_mod(v, 5).alias("m5"),
        plus_one_wide(v).alias("plus1"),
        in_half_open(v, 4, 8).alias("mid"),
    )


def render_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key (value mod 5) the list of its values in arrival order, as text, with its size."""
    df = _non_null(spark, data_dir).withColumn("k", signed_mod("value", 5))
    width = scan.scan_width(df, "seq")
    lists = ordered_list_by_key(df, ["k"], "seq", "value", "vals", width)
    return lists.select("k", F.size("vals").alias("size"), F.col("vals").cast("string").alias("text"))


def _keyed_scan(spark: SparkSession, data_dir: str, mod: int, aggs: dict) -> DataFrame:
    df = _non_null(spark, data_dir).withColumn("k", signed_mod("value", mod))
    return scan.prefix_scan(df, ["seq"], aggs, keys=["k"])


def parity_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running ``bigint`` sum per parity, starting from each key's first value."""
    out = _keyed_scan(spark, data_dir, 2, {"total": scan.total(F.col("value").cast("bigint"))})
    return out.select("seq", "k", "total")


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows seen so far per key (value mod 5)."""
    return _keyed_scan(spark, data_dir, 5, {"cnt": scan.count()}).select("seq", "k", "cnt")


def running_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All values so far per key (value mod 5), in arrival order with repeats."""
    return _keyed_scan(spark, data_dir, 5, {"history": scan.collect("value")}).select("seq", "k", "history")


def running_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key (value mod 5), the map from each value's text to the key after every row."""
    df = _non_null(spark, data_dir).withColumn("k", signed_mod("value", 5))
    counted = scan.prefix_scan(df, ["seq"], {"_tw_nth": scan.count()}, keys=["value"])
    # only a value's first row adds an entry
    new = F.when(F.col("_tw_nth") == 1, int_text("value"))
    out = scan.prefix_scan(counted, ["seq", "_tw_nth"], {"_tw_texts": scan.collect_present(new)}, keys=["k"], width=scan.scan_width(df, "seq"))
    texts = F.col("_tw_texts")
    state = F.map_from_arrays(texts, F.array_repeat(F.col("k"), F.size(texts)))
    return out.select("seq", "k", state.alias("state"))


def bucket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per range bucket (at most 5, at most 10, rest or null), all values routed to it so far."""
    df = _numbers(spark, data_dir).withColumn(
        "bucket", range_bucket("value", TASK_CUTS_INCLUSIVE, inclusive=True)
    )
    out = scan.prefix_scan(df, ["seq"], {"history": scan.collect("value")}, keys=["bucket"])
    return out.select("seq", "bucket", "history")


def history_segments(spark: SparkSession, data_dir: str, segment: int = 4096) -> DataFrame:
    """Per key (value mod 5) its values in arrival order, cut into segments of the arrival counter.

    A key's history up to a row is its earlier segments and the start of the row's own, so the whole
    table of histories is as large as the input.
    """
    df = _non_null(spark, data_dir).select(
        signed_mod("value", 5).alias("k"), F.floor(F.col("seq") / segment).alias("segment"), "seq", "value"
    )
    rows = F.sort_array(F.collect_list(F.struct("seq", "value")))
    return df.groupBy("k", "segment").agg(F.min("seq").alias("first_seq"), rows["value"].alias("vals"))


def value_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key (value mod 5) and value: first and last arrival and how often it came.

    A value is in the key's map at a row if its first arrival is not after that row.
    """
    df = _non_null(spark, data_dir).withColumn("k", signed_mod("value", 5))
    return df.groupBy("k", "value").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count("*").alias("cnt")
    )


def _sum_ignoring_nulls(arr):
    return F.aggregate(
        arr,
        F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + x.cast("bigint")),
    )


def count_window(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Consecutive windows of 3 values in arrival order; the incomplete tail is withheld."""
    out = count_windows(_numbers(spark, data_dir), ["seq"], size, "value")
    return out.select("chunk", "vals", _sum_ignoring_nulls(F.col("vals")).alias("total"))


def count_trigger(spark: SparkSession, data_dir: str, size: int = 4) -> DataFrame:
    """A global window that fires and purges on every 4th row, ignoring time."""
    out = count_windows(_numbers(spark, data_dir), ["seq"], size, "value", window="firing")
    return out.select("firing", "vals")


# Expected-result SQL (DuckDB), used by the tests.

PARITY_SPLIT_SQL = r"""
select 'even' as branch, seq, value from numbers where value % 2 = 0
union all
select 'odd' as branch, seq, value from numbers where value % 2 <> 0
"""

PARITY_SIDE_OUTPUT_SQL = r"""
select case when value % 2 = 0 then 'side' else 'main' end as route, seq, value from numbers
"""

RANGE_BUCKETS_SQL = r"""
select seq, value, case when value < 4 then 0 when value < 8 then 1 else 2 end as bucket from numbers
"""

MODULO_ROUTING_SQL = "select seq, value, value % 4 as target from numbers where value is not null"

REPLICATE_ROWS_SQL = "select seq, t.target, value from numbers, (values (0), (1)) t(target)"

# The task a row lands on equals its range bucket.
RANGE_PARTITION_TAGS_SQL = r"""
select seq, value, case when value <= 5 then 0 when value <= 10 then 1 else 2 end as task, 3 as n_tasks
from numbers
"""

UNION_ALL_SQL = r"""
select 'numbers' as src, seq, value from numbers
union all
select 'sensor_readings' as src, seq, vc as value from sensor_readings
"""

UNION_COERCED_SQL = r"""
select 'numbers' as src, value from numbers where value is not null
union all
select 'topic' as src, try_cast(t as integer) as value
from (select try(decode(value)) as t from topic_messages where topic = 'counter-values')
where regexp_full_match(t, '[+-]?[0-9]+') and try_cast(t as integer) is not null
"""

CAST_ROUND_TRIP_SQL = "select seq, cast(value as varchar) as text, value as back from numbers"

MODULO_KEY_SQL = r"""
select seq, value % 2 as m2, value % 3 as m3, value % 5 as m5, cast(value as bigint) + 1 as plus1,
       value >= 4 and value < 8 as mid
from numbers
"""

RENDER_COLLECTIONS_SQL = r"""
select value % 5 as k, cast(count(*) as integer) as size,
       '[' || string_agg(cast(value as varchar), ', ' order by seq) || ']' as text
from numbers where value is not null group by 1
"""

PARITY_RUNNING_SUM_SQL = r"""
select seq, value % 2 as k,
       sum(cast(value as bigint)) over (partition by value % 2 order by seq rows between unbounded preceding and current row) as total
from numbers where value is not null
"""

RUNNING_COUNT_SQL = r"""
select seq, value % 5 as k,
       count(*) over (partition by value % 5 order by seq rows between unbounded preceding and current row) as cnt
from numbers where value is not null
"""

RUNNING_LIST_SQL = r"""
select seq, value % 5 as k,
       list(value) over (partition by value % 5 order by seq rows between unbounded preceding and current row) as history
from numbers where value is not null
"""

RUNNING_MAP_SQL = r"""
with h as (
  select seq, value % 5 as k,
         list(cast(value as varchar)) over (partition by value % 5 order by seq
                                            rows between unbounded preceding and current row) as texts
  from numbers where value is not null)
select seq, k, map(list_distinct(texts), list_transform(list_distinct(texts), lambda x: k)) as state from h
"""

BUCKET_HISTORY_SQL = r"""
with b as (select *, case when value <= 5 then 0 when value <= 10 then 1 else 2 end as bucket from numbers)
select seq, bucket,
       list(value) over (partition by bucket order by seq rows between unbounded preceding and current row) as history
from b
"""

COUNT_WINDOW_SQL = r"""
with n as (select *, row_number() over (order by seq) as i from numbers)
select cast((i - 1) // 3 as bigint) as chunk, list(value order by seq) as vals, cast(sum(value) as bigint) as total
from n group by 1 having count(*) = 3
"""

COUNT_TRIGGER_SQL = r"""
with n as (select *, row_number() over (order by seq) as i from numbers)
select cast((i - 1) // 4 as bigint) as firing, list(value order by seq) as vals
from n group by 1 having count(*) = 4
"""

HISTORY_SEGMENTS_SQL = """
select value % 5 as k, seq // 4096 as segment, min(seq) as first_seq, list(value order by seq, value) as vals
from numbers where value is not null group by all
"""

VALUE_OCCURRENCES_SQL = """
select value % 5 as k, value, min(seq) as first_seq, max(seq) as last_seq, count(*) as cnt
from numbers where value is not null group by all
"""
