"""Most frequent water levels per sliding event-time window.

The question these jobs answer: which levels occur most often in each 10 s
window, refreshed every 5 s?  Counting is a two-phase aggregate keyed by
(window, level); ranking keeps the top N per window end with a group limit,
so neither step ever gathers a window's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.parsing import parse_sensor_lines
from tidewater.operators import scan
from tidewater.operators.event_time import with_row_watermark, windowed_counts
from tidewater.operators.ranking import top_n
from tidewater.session import new_run_dir, use_utc
from tidewater.sinks.files import deliver_routes
from tidewater.sources.tables import read_table

WINDOW_MS = 10_000
SLIDE_MS = 5_000
DELAY_MS = 3_000
TOP_N = 2


def level_counts(readings: DataFrame, watermark: str | None = None, rows: int = 0) -> DataFrame:
    """``(window_end, vc, cnt)`` over 10 s windows sliding 5 s; each row counts in two windows.

    With ``rows``, about the number of readings, those of a large table are counted in tasks of bounded size.
    """
    counts = windowed_counts(
        readings, "ts", WINDOW_MS, keys=["vc"], slide_ms=SLIDE_MS, watermark=watermark, spread_by=["window_end"] if rows else (), rows=rows
    )
    return counts.select("window_end", "vc", "cnt")


def rank_levels(counts: DataFrame, n: int = TOP_N, count: str = "cnt") -> DataFrame:
    """Top ``n`` levels per window end by count, ties broken by the smaller level."""
    ranked = top_n(counts, ["window_end"], [F.col(count).desc(), F.col("vc").asc()], n)
    return ranked.select("window_end", F.col("rnk").cast("int").alias("rnk"), "vc", count)


def _valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "sensor_readings")
    return r.where(F.col("ts").isNotNull() & F.col("vc").isNotNull())


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per level in 10 s windows sliding 5 s, tagged with the window end (batch, no dropping)."""
    use_utc(spark)
    return level_counts(_valid_readings(spark, data_dir))


def window_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most frequent levels per sliding window (batch, no dropping)."""
    use_utc(spark)
    return rank_levels(level_counts(_valid_readings(spark, data_dir)))


def approx_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent levels per window for very high rates.

    The per-(window, level) counts are combined inside every task before the
    shuffle, so shuffle volume is bounded by tasks x windows x distinct levels
    and not by the row rate; the reported estimates are therefore exact, which
    is within any error bound.
    """
    use_utc(spark)
    ranked = rank_levels(level_counts(_valid_readings(spark, data_dir)))
    return ranked.withColumnRenamed("cnt", "cnt_est")


def sensor_level_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and sliding window, its two most frequent levels (batch, no dropping).

    ``(id, window_end, rnk, vc, cnt)``: readings of a large table are dealt by
    sensor and window over tasks of bounded size, which count and rank them.
    So a busy sensor never gathers its rows in one place.
    """
    use_utc(spark)
    r = _valid_readings(spark, data_dir).where(F.col("id").isNotNull())
    counts = windowed_counts(r, "ts", WINDOW_MS, keys=["id", "vc"], slide_ms=SLIDE_MS, spread_by=["id", "window_end"])
    ranked = top_n(counts, ["id", "window_end"], [F.col("cnt").desc(), F.col("vc").asc()], TOP_N)
    return ranked.select("id", "window_end", F.col("rnk").cast("int").alias("rnk"), "vc", "cnt")


def ranked_levels_with_watermark(rows: DataFrame, width: int) -> DataFrame:
    """Rank levels of ``(seq, arrival_time, ts, vc)`` rows, dropping rows for closed windows.

    The watermark a row meets is the largest event time of earlier rows in
    arrival order minus 3 s; a row still counts in a window the watermark has
    not reached, and is dropped from the older one only.  Rows with a null
    ``ts`` or ``vc`` never move the watermark and count nowhere.
    """
    wm = with_row_watermark(rows, "ts", DELAY_MS, ["arrival_time", "seq"], chunk_by="seq", width=width)
    valid = wm.where(F.col("ts").isNotNull() & F.col("vc").isNotNull())
    return rank_levels(level_counts(valid, watermark="watermark", rows=getattr(width, "rows", 0)))


def sensor_top_levels(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every 5 s of event time, the two most frequent levels of the last 10 s, from raw lines.

    Lines are parsed strictly and once: typed readings go to ``ok=true`` under ``output_dir``, the
    text of unparseable lines to ``ok=false``, the quarantine.  Those count nowhere and do not move
    the watermark.  Event time is the line's ``ts`` seconds times 1000.
    """
    use_utc(spark)
    lines = read_table(spark, data_dir, "sensor_lines").select("seq", "arrival_time", "value")
    parsed = parse_sensor_lines(lines).select(
        "ok", "seq", "arrival_time", F.col("ts_ms").alias("ts"), "vc", F.when(~F.col("ok"), F.col("value")).alias("raw")
    )
    routed = deliver_routes(parsed, output_dir or new_run_dir(spark, "top-levels"), "ok")
    valid = routed.where("ok").select("seq", "arrival_time", "ts", "vc")
    return ranked_levels_with_watermark(valid, scan.scan_width(valid, "seq"))


def ranking_report(ranked: DataFrame) -> DataFrame:
    """``(window_end, report)``: a window's ranking as text for people, one block per rank."""
    # the report's fixed wording; the third label means "window end"
    rule, end = "=" * 32 + "\n", "窗口结束时间="
    block = F.format_string("Top%d\nvc=%d\ncount=%d\n" + end + "%d\n" + rule, "rnk", "vc", "cnt", "window_end")
    blocks = F.sort_array(F.collect_list(F.struct("rnk", block.alias("text"))))
    return ranked.groupBy("window_end").agg(F.concat(F.lit(rule), F.array_join(blocks["text"], "")).alias("report"))


def level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking of every sliding window as readable text."""
    return ranking_report(window_top_n(spark, data_dir))


def stream_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rankings of the continuous top-levels job over the typed reading stream.

    Computed from the table in arrival order with the same per-row watermark
    the live job applies, so it equals the live job's output once every window
    has closed.  The live job itself is ``tidewater.streaming.top_levels``.
    """
    use_utc(spark)
    readings = read_table(spark, data_dir, "sensor_readings")
    width = scan.scan_width(readings, "seq")
    valid = readings.where(F.col("ts").isNotNull() & F.col("vc").isNotNull()).select(
        "seq", "arrival_time", "ts", "vc"
    )
    return ranked_levels_with_watermark(valid, width)


# Expected-result SQL (DuckDB, tables as views under their own names), used by
# the tests to check the jobs above.

# Strict parse of raw sensor lines into (seq, arrival_time, id, ts, vc) of valid lines.
VALID_SENSOR_LINES_SQL = r"""
with s as (
  select seq, arrival_time,
         case when suffix(value, chr(13)) then left(value, length(value) - 1) else value end as v
  from sensor_lines),
f as (select seq, arrival_time, string_split(v, ',') as parts from s),
g as (
  select seq, arrival_time, len(parts) as n,
         regexp_extract(parts[1], '^ *([+-]?[0-9]+) *$', 1) as a,
         regexp_extract(parts[2], '^ *([+-]?[0-9]+) *$', 1) as b,
         regexp_extract(parts[3], '^ *([+-]?[0-9]+) *$', 1) as c
  from f),
p as (
  select seq, arrival_time, try_cast(a as integer) as id, try_cast(b as hugeint) as ts_s,
         try_cast(c as integer) as vc
  from g where n = 3 and a <> '' and b <> '' and c <> '')
select seq, arrival_time, id, cast(ts_s * 1000 as bigint) as ts, vc from p
where id is not null and vc is not null and ts_s between -9223372036854775 and 9223372036854775
"""

# Per window end, top two levels by count among rows the per-row watermark kept.
_RANKED_WITH_WATERMARK_SQL = r"""
w as (select *, max(ts) over (order by arrival_time, seq rows between unbounded preceding and 1 preceding) - 3000 as wm
      from v),
x as (select vc, wm, ts - (((ts % 5000) + 5000) % 5000) + 5000 * (i + 1) as window_end
      from w, (values (0), (1)) t(i)),
c as (select window_end, vc, count(*) as cnt from x where wm is null or wm < window_end group by all),
r as (select *, row_number() over (partition by window_end order by cnt desc, vc asc) as rnk from c)
select window_end, cast(rnk as integer) as rnk, vc, cnt from r where rnk <= 2
"""

SENSOR_TOP_LEVELS_SQL = f"with v as ({VALID_SENSOR_LINES_SQL}),\n{_RANKED_WITH_WATERMARK_SQL}"

STREAM_TOP_LEVELS_SQL = (
    "with v as (select seq, arrival_time, ts, vc from sensor_readings where ts is not null and vc is not null),\n"
    + _RANKED_WITH_WATERMARK_SQL
)

# Rows per (window end, level) over 10 s windows sliding 5 s.
WINDOW_COUNT_SQL = r"""
select window_end, vc, count(*) as cnt from (
  select vc, ts - (((ts % 5000) + 5000) % 5000) + 5000 * (i + 1) as window_end
  from sensor_readings, (values (0), (1)) t(i)
  where ts is not null and vc is not null)
group by all
"""

WINDOW_TOP_N_SQL = f"""
with c as ({WINDOW_COUNT_SQL}),
r as (select *, row_number() over (partition by window_end order by cnt desc, vc asc) as rnk from c)
select window_end, cast(rnk as integer) as rnk, vc, cnt from r where rnk <= 2
"""

APPROX_TOP_LEVELS_SQL = f"""
with c as ({WINDOW_COUNT_SQL}),
r as (select *, row_number() over (partition by window_end order by cnt desc, vc asc) as rnk from c)
select window_end, cast(rnk as integer) as rnk, vc, cnt as cnt_est from r where rnk <= 2
"""

SENSOR_LEVEL_RANKS_SQL = r"""
with c as (
  select id, vc, ts - (((ts % 5000) + 5000) % 5000) + 5000 * (i + 1) as window_end, count(*) as cnt
  from sensor_readings, (values (0), (1)) t(i)
  where ts is not null and vc is not null and id is not null
  group by all),
r as (select *, row_number() over (partition by id, window_end order by cnt desc, vc asc) as rnk from c)
select id, window_end, cast(rnk as integer) as rnk, vc, cnt from r where rnk <= 2
"""

LEVEL_REPORT_SQL = f"""
select window_end, repeat('=', 32) || chr(10) || string_agg(
  'Top' || rnk || chr(10) || 'vc=' || vc || chr(10) || 'count=' || cnt || chr(10) || '窗口结束时间=' || window_end
  || chr(10) || repeat('=', 32) || chr(10), '' order by rnk) as report
from ({WINDOW_TOP_N_SQL}) group by window_end
"""
