"""Data-quality reports over the reading stream: arrival gaps, silent sensors, wrong time units.

These answer the questions an operator asks before tuning a watermark: when
did the gateway stop delivering, which sensors went quiet, and which sensors
send event time in the wrong unit (seconds instead of milliseconds, which
puts their readings in 1970 and behind every watermark).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import scan
from tidewater.operators.approx import QUANTILE_ACCURACY
from tidewater.session import use_utc
from tidewater.sources.tables import read_table

ARRIVAL = ["arrival_time", "seq"]
# A pause in deliveries longer than this counts as an outage.
OUTAGE_GAP_US = 10_000_000
# A sensor silent this long before the last delivery counts as stale.
STALE_AFTER_US = 5 * 60 * 1_000_000
# Event times below this (1973-03-03 in epoch ms) are taken to be in seconds.
SECONDS_LIMIT_MS = 100_000_000_000
# Level the gauges report when a measurement failed.
ERROR_LEVEL = -1
# Levels at or above this are spikes, not water.
SPIKE_LEVEL = 900


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pauses of more than 10 s between consecutive deliveries: ``(gap_start, gap_end, gap_ms)``.

    The previous delivery of every row is an exclusive running maximum of
    arrival time, computed with the chunked ordered scan.
    """
    use_utc(spark)
    r = read_table(spark, data_dir, "sensor_readings")
    t = F.unix_micros("arrival_time")
    prev = scan.prefix_scan(r.select("seq", "arrival_time"), ARRIVAL, {"_tw_prev": scan.maximum(t)}, chunk_by="seq", inclusive=False)
    gaps = prev.withColumn("_tw_gap_us", t - F.col("_tw_prev")).where(F.col("_tw_gap_us") > F.lit(OUTAGE_GAP_US))
    return gaps.select(
        F.timestamp_micros("_tw_prev").alias("gap_start"),
        F.col("arrival_time").alias("gap_end"),
        F.expr("_tw_gap_us div 1000").alias("gap_ms"),
    ).dropDuplicates(["gap_start", "gap_end"])


def outage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery pause of more than 10 s: the readings measured during it that arrived after it.

    ``(gap_start, gap_end, backlog_rows, max_delay_ms)``: rows whose event time
    falls inside the pause and whose arrival is at or after its end, and the
    largest arrival delay among them.  Pauses are joined to readings through
    the minutes they span (an equi-join on the minute, then a range check), so
    no reading is compared with every pause.
    """
    use_utc(spark)
    gaps = arrival_gaps(spark, data_dir).select(
        "gap_start", "gap_end", F.unix_millis("gap_start").alias("_tw_s"), F.unix_millis("gap_end").alias("_tw_e")
    )
    spans = gaps.withColumn(
        "_tw_minute",
        F.explode(F.sequence(F.floor(F.col("_tw_s") / 60000).cast("bigint"), F.floor(F.col("_tw_e") / 60000).cast("bigint"))),
    )
    r = read_table(spark, data_dir, "sensor_readings").where(F.col("ts").isNotNull())
    r = r.select("ts", F.unix_millis("arrival_time").alias("_tw_arr"), F.floor(F.col("ts") / 60000).cast("bigint").alias("_tw_minute"))
    hit = r.join(spans, "_tw_minute").where(
        (F.col("ts") >= F.col("_tw_s")) & (F.col("ts") < F.col("_tw_e")) & (F.col("_tw_arr") >= F.col("_tw_e"))
    )
    backlog = hit.groupBy("gap_start", "gap_end").agg(
        F.count(F.lit(1)).alias("backlog_rows"), F.max(F.col("_tw_arr") - F.col("ts")).alias("max_delay_ms")
    )
    return gaps.select("gap_start", "gap_end").join(backlog, ["gap_start", "gap_end"], "left").select(
        "gap_start",
        "gap_end",
        F.coalesce("backlog_rows", F.lit(0).cast("bigint")).alias("backlog_rows"),
        "max_delay_ms",
    )


# A backlog burst has ended once no backlog arrived for longer than this.
BURST_PAUSE_US = 3_000_000


def burst_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway outage, how long the backlog burst after it lasts and its delivery rate against the hour's normal one.

    The backlog of an outage (readings measured during it) is combined per second of arrival.  The search for the
    burst's end starts at the outage's end and goes over those seconds only, so the readings are never sorted.  The normal rate
    is the median of deliveries per minute in the hour.
    """
    use_utc(spark)
    gaps = arrival_gaps(spark, data_dir).select(F.unix_micros("gap_start").alias("paused"), F.unix_micros("gap_end").alias("resumed"))
    r = read_table(spark, data_dir, "sensor_readings").select("ts", F.unix_micros("arrival_time").alias("at"))

    def minutes(low: Column, high: Column) -> Column:
        """The minutes from ``low`` to ``high``, which readings are joined by."""
        return F.explode(F.sequence(F.floor(low / 60_000_000), F.floor(high / 60_000_000))).alias("minute")

    measured = r.where("ts is not null").withColumn("minute", F.floor(F.col("ts") / 60_000))
    backlog = measured.join(gaps.select("paused", "resumed", minutes(F.col("paused"), F.col("resumed"))), "minute")
    backlog = backlog.where("ts > paused / 1000 and ts < resumed / 1000 and at >= resumed")
    seconds = backlog.groupBy("resumed", F.floor((F.col("at") - F.col("resumed")) / 1_000_000).alias("second")).agg(F.min("at").alias("low"), F.max("at").alias("high"))
    by_second = Window.partitionBy("resumed").orderBy("second")
    pause = F.col("low") - F.coalesce(F.lag("high").over(by_second), "resumed") > BURST_PAUSE_US
    upto = by_second.rowsBetween(Window.unboundedPreceding, 0)
    bursts = seconds.withColumn("pause", pause).withColumn("over", F.max("pause").over(upto)).where("not over")
    ends = gaps.join(bursts.groupBy("resumed").agg(F.max("high").alias("end")), "resumed", "left").withColumn("end", F.coalesce("end", "resumed"))

    arrived = r.withColumn("minute", F.floor(F.col("at") / 60_000_000))
    during = arrived.join(ends.select("resumed", "end", minutes(F.col("resumed"), F.col("end"))), "minute").where("at between resumed and end")
    hour = F.floor(F.col("minute") / 60).alias("hour")
    normal = arrived.groupBy("minute").count().groupBy(hour).agg((F.median("count") / 60).alias("normal_rate"))
    out = ends.join(during.groupBy("resumed").count(), "resumed").withColumn("hour", F.floor(F.col("resumed") / 3_600_000_000)).join(normal, "hour")
    out = out.withColumn("burst_s", (F.col("end") - F.col("resumed")) / 1_000_000)
    out = out.withColumn("burst_rate", F.when(F.col("burst_s") > 0, F.col("count") / F.col("burst_s")))
    times = [F.timestamp_micros(c).alias(name) for c, name in (("paused", "paused_at"), ("resumed", "resumed_at"), ("end", "burst_end"))]
    return out.select(*times, "burst_s", "burst_rate", "normal_rate", (F.col("burst_rate") / F.col("normal_rate")).alias("ratio"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and arrival hour, how late readings arrive: ``(id, hour, rows, p50_ms, p99_ms, max_ms)``.

    The delay is arrival time minus event time, for readings whose event time
    is in milliseconds.  The quantiles (percentile sketches, combined per task
    before the shuffle) show which disorder tolerance a watermark needs.
    """
    use_utc(spark)
    r = read_table(spark, data_dir, "sensor_readings").where(
        F.col("id").isNotNull() & (F.col("ts") >= F.lit(SECONDS_LIMIT_MS))
    )
    delay = (F.unix_millis("arrival_time") - F.col("ts")).alias("delay")
    d = r.select("id", F.date_trunc("hour", "arrival_time").alias("hour"), delay)
    q = F.percentile_approx("delay", [0.5, 0.99], QUANTILE_ACCURACY)
    out = d.groupBy("id", "hour").agg(F.count(F.lit(1)).alias("rows"), q.alias("_tw_q"), F.max("delay").alias("max_ms"))
    return out.select("id", "hour", "rows", F.col("_tw_q")[0].alias("p50_ms"), F.col("_tw_q")[1].alias("p99_ms"), "max_ms")


def level_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and minute of event time with an anomaly: error readings and spikes.

    ``(id, minute_start, rows, errors, spikes, max_vc)``: ``errors`` counts the
    error value -1, ``spikes`` levels of 900 and more.  Counts are combined
    per task before the shuffle; minutes without an anomaly are left out.
    """
    use_utc(spark)
    r = read_table(spark, data_dir, "sensor_readings").where(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull()
    )
    per = r.groupBy("id", (F.col("ts") - F.pmod("ts", F.lit(60_000))).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("vc") == F.lit(ERROR_LEVEL), 1)).alias("errors"),
        F.count(F.when(F.col("vc") >= F.lit(SPIKE_LEVEL), 1)).alias("spikes"),
        F.max("vc").alias("max_vc"),
    )
    return per.where((F.col("errors") > 0) | (F.col("spikes") > 0))


# A sensor without readings for longer than this (in event time) was silent.
SILENCE_MS = 60_000


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, stretches of event time longer than a minute without any of its readings.

    ``(id, silent_from, silent_to, silent_ms)``: consecutive readings of a
    sensor in event-time order more than 60 s apart.  The previous event time
    of each reading is a per-sensor exclusive running maximum from the chunked
    ordered scan; chunks are sized on the millisecond-unit readings so that a
    busy sensor is split over many tasks.
    """
    use_utc(spark)
    r = read_table(spark, data_dir, "sensor_readings").where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    r = r.select("seq", "id", "ts")
    width = scan.scan_width(r.where(F.col("ts") >= F.lit(SECONDS_LIMIT_MS)), "ts")
    prev = scan.prefix_scan(
        r, ["ts", "seq"], {"_tw_prev": scan.maximum("ts")}, keys=["id"], chunk_by="ts", width=width, inclusive=False
    )
    gaps = prev.where((F.col("ts") - F.col("_tw_prev")) > F.lit(SILENCE_MS))
    return gaps.select(
        "id",
        F.col("_tw_prev").alias("silent_from"),
        F.col("ts").alias("silent_to"),
        (F.col("ts") - F.col("_tw_prev")).alias("silent_ms"),
    ).dropDuplicates(["id", "silent_from", "silent_to"])


def tolerance_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival, how much disorder a watermark must tolerate.

    ``(hour, rows, p50_ms, p99_ms, max_ms)`` of each reading's disorder: how far
    its event time lies behind the largest event time of all readings that
    arrived before it (0 when it is the newest).  A watermark delay of
    ``p99_ms`` keeps about 99 % of that hour's readings ahead of the
    watermark.  Readings whose event time is in seconds are left out; they
    are behind any watermark.
    """
    use_utc(spark)
    r = read_table(spark, data_dir, "sensor_readings").where(F.col("ts") >= F.lit(SECONDS_LIMIT_MS))
    r = r.select("seq", "arrival_time", "ts")
    width = scan.scan_width(r, "seq")
    prev = scan.prefix_scan(r, ARRIVAL, {"_tw_max": scan.maximum("ts")}, chunk_by="seq", width=width, inclusive=False)
    disorder = F.greatest(F.coalesce(F.col("_tw_max") - F.col("ts"), F.lit(0)), F.lit(0)).alias("disorder")
    d = prev.select(F.date_trunc("hour", "arrival_time").alias("hour"), disorder)
    q = F.percentile_approx("disorder", [0.5, 0.99], QUANTILE_ACCURACY)
    out = d.groupBy("hour").agg(F.count(F.lit(1)).alias("rows"), q.alias("_tw_q"), F.max("disorder").alias("max_ms"))
    return out.select("hour", "rows", F.col("_tw_q")[0].alias("p50_ms"), F.col("_tw_q")[1].alias("p99_ms"), "max_ms")


# Event-time window of the level trend.
TREND_WINDOW_MS = 600_000


def level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10-minute event-time window, the least-squares slope of the level.

    ``(id, window_start, rows, slope_per_s)``: the slope of ``vc`` against
    event time in seconds, rounded to 4 decimals; windows with fewer than two
    distinct times have no slope.  Error readings (-1) and spikes (900 and
    more) are left out, so they do not fake a trend.  The regression is a
    mergeable aggregate, combined per task before the shuffle.
    """
    use_utc(spark)
    r = read_table(spark, data_dir, "sensor_readings").where(
        F.col("id").isNotNull()
        & (F.col("ts") >= F.lit(SECONDS_LIMIT_MS))
        & F.col("vc").isNotNull()
        & (F.col("vc") != F.lit(ERROR_LEVEL))
        & (F.col("vc") < F.lit(SPIKE_LEVEL))
    )
    start = F.col("ts") - F.pmod("ts", F.lit(TREND_WINDOW_MS))
    w = r.select("id", start.alias("window_start"), ((F.col("ts") - start) / F.lit(1000.0)).alias("x"), "vc")
    out = w.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("rows"), F.regr_slope(F.col("vc").cast("double"), F.col("x")).alias("_tw_slope")
    )
    return out.select("id", "window_start", "rows", F.round("_tw_slope", 4).alias("slope_per_s"))


def stale_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors silent for more than 5 minutes before the last delivery of the table.

    ``(id, last_arrival, last_ts, rows, silent_ms)``.  Per-sensor maxima are
    combined per task before the shuffle; the table's last delivery is one
    row, joined on a constant key.
    """
    use_utc(spark)
    r = read_table(spark, data_dir, "sensor_readings")
    per = r.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("arrival_time").alias("last_arrival"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("rows")
    )
    end = r.agg(F.max("arrival_time").alias("_tw_end")).withColumn("_tw_one", F.lit(1))
    joined = per.withColumn("_tw_one", F.lit(1)).join(F.broadcast(end), "_tw_one")
    silent = joined.withColumn("_tw_silent_us", F.unix_micros("_tw_end") - F.unix_micros("last_arrival"))
    return silent.where(F.col("_tw_silent_us") > F.lit(STALE_AFTER_US)).select(
        "id", "last_arrival", "last_ts", "rows", F.expr("_tw_silent_us div 1000").alias("silent_ms")
    )


def seconds_unit_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that send event time in seconds: ``(id, rows, seconds_rows)`` for each such sensor."""
    use_utc(spark)
    r = read_table(spark, data_dir, "sensor_readings").where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    per = r.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ts") < F.lit(SECONDS_LIMIT_MS), 1)).alias("seconds_rows"),
    )
    return per.where(F.col("seconds_rows") > 0)


# Expected-result SQL (DuckDB), used by the tests.

ARRIVAL_GAPS_SQL = r"""
with p as (
  select arrival_time,
         max(arrival_time) over (order by arrival_time, seq rows between unbounded preceding and 1 preceding) as prev
  from sensor_readings)
select distinct cast(prev as timestamp) as gap_start, cast(arrival_time as timestamp) as gap_end,
       (epoch_us(arrival_time) - epoch_us(prev)) // 1000 as gap_ms
from p where epoch_us(arrival_time) - epoch_us(prev) > 10000000
"""

STALE_SENSORS_SQL = r"""
with e as (select max(arrival_time) as last_end from sensor_readings),
s as (select id, max(arrival_time) as last_arrival, max(ts) as last_ts, count(*) as rows
      from sensor_readings where id is not null group by id)
select id, cast(last_arrival as timestamp) as last_arrival, last_ts, rows,
       (epoch_us(last_end) - epoch_us(last_arrival)) // 1000 as silent_ms
from s, e where epoch_us(last_end) - epoch_us(last_arrival) > 300000000
"""

OUTAGE_BACKLOG_SQL = r"""
with p as (
  select arrival_time,
         max(arrival_time) over (order by arrival_time, seq rows between unbounded preceding and 1 preceding) as prev
  from sensor_readings),
g as (select distinct prev as gs, arrival_time as ge from p where epoch_us(arrival_time) - epoch_us(prev) > 10000000),
b as (
  select g.gs, g.ge, count(r.ts) as backlog_rows, max(epoch_us(r.arrival_time) // 1000 - r.ts) as max_delay_ms
  from g left join sensor_readings r
    on r.ts >= epoch_us(g.gs) // 1000 and r.ts < epoch_us(g.ge) // 1000
   and epoch_us(r.arrival_time) // 1000 >= epoch_us(g.ge) // 1000
  group by g.gs, g.ge)
select cast(gs as timestamp) as gap_start, cast(ge as timestamp) as gap_end, backlog_rows,
       cast(max_delay_ms as bigint) as max_delay_ms
from b
"""

LEVEL_ANOMALIES_SQL = r"""
select id, ts - (((ts % 60000) + 60000) % 60000) as minute_start, count(*) as rows,
       count(*) filter (where vc = -1) as errors, count(*) filter (where vc >= 900) as spikes, max(vc) as max_vc
from sensor_readings where id is not null and ts is not null and vc is not null
group by 1, 2
having count(*) filter (where vc = -1) > 0 or count(*) filter (where vc >= 900) > 0
"""

SENSOR_SILENCES_SQL = r"""
with p as (
  select id, ts,
         max(ts) over (partition by id order by ts, seq rows between unbounded preceding and 1 preceding) as prev
  from sensor_readings where id is not null and ts is not null)
select distinct id, prev as silent_from, ts as silent_to, ts - prev as silent_ms from p where ts - prev > 60000
"""

LEVEL_TREND_SQL = r"""
with w as (
  select id, ts - (((ts % 600000) + 600000) % 600000) as window_start,
         (ts - (ts - (((ts % 600000) + 600000) % 600000))) / 1000.0 as x, cast(vc as double) as y
  from sensor_readings
  where id is not null and ts >= 100000000000 and vc is not null and vc <> -1 and vc < 900)
select id, window_start, count(*) as rows, round(regr_slope(y, x), 4) as slope_per_s from w group by id, window_start
"""

SECONDS_UNIT_SENSORS_SQL = r"""
select id, count(*) as rows, count(*) filter (where ts < 100000000000) as seconds_rows
from sensor_readings where id is not null and ts is not null group by id
having count(*) filter (where ts < 100000000000) > 0
"""

BURST_DRAIN_SQL = r"""
with r as (select ts, epoch_us(arrival_time) as at_us, arrival_time from sensor_readings),
o as (select distinct prev as paused, at_us as resumed
      from (select at_us, lag(at_us) over (order by at_us) as prev from r) where at_us - prev > 10000000),
b as (select distinct resumed, at_us from r, o where ts * 1000 > paused and ts * 1000 < resumed and at_us >= resumed),
g as (select *, at_us - coalesce(lag(at_us) over (partition by resumed order by at_us), resumed) > 3000000 as pause from b),
f as (select *, sum(case when pause then 1 else 0 end) over (partition by resumed order by at_us) as pauses from g),
e as (select paused, resumed, coalesce((select max(at_us) from f where f.resumed = o.resumed and pauses = 0), resumed) as burst_end from o),
m as (select date_trunc('hour', arrival_time) as h, date_trunc('minute', arrival_time) as m, count(*) as n from r group by all),
n as (select h, median(n) / 60 as normal_rate from m group by h),
c as (select e.*, (select count(*) from r where at_us between resumed and burst_end) as deliveries,
             (burst_end - resumed) / 1000000 as burst_s, normal_rate
      from e join n on n.h = date_trunc('hour', make_timestamp(resumed)))
select make_timestamp(paused) as paused_at, make_timestamp(resumed) as resumed_at, make_timestamp(burst_end) as burst_end, burst_s,
       case when burst_s > 0 then deliveries / burst_s end as burst_rate, normal_rate,
       case when burst_s > 0 then deliveries / burst_s / normal_rate end as ratio
from c
"""
