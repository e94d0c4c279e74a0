"""Stored tables of streams: equal to SQL over the whole input, however it is cut, and across stops."""

import posixpath
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import  rows_of_spark
from tests.tables import at_ms
from tidewater.operators import scan
from tidewater.plans import event_time, live, numbers
from tidewater.sinks import compaction
from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.streaming import gateway, late_rows, timers


@pytest.fixture(scope="module")
def cut_input(spark, sf001):
    """The readings and numbers in arrival order, cut into three parts; repeats may fall into different parts."""
    parts = []
    for table in ("sensor_readings", "numbers"):
        df = read_table(spark, sf001, table)
        cuts = df.approxQuantile("seq", [0.3, 0.31], 0.0)
        parts.append((table, [df.where(F.col("seq") <= cuts[0]), df.where((F.col("seq") > cuts[0]) & (F.col("seq") <= cuts[1])), df.where(F.col("seq") > cuts[1])]))
    return parts


def _add(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(posixpath.join(folder, f"{table}.parquet"))


def test_open_alarm_and_new_threshold(spark):
    folder, out = tempfile.mkdtemp(prefix="alarms-"), tempfile.mkdtemp(prefix="kept-")
    _add(spark, folder, "control_values", [(0, " 100", at_ms(0)), (1, "abc", at_ms(1500))])
    _add(spark, folder, "sensor_readings", [(1, 7, 1, 150, at_ms(1000)), (2, 7, 2, 120, at_ms(2000)), (3, 8, 2, 99, at_ms(2500))])
    first = live.threshold_alarms(spark, folder, out).collect()
    assert [(a.raised_seq, a.readings, a.cleared_at) for a in first] == [(1, 2, None)]
    _add(spark, folder, "control_values", [(2, "160", at_ms(3500))])
    _add(spark, folder, "sensor_readings", [(2, 7, 2, 120, at_ms(2000)), (4, 7, 3, 170, at_ms(3000)), (5, 7, 4, 155, at_ms(4000))])
    (alarm,) = live.threshold_alarms(spark, folder, out).collect()
    assert (alarm.raised_seq, alarm.readings, alarm.peak) == (1, 3, 170) and alarm.cleared_at is not None


def test_thresholds_are_worked_out_once(spark, monkeypatch):
    measured, scan_width = [], scan.scan_width
    monkeypatch.setattr(scan, "scan_width", lambda df, *args, **more: measured.append(df.columns) or scan_width(df, *args, **more))
    folder = tempfile.mkdtemp(prefix="alarms-")
    _add(spark, folder, "control_values", [(0, "100", at_ms(0))])
    _add(spark, folder, "sensor_readings", [(k, 7, k, 90 + 5 * (k % 5), at_ms(100 * k)) for k in range(20)])
    assert live.threshold_alarms(spark, folder).count() == 4
    assert measured == [["seq", "id", "vc", "arrival_time"]]


def test_alarms_across_spans_and_equal_times(spark):
    chance = random.Random(5)
    rows = [(k, chance.choice([1, 1, 1, 2]), k, chance.choice([99, 101, 101, 103]), at_ms(10 * (k // 3))) for k in range(240)]
    folder = tempfile.mkdtemp(prefix="alarms-")
    _add(spark, folder, "control_values", [(0, "100", at_ms(50)), (1, "102", at_ms(400)), (2, "98", at_ms(600)), (3, "100", at_ms(700))])
    _add(spark, folder, "sensor_readings", rows)
    alarms, running = [], {}
    for seq, sensor, _, level, at in rows:
        threshold = next((limit for limit, since in ((100, 700), (98, 600), (102, 400), (100, 50)) if at >= at_ms(since)), 999)
        if level > threshold:
            if sensor not in running:
                running[sensor] = [sensor, seq, at, None, 0, level]
                alarms.append(running[sensor])
            running[sensor][4] += 1
            running[sensor][5] = max(running[sensor][5], level)
        elif sensor in running:
            running.pop(sensor)[3] = at
    assert sorted(map(tuple, live.threshold_alarms(spark, folder).collect())) == sorted(map(tuple, alarms))


def test_older_files_correct_tables(spark):
    """Files that come in the wrong order give the tables of the right order."""
    rows = [(k, k % 3, 1_777_852_800_000 + 700 * k, k % 50, at_ms(900 * k if k < 40 else 900 * k + 9000)) for k in range(80)]
    results = []
    for order in ([0, 1, 2], [2, 0, 1]):
        folder = tempfile.mkdtemp(prefix="order-")
        outs = {job: tempfile.mkdtemp(prefix="kept-") for job in (live.gateway_sessions, live.gateway_load, live.readings_minute_rollup, live.sensor_latest_state)}
        for part in order:
            _add(spark, folder, "sensor_readings", rows[part * 30 : part * 30 + 30])
            tables = [rows_of_spark(job(spark, folder, out)) for job, out in outs.items()]
        results.append(tables)
    assert results[0] == results[1]
    assert len(results[0][0]) == 2


def test_windows_and_sessions_are_published_once_ended(spark):
    folder, out = tempfile.mkdtemp(prefix="gateway-"), tempfile.mkdtemp(prefix="kept-")
    _add(spark, folder, "sensor_readings", [(1, 1, 1, 5, at_ms(0)), (2, 1, 2, 6, at_ms(2000))])
    live.gateway_load(spark, folder, out)
    assert gateway.read_ended(spark, out, "sessions").count() == 0
    _add(spark, folder, "sensor_readings", [(3, 2, 3, 7, at_ms(4000)), (4, 2, 9, 8, at_ms(9000))])
    live.gateway_load(spark, folder, out)
    _add(spark, folder, "sensor_readings", [(5, 2, 9, 8, at_ms(9500))])
    live.gateway_load(spark, folder, out)
    (session,) = gateway.read_ended(spark, out, "sessions").collect()
    assert (session.deliveries, session.sensors, session.max_vc) == (3, 2, 7)
    ended = gateway.read_ended(spark, out, "windows")
    assert ended.count() == ended.select("window_start").distinct().count() == 5


def test_compaction_stopped_halfway(spark, sf001, monkeypatch):
    out = tempfile.mkdtemp(prefix="files-")
    before = rows_of_spark(live.compact_hourly_files(spark, sf001, out, records_per_file=300))
    files = posixpath.join(out, "files")
    hours = len({bucket for bucket, _ in before})
    assert len(compaction.current_files(spark, files)) == hours
    # New small files, and a compaction that stops before its manifest.
    spark.createDataFrame([(b, line) for b, line in before[:9]], "bucket string, value string").repartition(3).write.mode("append").partitionBy("bucket").text(
        posixpath.join(files, compaction.COMPACTED, "extra")
    )
    assert rows_of_spark(compaction.read_lines(spark, files)) == before
    assert compaction.compact_lines(spark, files) == 0
    assert rows_of_spark(compaction.read_lines(spark, files)) == before


def test_repeated_records_change_nothing(spark):
    folder, out = tempfile.mkdtemp(prefix="numbers-"), tempfile.mkdtemp(prefix="kept-")
    _add(spark, folder, "numbers", [(0, 4), (1, -4), (2, None), (3, 4)])
    first = rows_of_spark(live.topic_chain_history(spark, folder, out))
    published = posixpath.join(out, "topic", "batch=0")
    spark.read.option("recursiveFileLookup", "true").parquet(published).write.parquet(posixpath.join(out, "topic", "batch=7", "attempt=x"))
    assert rows_of_spark(live.topic_chain_history(spark, folder, out)) == first == [(0, 1, 0, 4), (1, -1, 0, -4), (3, 1, 1, 4)]


def test_late_readings_are_counted_one_by_one(spark):
    folder, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="kept-")
    _add(spark, folder, "sensor_readings", [(1, 1, 20_000, 5, at_ms(0)), (2, 1, 21_000, 5, at_ms(10))])
    event_time.late_rows_dropped(spark, folder, out)
    _add(spark, folder, "sensor_readings", [(3 + k, 1, 1_000 + k, 5, at_ms(20 + k)) for k in range(5)])
    late = event_time.late_rows_dropped(spark, folder, out).collect()
    assert sorted((r.seq, r.watermark) for r in late) == [(3 + k, 18_000) for k in range(5)]
    assert sorted((r.readings, r.dropped, r.newest) for r in late_rows.read_progress(spark, out).collect()) == [(2, 0, 21_000), (5, 5, 21_000)]


def test_rows_pass_timers_unchanged(spark, sf001):
    readings = read_table(spark, sf001, "sensor_readings").where("id is not null and ts is not null")
    for job in (event_time.deadline_timer, event_time.bucket_end_timer):
        out = posixpath.join(tempfile.mkdtemp(prefix="timers-"), "rows")
        job(spark, sf001, out)
        assert rows_of_spark(spark.read.parquet(out).where("not alert").select(readings.columns)) == rows_of_spark(readings)


def test_rows_pass_timers_on_a_stream_unchanged(spark):
    folder, out, checkpoint = (tempfile.mkdtemp(prefix="timers-") for _ in range(3))
    rows = [(1, 1, 1_000, None, at_ms(0)), (2, 2, 2_000, 7, at_ms(10)), (2**60, 1, 9_000, -1, at_ms(20))]
    _add(spark, folder, "sensor_readings", rows)
    for later in ([], [(9, 3, 99_000, 1, at_ms(30))]):
        if later:
            _add(spark, folder, "sensor_readings", later)
        stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(posixpath.join(folder, "sensor_readings.parquet"))
        timers.start_timers(timers.deadline_timers(stream, F.col("id") % 2, 5_000), out, checkpoint, available_now=True).awaitTermination()
    stored = spark.read.parquet(out)
    assert sorted(tuple(r) for r in stored.where("not alert").select("seq", "id", "ts").collect()) == sorted(r[:3] for r in [*rows, *later])
    assert {r.seq: r.vc for r in stored.where("not alert").collect()}[1] is None
    assert sorted((r.k, r.fire_ts) for r in stored.where("alert = 'true'").collect()) == [(0, 5_000), (1, 5_000)]
