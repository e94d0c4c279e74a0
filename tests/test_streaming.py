"""Streaming jobs: results equal the batch jobs, also across a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import ingest, state, top_levels, word_count
from tests.tables import at_ms


def _folder():
    return tempfile.mkdtemp(prefix="stream-")


def _add(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, table):
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(folder)


def _run(query):
    query.awaitTermination()


def test_word_count_survives_restart(spark):
    src, out, ck = _folder(), _folder(), _folder()
    first = [(0, "a b  a"), (1, ""), (2, "   "), (3, "Level level,")]
    second = [(4, "a\tb a"), (5, " b")]
    _add(spark, src, "text_lines", first)
    _run(word_count.start_word_count(_stream(spark, src, "text_lines"), out, ck, available_now=True))
    _add(spark, src, "text_lines", second)
    _run(word_count.start_word_count(_stream(spark, src, "text_lines"), out, ck, available_now=True))
    got = sorted(tuple(r) for r in word_count.current_totals(spark, out).collect())
    assert got == [("", 3), ("Level", 1), ("a", 3), ("a\tb", 1), ("b", 2), ("level,", 1)]


def test_top_levels_stream_equals_fixture(spark):
    src, out, ck = _folder(), _folder(), _folder()
    rows = [(1, 1), (2, 1), (3, 2), (4, 3), (6, 2), (7, 2), (8, 3), (13, 1)]
    readings = [(i, 1, s * 1000, v, at_ms(i)) for i, (s, v) in enumerate(rows)]
    _add(spark, src, "sensor_readings", readings[:4])
    _run(top_levels.start_top_levels(_stream(spark, src, "sensor_readings"), out, ck, available_now=True))
    # a far-future sentinel closes every window of the finite input
    _add(spark, src, "sensor_readings", readings[4:] + [(99, 1, 99_000, 99, at_ms(99))])
    _run(top_levels.start_top_levels(_stream(spark, src, "sensor_readings"), out, ck, available_now=True))
    got = sorted(tuple(r) for r in top_levels.read_rankings(spark, out).collect())
    assert got == [
        (5000, 1, 1, 2), (5000, 2, 2, 1), (10000, 1, 2, 3), (10000, 2, 1, 2),
        (15000, 1, 2, 2), (15000, 2, 1, 1), (20000, 1, 1, 1),
    ]


def test_ingest_skips_loaded_lines(spark):
    # made-up lines for the test; "bad" is deliberately malformed
    target, quarantine = os.path.join(_folder(), "t"), os.path.join(_folder(), "q")
    lines = spark.createDataFrame([(0, "1,2,3"), (1, "bad"), (2, "4,5,6")], "seq bigint, value string")
    again = spark.createDataFrame([(1, "bad"), (2, "4,5,6"), (3, "1,2,3")], "seq bigint, value string")
    ingest.load_lines(lines, target, quarantine)
    ingest.load_lines(again, target, quarantine)
    ingest.load_lines(again, target, quarantine)
    got = sorted(tuple(r) for r in ingest.read_loaded(spark, target).collect())
    assert got == [(0, 1, 2000, 3), (2, 4, 5000, 6), (3, 1, 2000, 3)]
    assert [tuple(r) for r in ingest.read_quarantine(spark, quarantine).collect()] == [(1, "bad")]


def test_ingest_stream_restart(spark):
    src, ck = _folder(), _folder()
    target, quarantine = os.path.join(_folder(), "t"), os.path.join(_folder(), "q")
    _add(spark, src, "sensor_lines", [(0, "1,2,3", at_ms(0)), (1, "x", at_ms(1))])
    for extra in ([(2, "7,8,9\r", at_ms(2))], [(3, "7,8,9", at_ms(3))]):
        stream = _stream(spark, src, "sensor_lines").select("seq", "value")
        _run(ingest.start_ingest(stream, target, quarantine, ck, available_now=True))
        _add(spark, src, "sensor_lines", extra)
    _run(ingest.start_ingest(_stream(spark, src, "sensor_lines").select("seq", "value"), target, quarantine, ck, available_now=True))
    got = sorted(tuple(r) for r in ingest.read_loaded(spark, target).collect())
    assert got == [(0, 1, 2000, 3), (2, 7, 8000, 9), (3, 7, 8000, 9)]


def test_late_rows_are_dropped_and_counted(spark):
    from tidewater.streaming import windows as stream_windows

    src, out, ck = _folder(), _folder(), _folder()
    batches = [
        [(0, 1, 1000, 1, at_ms(0)), (1, 1, 9000, 1, at_ms(1))],
        [(2, 1, 2000, 1, at_ms(2)), (3, 1, 12000, 1, at_ms(3))],
        [(4, 1, 30000, 1, at_ms(4))],
    ]
    dropped = 0
    for rows in batches:
        _add(spark, src, "sensor_readings", rows)
        q = stream_windows.start_window_counts(_stream(spark, src, "sensor_readings"), out, ck, available_now=True)
        _run(q)
        dropped += stream_windows.dropped_by_watermark(q)
    # after the first batch the watermark is 9000 - 3000 = 6000, so the row at 2000 is too late
    assert dropped == 1
    got = sorted(tuple(r) for r in stream_windows.latest_counts(spark, out).collect())
    assert got == [(0, 1), (5000, 1), (10000, 1)]


def test_allowed_lateness_reemits_window(spark):
    from tidewater.streaming import windows as stream_windows

    src, out, ck = _folder(), _folder(), _folder()
    batches = [
        [(0, 1, 1000, 1, at_ms(0)), (1, 1, 9000, 1, at_ms(1))],
        [(2, 1, 2000, 1, at_ms(2))],
        [(3, 1, 20000, 1, at_ms(3))],
        [(4, 1, 3000, 1, at_ms(4))],
    ]
    for rows in batches:
        _add(spark, src, "sensor_readings", rows)
        q = stream_windows.start_window_counts(
            _stream(spark, src, "sensor_readings"), out, ck, lateness_ms=5000, available_now=True
        )
        _run(q)
    emitted = stream_windows.emitted_counts(spark, out).collect()
    first_window = sorted((r.batch, r.cnt) for r in emitted if r.window_start == 0)
    # the late row at 2000 (watermark 6000 < 5000 + 5000) re-emits [0, 5000) with the new count;
    # the row at 3000 arrives after the watermark reached 17000 and is dropped
    assert [c for _, c in first_window] == [1, 2]
    got = sorted(tuple(r) for r in stream_windows.latest_counts(spark, out).collect())
    assert got == [(0, 2), (5000, 1), (20000, 1)]


def test_top_levels_from_raw_line_stream(spark):
    src, out, ck = _folder(), _folder(), _folder()
    rows = [(1, 1), (2, 1), (3, 2), (4, 3), (6, 2), (7, 2), (8, 3), (13, 1)]
    lines = [(i, f" 5,{s},{v}\r", at_ms(i)) for i, (s, v) in enumerate(rows)]
    # junk lines are made up for the test: they must count nowhere
    junk = [(50, "5;9;9", at_ms(50)), (51, "", at_ms(51)), (52, "x,99,1", at_ms(52))]
    sentinel = [(99, "1,99,99", at_ms(99))]
    for part in (lines[:5] + junk, lines[5:] + sentinel):
        _add(spark, src, "sensor_lines", part)
        readings = top_levels.readings_from_lines(_stream(spark, src, "sensor_lines"))
        _run(top_levels.start_top_levels(readings, out, ck, available_now=True))
    got = sorted(tuple(r) for r in top_levels.read_rankings(spark, out).collect())
    assert got == [
        (5000, 1, 1, 2), (5000, 2, 2, 1), (10000, 1, 2, 3), (10000, 2, 1, 2),
        (15000, 1, 2, 2), (15000, 2, 1, 1), (20000, 1, 1, 1),
    ]


def test_control_history_stream_sees_new_control_values(spark):
    from tidewater.sinks.files import read_batches_once
    from tidewater.streaming.enrich import start_control_history

    src, ctl, out, ck = _folder(), _folder(), _folder(), _folder()
    schema = "seq bigint, arrival_time timestamp, thresholds array<string>"
    _add(spark, ctl, "control_values", [(100, "10", at_ms(1000))])
    _add(spark, src, "sensor_readings", [(0, 1, 1, 1, at_ms(0)), (1, 1, 1, 1, at_ms(2000))])
    for extra_control, extra_data in (
        (None, None),
        ([(101, "20", at_ms(3000))], [(2, 1, 1, 1, at_ms(4000))]),
    ):
        if extra_control:
            _add(spark, ctl, "control_values", extra_control)
            _add(spark, src, "sensor_readings", extra_data)
        data = _stream(spark, src, "sensor_readings").select("seq", "arrival_time")
        control = lambda: spark.read.schema(SCHEMAS["control_values"]).parquet(ctl)
        _run(start_control_history(data, control, out, ck, available_now=True))
    got = sorted((r.seq, r.thresholds) for r in read_batches_once(spark, out, schema).collect())
    assert got == [(0, None), (1, ["10"]), (2, ["10", "20"])]


@pytest.mark.parametrize("kind", ["tumbling", "sliding", "sessions"])
def test_arrival_windows_survive_a_restart(spark, kind):
    from tidewater.streaming import arrival_windows as aw

    window = {"tumbling": aw.tumbling("5 seconds"), "sliding": aw.sliding("10 seconds", "5 seconds"), "sessions": aw.sessions("3 seconds")}[kind]
    src, out, ck = _folder(), _folder(), _folder()
    seconds = ([0, 1, 3], [4, 6, 12], [60])
    for part in seconds:
        _add(spark, src, "sensor_readings", [(s, 1, 1, s, at_ms(s * 1000)) for s in part])
        _run(aw.start_arrival_windows(_stream(spark, src, "sensor_readings"), window, F.col("id"), out, ck, available_now=True, how_late="0 seconds"))
    got = sorted(((r.window_start - at_ms(0)).total_seconds(), r.cnt, r.max_vc) for r in aw.closed_windows(spark, out).collect())
    assert got == {
        "tumbling": [(0, 4, 4), (5, 1, 6), (10, 1, 12)],
        "sliding": [(-5, 4, 4), (0, 5, 6), (5, 2, 12), (10, 1, 12)],
        "sessions": [(0, 5, 6), (12, 1, 12)],
    }[kind]


def test_arrival_windows_keep_readings_of_older_files(spark):
    from tidewater.streaming import arrival_windows as aw

    src, out, ck = _folder(), _folder(), _folder()
    for part in ([10, 11, 60], [3, 4], [7200]):
        _add(spark, src, "sensor_readings", [(s, 1, 1, s, at_ms(s * 1000)) for s in part])
        _run(aw.start_arrival_windows(_stream(spark, src, "sensor_readings"), aw.tumbling("5 seconds"), F.col("id"), out, ck, available_now=True))
    assert sorted(r.cnt for r in aw.closed_windows(spark, out).collect()) == [1, 2, 2]


def test_ingest_writes_one_file_per_block(spark):
    from tidewater.streaming import ingest

    target, quarantine = (os.path.join(_folder(), n) for n in ("readings", "quarantine"))
    lines = spark.range(0, 3 << 20, 4096).repartition(8).selectExpr("id as seq", "concat(id, ',2,3') as value")
    ingest.load_lines(lines, target, quarantine)
    files = [f for _, _, names in os.walk(target) for f in names if f.endswith(".parquet")]
    assert len(files) == 3 and ingest.read_loaded(spark, target).count() == 768


def test_batches_without_commit_marker_are_ignored(spark):
    from tidewater.sinks.files import read_batches_once, write_batch_once

    out = os.path.join(_folder(), "out")
    rows = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    write_batch_once(rows, out, 0)
    # an attempt cut short before its marker: made up for the test
    spark.createDataFrame([("a", 99), ("junk", 1)], "word string, cnt bigint").write.parquet(
        os.path.join(out, "batch=0", "attempt=0000")
    )
    write_batch_once(rows.selectExpr("'b' as word", "2L as cnt"), out, 1)
    got = sorted((r.word, r.cnt, r.batch) for r in read_batches_once(spark, out, "word string, cnt bigint").collect())
    assert got == [("a", 1, 0), ("b", 2, 1)]
    empty = read_batches_once(spark, os.path.join(_folder(), "never-written"), "word string, cnt bigint")
    assert empty.count() == 0
