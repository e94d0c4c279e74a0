"""Odd but valid input neither stops a job nor goes missing."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.tables import at_ms, make_data_dir
from tidewater.operators.enrich import join_broadcast_history
from tidewater.plans import lines, top_levels
from tidewater.sinks.console import start_console


def test_extreme_event_times_do_not_stop_the_line_jobs(spark):
    values = ["1,9223372036854775,5", "1,-9223372036854775,5", "1,3,7", "1,4,7"]
    data = make_data_dir(spark, sensor_lines=[(i, v, at_ms(i)) for i, v in enumerate(values)])
    ends = {r.seq: r.bucket_last for r in lines.time_bucket_end(spark, data).collect()}
    assert len(ends) == 4 and ends[0] is None and ends[2] == 4999
    top_levels.sensor_top_levels(spark, data).collect()


def test_console_prints_every_row(spark, capfd, monkeypatch):
    folder = tempfile.mkdtemp(prefix="stream-")
    spark.range(45).coalesce(1).write.mode("append").parquet(folder)
    printed = []
    monkeypatch.setattr("builtins.print", lambda *a, **k: printed.append(a[0]))
    query = start_console(spark.readStream.schema("id bigint").parquet(folder), F.col("id").cast("string"), "n")
    query.processAllAvailable()
    query.stop()
    assert sorted(printed) == sorted(f"n> {i}" for i in range(45))


def test_null_control_values_and_rows_without_a_time_are_kept(spark):
    data = spark.createDataFrame([(1, at_ms(5)), (2, at_ms(0)), (3, None)], "id int, t timestamp")
    control = spark.createDataFrame([(1, None, at_ms(1)), (2, "a", at_ms(2))], "s bigint, v string, t timestamp")
    got = {r.id: r.thresholds for r in join_broadcast_history(data, control, "t", "t", "s", "v").collect()}
    assert got == {1: [None, "a"], 2: None, 3: None}


def test_valid_and_quarantined_lines_add_up(spark):
    values = ["1,3,7", "junk", "", "2,4,7", "1,2"]
    data = make_data_dir(spark, sensor_lines=[(i, v, at_ms(i)) for i, v in enumerate(values)])
    out = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "lines")
    ranked = top_levels.sensor_top_levels(spark, data, out)
    assert {(r.vc, r.cnt) for r in ranked.collect()} == {(7, 2)}
    rows = spark.read.parquet(out)
    assert sorted(r.seq for r in rows.where("ok = 'true'").collect()) == [0, 3]
    assert sorted((r.seq, r.raw) for r in rows.where("ok = 'false'").collect()) == [(1, "junk"), (2, ""), (4, "1,2")]

