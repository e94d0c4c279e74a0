"""Column functions on small hand-built rows, including odd ones."""

import datetime

from pyspark.sql import functions as F

from tidewater import functions as tf


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_split_single_spaces(spark):
    got = _one(spark, tf.split_single_spaces("v"), [(" a  b  ",), ("",), ("   ",), ("a\tb c",), ("\ta",)], "v string")
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "c"], ["\ta"]]


def test_first_token(spark):
    got = _one(spark, tf.first_token("v"), [("gw-1 cfg x",), (" gw-2 x",), ("",), ("gw-3",), ("GW-3  y",)], "v string")
    assert got == ["gw-1", "", "", "gw-3", "GW-3"]


def test_signed_and_floor_mod(spark):
    rows = [(-7,), (7,), (None,), (-2147483648,), (2147483647,)]
    assert _one(spark, tf.signed_mod("v", 3), rows, "v int") == [-1, 1, None, -2, 1]
    assert _one(spark, tf.floor_mod("v", 4), rows, "v int") == [1, 3, None, 0, 3]
    assert _one(spark, tf.plus_one_wide("v"), rows, "v int") == [-6, 8, None, -2147483647, 2147483648]


def test_range_bucket(spark):
    rows = [(-5,), (3,), (4,), (7,), (8,), (None,)]
    assert _one(spark, tf.range_bucket("v", [4, 8]), rows, "v int") == [0, 0, 1, 1, 2, 2]
    rows = [(5,), (6,), (10,), (11,), (None,)]
    assert _one(spark, tf.range_bucket("v", [5, 10], inclusive=True), rows, "v int") == [0, 1, 1, 2, 2]


def test_parse_int_text(spark):
    # made-up texts for the test, most of them not plain integers
    rows = [("12",), ("-3",), ("+4",), (" 5",), ("12a",), ("1e3",), ("٣",), ("",), ("2147483648",), ("007",)]
    assert _one(spark, tf.parse_int_text("v"), rows, "v string") == [12, -3, 4, None, None, None, None, None, None, 7]


def test_time_buckets(spark):
    rows = [(4999,), (5000,), (-1,)]
    assert _one(spark, tf.bucket_last_ms("t", 5000), rows, "t bigint") == [4999, 9999, -1]
    assert _one(spark, tf.sliding_window_starts("t", 10000, 5000), rows, "t bigint") == [
        [0, -5000],
        [5000, 0],
        [-5000, -10000],
    ]


def test_strip_one_cr(spark):
    got = _one(spark, tf.strip_one_cr("v"), [("a\r",), ("a\r\r",), ("a",), ("",)], "v string")
    assert got == ["a", "a\r", "a", ""]


def test_timestamps_are_utc(spark):
    df = spark.createDataFrame([(datetime.datetime(2026, 5, 4, 0, 59, 59),)], "t timestamp")
    from tidewater.sinks.files import hour_bucket

    assert df.select(hour_bucket("t")).first()[0] == "2026-05-04 00"
    assert df.select(F.unix_micros("t")).first()[0] % 1_000_000 == 0


def test_generated_sources(spark):
    from tidewater.sources import generated

    idx = generated.sequence(spark, 5, partitions=2)
    assert [tuple(r) for r in generated.ramp_readings(idx).orderBy("id").collect()] == [
        (1, 1000, 1), (2, 2000, 2), (3, 3000, 3), (4, 4000, 4), (5, 5000, 5)
    ]
    a = generated.cycling_readings(idx, seed=3).orderBy("ts").collect()
    b = generated.cycling_readings(generated.sequence(spark, 5, partitions=3), seed=3).orderBy("ts").collect()
    assert a == b
    assert all(100 <= r.vc < 110 and r.id == r.ts % 10 for r in a)
    assert [r.value for r in generated.prefixed(idx, "Number:").orderBy("value").collect()][:2] == ["Number:0", "Number:1"]
