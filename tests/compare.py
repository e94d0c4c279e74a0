"""Helpers to compare a Spark result with DuckDB expected-result SQL as multisets of rows."""

import datetime
import decimal
import os

import duckdb
from pyspark.sql import Row

TABLES = [
    "sensor_readings",
    "sensor_lines",
    "text_lines",
    "numbers",
    "keyed_lines",
    "control_values",
    "topic_messages",
]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df):
    return sorted((norm(r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_df, con, sql):
    got = rows_of_spark(spark_df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for a, b in zip(got, want):
        assert a == b, f"first difference: spark={a!r} sql={b!r}"
