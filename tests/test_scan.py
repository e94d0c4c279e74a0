"""The chunked ordered scan must equal a plain per-key running window."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.tables import at_ms, make_data_dir
from tidewater.operators import scan
from tidewater.operators.event_time import windowed_counts
from tidewater.operators.windows import session_ids
from tidewater.plans import windows
from tidewater.plans.numbers import running_map
from tidewater.plans.readings import deduplicate_deliveries
from tidewater.plans.top_levels import ranked_levels_with_watermark


def _rows(n, keys, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        v = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        out.append((i, rnd.choice(keys), v))
    # a repeated delivery: an exact copy with the same order value
    out.append(out[5])
    return out


def test_prefix_scan_matches_window(spark):
    df = spark.createDataFrame(_rows(400, ["a", "b", "c"]), "seq long, k string, v int")
    got = scan.prefix_scan(
        df,
        order=["seq"],
        keys=["k"],
        aggs={
            "cnt": scan.count(),
            "s": scan.total(F.col("v").cast("bigint")),
            "mn": scan.minimum("v"),
            "mx": scan.maximum("v"),
            "fst": scan.first("v"),
            "lst": scan.last_non_null("v"),
            "lst_items": scan.collect("v"),
        },
        width=17,
    )
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "seq", "k", "v",
        F.count(F.lit(1)).over(w).alias("cnt"),
        F.sum(F.col("v").cast("bigint")).over(w).alias("s"),
        F.min("v").over(w).alias("mn"),
        F.max("v").over(w).alias("mx"),
        F.first("v").over(w).alias("fst"),
        F.last("v", ignorenulls=True).over(w).alias("lst"),
        F.transform(F.collect_list(F.struct("v")).over(w), lambda e: e["v"]).alias("lst_items"),
    )
    cols = ["seq", "k", "v", "cnt", "s", "mn", "mx", "fst", "lst", "lst_items"]
    a = sorted(tuple(r) for r in got.select(cols).collect())
    b = sorted(tuple(r) for r in want.select(cols).collect())
    # the copied row makes both windows order two equal rows either way
    assert [x[:3] for x in a] == [x[:3] for x in b]
    assert len(a) == 401
    assert a == b


def test_exclusive_global_max(spark):
    rows = [(i, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, ts long")
    got = scan.prefix_scan(df, ["seq"], {"m": scan.maximum("ts")}, inclusive=False, width=13)
    res = dict((r.seq, r.m) for r in got.collect())
    best = None
    for s, t in rows:
        assert res[s] == best
        best = t if best is None else max(best, t)


def test_auto_width(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "seq")
    w = scan.scan_width(df, "seq")
    assert 1 <= w <= 1000
    got = scan.prefix_scan(df, ["seq"], {"n": scan.count()})
    assert all(r.n == r.seq + 1 for r in got.collect())


ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", ""]), st.one_of(st.none(), st.integers(-1000, 1000))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(rows=ROWS, width=st.integers(1, 25), inclusive=st.booleans(), repeat_at=st.integers(0, 59))
def test_prefix_scan_property(spark, rows, width, inclusive, repeat_at):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    data.append(data[repeat_at % len(data)])
    df = spark.createDataFrame(data, "seq long, k string, v int")
    aggs = {
        "cnt": scan.count(),
        "s": scan.total(F.col("v").cast("bigint")),
        "mn": scan.minimum("v"),
        "mx": scan.maximum("v"),
        "fst": scan.first("v"),
        "lst": scan.last_non_null("v"),
        "items": scan.collect("v"),
    }
    got = scan.prefix_scan(df, ["seq"], aggs, keys=["k"], width=width, inclusive=inclusive)
    # brute force in Python, rows in seq order per key
    want = []
    for i, (seq, k, v) in enumerate(sorted(data)):
        earlier = [x for x in sorted(data)[: i + (1 if inclusive else 0)] if x[1] == k]
        vals = [x[2] for x in earlier if x[2] is not None]
        want.append((
            seq, k, v, len(earlier), sum(vals) if vals else None, min(vals) if vals else None,
            max(vals) if vals else None, earlier[0][2] if earlier else None, vals[-1] if vals else None,
            [x[2] for x in earlier],
        ))
    cols = ["seq", "k", "v", "cnt", "s", "mn", "mx", "fst", "lst", "items"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == sorted(want, key=lambda r: tuple((x is None, x) for x in r))


@settings(max_examples=8, deadline=None)
@given(
    steps=st.lists(st.sampled_from([0, 1, 2, 3, 4, 10]), min_size=1, max_size=60),
    width=st.integers(1, 20),
    repeat_at=st.integers(0, 59),
)
def test_session_ids_property(spark, steps, width, repeat_at):
    import datetime

    from tidewater.operators.windows import session_ids

    base = datetime.datetime(2026, 5, 4)
    t, rows = 0, []
    for seq, step in enumerate(steps):
        t += step
        rows.append((seq, base + datetime.timedelta(seconds=t)))
    rows.append(rows[repeat_at % len(rows)])
    df = spark.createDataFrame(rows, "seq long, arrival_time timestamp")
    got = session_ids(df, "arrival_time", 3_000_000, ["arrival_time", "seq"], chunk_by="seq", width=width)
    # brute force: a new session starts after a gap of more than 3 s
    want, start, prev = [], None, None
    for seq, at in sorted(rows):
        if prev is None or (at - prev).total_seconds() > 3:
            start = at
        want.append((seq, at, start))
        prev = at
    assert sorted(tuple(r) for r in got.select("seq", "arrival_time", "session_start").collect()) == sorted(want)


def _most_rows_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_rows_of_a_task_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(scan, "MAX_ROWS_PER_FINE_CHUNK", 50)
    for n in (10_000, 40_000):
        df = spark.range(n).select(F.col("id").alias("seq"), F.timestamp_seconds("id").alias("at"))
        counted = scan.prefix_scan(df, ["seq"], {"n": scan.count()})
        assert _most_rows_in_a_task(counted) < 1500
        assert counted.where("n != seq + 1").isEmpty()
        sessions = session_ids(df, "at", 3_000_000, ["at", "seq"], chunk_by="seq")
        assert _most_rows_in_a_task(sessions) < 1500
        assert sessions.where("session_start != timestamp_seconds(0)").isEmpty()


def test_fine_groups_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 500)
    df = spark.range(20_000).select((F.col("id") % 100).alias("k"), (F.col("id") * 100).alias("ts"))
    counts = windowed_counts(df, "ts", 10_000, keys=["k"], slide_ms=5_000, spread_by=["k", "window_end"])
    assert _most_rows_in_a_task(counts) < 1500
    assert counts.agg(F.sum("cnt")).first()[0] == 40_000
    twice = df.select("ts").unionAll(df.select("ts"))
    assert _most_rows_in_a_task(deduplicate_deliveries(twice, "ts")) < 1500
    assert deduplicate_deliveries(twice, "ts").count() == 20_000


def test_levels_are_ranked_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 500)
    readings = spark.range(20_000).select(
        F.col("id").alias("seq"), F.timestamp_seconds("id").alias("arrival_time"), (F.col("id") * 1000).alias("ts"), (F.col("id") % 5).cast("int").alias("vc")
    )
    ranked = ranked_levels_with_watermark(readings, scan.scan_width(readings, "seq"))
    assert _most_rows_in_a_task(ranked) < 1500
    # 10 s hold every level twice, the first 5 s once
    assert ranked.where("vc != rnk - 1 or cnt != if(window_end in (5000, 20005000), 1, 2)").isEmpty()
    assert ranked.count() == 2 * 4001


def test_window_lists_are_built_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 500)
    folder = make_data_dir(spark, sensor_readings=[(k, 1, 1000 * k, k % 7, at_ms(1000 * k)) for k in range(10_000)])
    for job in (windows.tumble_event_all, windows.tumble_arrival_all):
        lists = job(spark, folder)
        assert lists.groupBy(F.spark_partition_id()).agg(F.sum("cnt").alias("n")).agg(F.max("n")).first()[0] < 1500
        assert lists.count() == 2000 and lists.where("cnt != 5 or size(vcs) != 5").isEmpty()


def test_lists_are_built_in_many_tasks(spark):
    """Rows that are few and small can get lists that are large."""
    df = spark.range(10_000).select(F.col("id").alias("seq"), (F.col("id") % 3).alias("k"))
    got = scan.prefix_scan(df, ["seq"], {"history": scan.collect("seq")}, keys=["k"])
    assert _most_rows_in_a_task(got) < 4000
    assert got.where("size(history) != seq div 3 + 1 or element_at(history, -1) != seq or history[0] != k").isEmpty()


def test_long_lists_are_dealt_evenly(spark, monkeypatch):
    """Late rows of a frequent key have the longest lists."""
    monkeypatch.setattr(scan, "ROWS_PER_LIST_CHUNK", 100)
    df = spark.range(20_000).select(F.col("id").alias("seq"), (F.col("id") % 1000 == 0).alias("k"))
    got = scan.prefix_scan(df, ["seq"], {"history": scan.collect("seq")}, keys=["k"])
    items = got.groupBy(F.spark_partition_id()).agg(F.sum(F.size("history")).alias("items"))
    largest, total = items.agg(F.max("items"), F.sum("items")).first()
    assert total == sum(range(1, 19_981)) + sum(range(1, 21))
    assert largest < total / 8


def test_rows_share_the_list_of_their_chunk(spark):
    """A list is put together once for a chunk, not once for each of its rows."""
    rows = [(0, 0, "a", None), (1, 0, None, 1), (1, 0, None, 1), (2, 1, "b", 2), (3, 0, "a", 3), (9, 0, "", 4)]
    df = spark.createDataFrame(rows, "seq long, k int, v string, other int")
    got = scan.prefix_scan(df, ["seq"], {"history": scan.collect("v"), "n": scan.count("v")}, keys=["k"], width=2)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Generate inline") < plan.index("flatten") < plan.index("Join")
    assert got.columns == ["seq", "k", "v", "other", "history", "n"]
    zero = ["a", None, None, "a", ""]
    assert sorted((r.seq, r.k, len(r.history), r.history, r.other, r.n) for r in got.collect() if r.k == 0 and r.seq > 0) == [
        (1, 0, 2, zero[:2], 1, 1), (1, 0, 3, zero[:3], 1, 1), (3, 0, 4, zero[:4], 3, 2), (9, 0, 5, zero, 4, 3)
    ]
    assert [tuple(r) for r in got.where("seq in (0, 2)").orderBy("seq").collect()] == [(0, 0, "a", None, ["a"], 1), (2, 1, "b", 2, ["b"], 1)]


def test_running_map_takes_repeated_rows(spark, tmp_path):
    rows = [(0, 7), (1, 2), (1, 2), (2, None), (3, 7), (4, -3)]
    spark.createDataFrame(rows, "seq long, value int").write.parquet(f"{tmp_path}/numbers.parquet")
    got = sorted((r.seq, r.k, sorted(r.state.items())) for r in running_map(spark, str(tmp_path)).collect())
    first, both = [("7", 2)], [("2", 2), ("7", 2)]
    assert got == [(0, 2, first), (1, 2, both), (1, 2, both), (3, 2, both), (4, -3, [("-3", -3)])]
