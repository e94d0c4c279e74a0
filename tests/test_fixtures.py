"""Small inputs with hand-worked results: windows, lateness, count windows, joins, running state."""

from tests.tables import at_ms, make_data_dir, numbers, readings
from tidewater.plans import enrich, event_time, numbers as number_jobs, top_levels, windows
from tidewater.plans import readings as reading_jobs


def _ramp():
    return [(i, i * 1000, i) for i in range(1, 1000)]


def _edge():
    rows = _ramp()
    for j in range(4, 13):
        rows[j] = (j, 4993 + j, j)
    return rows


def _quiet():
    ids = [1, 2, 3, 4, 5, 7, 9, 11, 13, 15, 17]
    vcs = [4, 5, 6, 7, 8, 9, 10, 11, 12, 12, 12]
    return [(i, (n + 1) * 1000, v) for n, (i, v) in enumerate(zip(ids, vcs))]


def _keyed_windows(spark, rows, mod):
    d = make_data_dir(spark, sensor_readings=readings(rows))
    out = {}
    for r in windows.tumble_event_keyed(spark, d).collect():
        out[(r.window_start, r.k)] = r.ids
    return out


def test_tumbling_event_windows_by_key(spark):
    ramp = _keyed_windows(spark, _ramp(), 3)
    assert ramp[(0, 0)] == [3] and ramp[(0, 1)] == [1, 4] and ramp[(0, 2)] == [2]
    assert ramp[(5000, 0)] == [6, 9] and ramp[(5000, 1)] == [7] and ramp[(5000, 2)] == [5, 8]
    assert ramp[(10000, 0)] == [12] and ramp[(10000, 1)] == [10, 13] and ramp[(10000, 2)] == [11, 14]
    assert len(ramp) == 600

    edge = _keyed_windows(spark, _edge(), 3)
    assert edge[(0, 0)] == [3, 6] and edge[(0, 1)] == [1, 4, 4] and edge[(0, 2)] == [2, 5]
    assert edge[(5000, 0)] == [9, 12] and edge[(5000, 1)] == [7, 10] and edge[(5000, 2)] == [8, 11]
    assert edge[(10000, 2)] == [14]
    assert len(edge) == 598


def test_quiet_key_windows_close(spark):
    d = make_data_dir(spark, sensor_readings=readings(_quiet()))
    got = {(r.id, r.window_start): r.cnt for r in event_time.idle_key_windows(spark, d).collect()}
    # even ids stop after 4 s, but later readings of odd ids still close their windows
    assert got[(2, 0)] == 1 and got[(4, 0)] == 1
    assert sum(got.values()) == 11


def test_top_levels_fixture(spark):
    rows = [(1, 1), (2, 1), (3, 2), (4, 3), (6, 2), (7, 2), (8, 3), (13, 1)]
    want = [
        (5000, 1, 1, 2), (5000, 2, 2, 1), (10000, 1, 2, 3), (10000, 2, 1, 2),
        (15000, 1, 2, 2), (15000, 2, 1, 1), (20000, 1, 1, 1),
    ]
    d = make_data_dir(
        spark,
        sensor_readings=readings([(1, s * 1000, v) for s, v in rows]),
        sensor_lines=[(i, f"1,{s},{v}", at_ms(i * 1000)) for i, (s, v) in enumerate(rows)],
    )
    for job in (top_levels.window_top_n, top_levels.stream_top_levels, top_levels.sensor_top_levels):
        got = sorted(tuple(r) for r in job(spark, d).collect())
        assert got == want, job.__name__


def test_top_levels_drop_only_closed_window(spark):
    # the last row is 7 s behind: too late for [0, 10000) but still counted in [5000, 15000)
    rows = [(1, 1), (14, 2), (9, 3)]
    d = make_data_dir(spark, sensor_readings=readings([(1, s * 1000, v) for s, v in rows]))
    got = sorted(tuple(r) for r in top_levels.stream_top_levels(spark, d).collect())
    assert got == [(5000, 1, 1, 1), (10000, 1, 1, 1), (15000, 1, 2, 1), (15000, 2, 3, 1), (20000, 1, 2, 1)]


def test_allowed_lateness_fixture(spark):
    ts = [1000, 7999, 2000, 8000, 3000, 13000, 4000]
    d = make_data_dir(spark, sensor_readings=readings([(1, t, 0) for t in ts]))
    got = {r.seq: r.status for r in event_time.allowed_lateness(spark, d).collect()}
    assert [got[i] for i in range(7)] == ["on_time", "on_time", "on_time", "on_time", "late", "on_time", "dropped"]
    dropped = event_time.late_rows_dropped(spark, d).collect()
    assert [(r.seq, r.ts, r.window_start, r.watermark) for r in dropped] == [(4, 3000, 0, 5000), (6, 4000, 0, 10000)]


def test_watermark_trace_on_ramp(spark):
    d = make_data_dir(spark, sensor_readings=readings(_ramp()[:10]))
    got = sorted((r.seq, r.watermark, r.behind) for r in event_time.watermark_trace(spark, d).collect())
    assert got[0] == (0, None, None)
    assert got[1] == (1, 1000 - 3000 - 1, False)
    assert got[9] == (9, 9000 - 3000 - 1, False)


def test_deadline_and_bucket_timers(spark):
    d = make_data_dir(spark, sensor_readings=readings(_ramp()[:20]))
    # watermark after the row with ts 5000 is 5000; every key seen up to then registers the timer
    alerts = sorted(tuple(r) for r in event_time.deadline_timer(spark, d).collect())
    assert alerts == [(0, event_time.DEADLINE_MS), (1, event_time.DEADLINE_MS)]
    fires = sorted(tuple(r) for r in event_time.bucket_end_timer(spark, d).collect())
    assert fires[:4] == [(0, 4999), (0, 9999), (0, 14999), (0, 19999)]
    assert (1, 4999) in fires and (1, 19999) in fires


def test_sliding_arrival_windows(spark):
    d = make_data_dir(spark, sensor_readings=[(0, 2, 1, 1, at_ms(0)), (1, 2, 1, 1, at_ms(1000)), (2, 2, 1, 1, at_ms(4000))])
    got = sorted(((r.window_start - at_ms(0)).total_seconds(), r.cnt) for r in windows.slide_arrival_keyed(spark, d).collect())
    assert got == [(-4.0, 1), (-2.0, 2), (0.0, 3), (2.0, 1), (4.0, 1)]


def test_sessions(spark):
    d = make_data_dir(spark, sensor_readings=[(0, 1, 1, 10, at_ms(0)), (1, 1, 1, 11, at_ms(3000)), (2, 1, 1, 12, at_ms(6001))])
    got = sorted(
        ((r.session_start - at_ms(0)).total_seconds(), (r.session_end - at_ms(0)).total_seconds(), r.cnt, r.vcs)
        for r in windows.session_arrival_all(spark, d).collect()
    )
    assert got == [(0.0, 6.0, 2, [10, 11]), (6.001, 9.001, 1, [12])]


def test_count_windows(spark):
    d = make_data_dir(spark, numbers=numbers(list(range(1, 11))))
    three = sorted((r.chunk, r.vals, r.total) for r in number_jobs.count_window(spark, d).collect())
    assert three == [(0, [1, 2, 3], 6), (1, [4, 5, 6], 15), (2, [7, 8, 9], 24)]
    four = sorted((r.firing, r.vals) for r in number_jobs.count_trigger(spark, d).collect())
    assert four == [(0, [1, 2, 3, 4]), (1, [5, 6, 7, 8])]


def test_count_window_nulls(spark):
    d = make_data_dir(spark, numbers=numbers([None, None, None, 1, None, 2, 5]))
    three = sorted((r.chunk, r.vals, r.total) for r in number_jobs.count_window(spark, d).collect())
    assert three == [(0, [None, None, None], None), (1, [1, None, 2], 3)]


def test_join_latest_value_fixture(spark):
    lines = [(0, 2, "a p"), (1, 1, "a x"), (2, 1, "a y"), (3, 2, "a q"), (4, 2, "b r")]
    d = make_data_dir(spark, keyed_lines=lines)
    got = sorted(tuple(r) for r in enrich.join_latest_value(spark, d).collect())
    assert got == [(0, "a", "a p", None), (3, "a", "a q", "a y"), (4, "b", "b r", None)]


def test_join_broadcast_history_fixture(spark):
    data = [(0, 1, 1, 1, at_ms(0)), (2, 1, 1, 1, at_ms(2000)), (4, 1, 1, 1, at_ms(4000))]
    control = [(1, "10", at_ms(1000)), (3, "20", at_ms(3000))]
    d = make_data_dir(spark, sensor_readings=data, control_values=control)
    got = sorted(tuple(r) for r in enrich.join_broadcast_history(spark, d).collect())
    assert got == [(0, None), (2, ["10"]), (4, ["10", "20"])]


def test_control_history(spark):
    from tidewater.operators.enrich import join_broadcast_history
    from tidewater.sources.tables import read_table

    data = [(0, 1, 1, 1, at_ms(0)), (2, 1, 1, 1, at_ms(2000)), (4, 1, 1, 1, at_ms(3000)), (5, 1, 1, 1, at_ms(9000))]
    control = [(1, "10", at_ms(1000)), (3, "20", at_ms(3000)), (6, " 5", at_ms(3000)), (7, "20", at_ms(5000))]
    d = make_data_dir(spark, sensor_readings=data, control_values=control)
    r = read_table(spark, d, "sensor_readings").select("seq", "arrival_time")
    c = read_table(spark, d, "control_values")
    want = [(0, None), (2, ["10"]), (4, ["10", "20", " 5"]), (5, ["10", "20", " 5", "20"])]
    out = join_broadcast_history(r, c, "arrival_time", "arrival_time", "seq", "value")
    assert sorted((x.seq, x.thresholds) for x in out.collect()) == want


def test_keyed_running_state(spark):
    d = make_data_dir(spark, numbers=numbers(list(range(1, 25))))
    counts = {r.seq: (r.k, r.cnt) for r in number_jobs.running_count(spark, d).collect()}
    last = {}
    for seq in sorted(counts):
        k, c = counts[seq]
        last[k] = c
    assert last == {0: 4, 1: 5, 2: 5, 3: 5, 4: 5}
    hist = {r.seq: r.history for r in number_jobs.running_list(spark, d).collect()}
    assert hist[19] == [5, 10, 15, 20]
    maps = {r.seq: r.state for r in number_jobs.running_map(spark, d).collect()}
    assert maps[19] == {"5": 0, "10": 0, "15": 0, "20": 0}


def test_running_map_overwrites_repeats(spark):
    d = make_data_dir(spark, numbers=numbers([5, 10, 5, -4, 10, -5]))
    maps = [r.state for r in sorted(number_jobs.running_map(spark, d).collect(), key=lambda r: r.seq)]
    assert maps[2] == {"5": 0, "10": 0}
    assert maps[3] == {"-4": -4}
    assert maps[4] == {"5": 0, "10": 0}
    assert maps[5] == {"5": 0, "10": 0, "-5": 0}


def test_parity_running_sum_fixture(spark):
    d = make_data_dir(spark, numbers=numbers(list(range(1, 11))))
    got = sorted((r.seq, r.k, r.total) for r in number_jobs.parity_running_sum(spark, d).collect())
    assert [t for _, k, t in got if k == 1] == [1, 4, 9, 16, 25]
    assert [t for _, k, t in got if k == 0] == [2, 6, 12, 20, 30]


def test_sum_does_not_overflow(spark):
    big = 2147483647
    d = make_data_dir(spark, numbers=numbers([big, big, big]))
    got = sorted((r.seq, r.total) for r in number_jobs.parity_running_sum(spark, d).collect())
    assert got[-1] == (2, 3 * big)


def test_bucket_history_fixture(spark):
    d = make_data_dir(spark, numbers=numbers(list(range(1, 16)) + [None]))
    hist = {r.seq: (r.bucket, r.history) for r in number_jobs.bucket_history(spark, d).collect()}
    assert hist[4] == (0, [1, 2, 3, 4, 5])
    assert hist[9] == (1, [6, 7, 8, 9, 10])
    assert hist[15] == (2, [11, 12, 13, 14, 15, None])


def test_routing_fixtures(spark):
    d = make_data_dir(spark, numbers=numbers(list(range(1, 13))))
    buckets = {r.value: r.bucket for r in number_jobs.range_buckets(spark, d).collect()}
    assert [buckets[v] for v in range(1, 13)] == [0, 0, 0, 1, 1, 1, 1, 2, 2, 2, 2, 2]
    routes = number_jobs.parity_side_output(spark, d).collect()
    assert sorted(r.value for r in routes if r.route == "main") == [1, 3, 5, 7, 9, 11]
    assert sorted(r.value for r in routes if r.route == "side") == [2, 4, 6, 8, 10, 12]
    tags = number_jobs.range_partition_tags(spark, d).collect()
    assert all(r.task == (0 if r.value <= 5 else 1 if r.value <= 10 else 2) for r in tags)
    assert number_jobs.replicate_rows(spark, d).count() == 24


def test_running_min_keeps_first_ts(spark):
    rows = [(1, 100, 50), (1, 200, 60), (1, 300, 40), (2, None, 70), (2, 500, None), (1, 600, None)]
    d = make_data_dir(spark, sensor_readings=readings(rows))
    got = sorted(tuple(r) for r in reading_jobs.running_min_level(spark, d).collect())
    assert got == [(0, 1, 100, 50), (1, 1, 100, 50), (2, 1, 100, 40), (3, 2, None, 70), (4, 2, None, 70), (5, 1, 100, 40)]
