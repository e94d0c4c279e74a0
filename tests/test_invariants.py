"""Jobs without a fixed answer, checked by their laws against brute force on the sf0.01 tables."""

import collections
import math

import pyarrow.parquet as pq
import pytest

from tests.tables import at_ms, make_data_dir
from tidewater.plans import readings, top_levels, windows
from tidewater.plans import numbers as number_jobs


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_partition_by_key_colocates(spark, sf01):
    rows = readings.partition_by_key(spark, sf01).collect()
    assert len(rows) == len(_table(sf01, "sensor_readings"))
    parts = collections.defaultdict(set)
    for r in rows:
        parts[r.id].add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    assert all(0 <= r.part < 8 for r in rows)


def test_rebalance_spreads_rows(spark, sf01):
    rows = number_jobs.rebalance_rows(spark, sf01).collect()
    src = _table(sf01, "numbers")
    assert sorted((r.seq, r.value) for r in rows) == sorted((r["seq"], r["value"]) for r in src)
    sizes = collections.Counter(r.part for r in rows)
    assert set(sizes) == {0, 1, 2}
    assert max(sizes.values()) - min(sizes.values()) <= 0.05 * len(rows)


def test_modulo_routing_law(spark, sf01):
    seen = {}
    for r in number_jobs.modulo_routing(spark, sf01).collect():
        assert seen.setdefault(r.value, r.target) == r.target
        assert -3 <= r.target <= 3


def test_window_summary_brute_force(spark, sf01):
    got = {(r.k, r.start_text): (r.end_text, r.cnt, [tuple(x) for x in r.rows]) for r in windows.window_summary(spark, sf01).collect()}
    import datetime

    def fmt(ms):
        t = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)
        return t.strftime("%Y-%m-%d %H:%M:%S.") + f"{ms % 1000:03d}"

    want = collections.defaultdict(list)
    for r in sorted(_table(sf01, "sensor_readings"), key=lambda r: (r["arrival_time"], r["seq"])):
        if r["id"] is None or r["ts"] is None:
            continue
        start = r["ts"] - r["ts"] % 5000
        want[(int(math.fmod(r["id"], 3)), fmt(start))].append((start, (r["id"], r["ts"], r["vc"])))
    assert len(got) == len(want)
    for key, items in want.items():
        end_text, cnt, rows = got[key]
        assert end_text == fmt(items[0][0] + 5000)
        assert cnt == len(items)
        assert rows == [x for _, x in items]


def test_arrival_windows_keep_repeats_and_nulls_in_order(spark):
    rows = [(4, 1, 0, 9, at_ms(100)), (2, 1, 0, None, at_ms(100)), (2, None, None, None, at_ms(100)), (7, 1, 0, 1, at_ms(50)), (5, 1, 0, -1, at_ms(5000))]
    (first, second) = windows.tumble_arrival_all(spark, make_data_dir(spark, sensor_readings=rows)).orderBy("window_start").collect()
    assert (first.vcs, first.cnt) == ([1, None, None, 9], 4)
    assert (second.vcs, second.cnt) == ([-1], 1)


def test_event_windows_keep_repeats_and_nulls_in_order(spark):
    rows = [(4, 1, 4999, 9, at_ms(100)), (2, 1, 0, None, at_ms(100)), (2, 1, 0, None, at_ms(100)), (7, None, 1, 1, at_ms(50)), (5, 1, -1, 3, at_ms(0)), (6, 1, None, 8, at_ms(0))]
    found = windows.tumble_event_all(spark, make_data_dir(spark, sensor_readings=rows)).orderBy("window_start").collect()
    assert [tuple(r) for r in found] == [(-5000, 0, 1, [3]), (0, 5000, 4, [1, None, None, 9])]


def test_running_map_brute_force(spark, odd_dir):
    got = {r.seq: (r.k, r.state) for r in number_jobs.running_map(spark, odd_dir).collect()}
    state = collections.defaultdict(dict)
    for r in sorted(_table(odd_dir, "numbers"), key=lambda r: r["seq"]):
        if r["value"] is None:
            continue
        k = int(math.fmod(r["value"], 5))
        state[k][str(r["value"])] = k
        assert got[r["seq"]] == (k, state[k])


def test_approx_distinct_sensors_bounds(spark, sf01):
    rows = windows.approx_distinct_sensors(spark, sf01).collect()
    exact = collections.defaultdict(set)
    count = collections.Counter()
    for r in _table(sf01, "sensor_readings"):
        if r["id"] is None or r["ts"] is None:
            continue
        base = r["ts"] - r["ts"] % 5000
        for end in (base + 5000, base + 10000):
            exact[end].add(r["id"])
            count[end] += 1
    assert len(rows) == len(exact)
    close = 0
    for r in rows:
        assert r.rows == count[r.window_end]
        assert r.sensors <= r.rows
        close += abs(r.sensors - len(exact[r.window_end])) <= 0.05 * len(exact[r.window_end])
    assert close >= 0.95 * len(rows)


def test_approx_quantiles_rank_bounds(spark, sf01):
    groups = collections.defaultdict(list)
    for r in _table(sf01, "sensor_readings"):
        if r["id"] is None or r["ts"] is None or r["vc"] is None:
            continue
        groups[(r["id"], r["ts"] - r["ts"] % 60000)].append(r["vc"])
    rows = windows.approx_level_quantiles(spark, sf01).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = sorted(groups[(r.id, r.window_start)])
        n = len(vals)
        assert r.cnt == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_approx_top_levels_bounds(spark, sf01):
    counts = collections.defaultdict(collections.Counter)
    for r in _table(sf01, "sensor_readings"):
        if r["ts"] is None or r["vc"] is None:
            continue
        base = r["ts"] - r["ts"] % 5000
        for end in (base + 5000, base + 10000):
            counts[end][r["vc"]] += 1
    for r in top_levels.approx_top_levels(spark, sf01).collect():
        c = counts[r.window_end]
        n = sum(c.values())
        true_ranked = sorted(c.values(), reverse=True)
        assert c[r.vc] <= r.cnt_est <= c[r.vc] + 0.01 * n
        assert abs(c[r.vc] - true_ranked[r.rnk - 1]) <= 0.01 * n


def test_arrival_delay_profile_brute_force(spark, sf01):
    from tidewater.plans import quality

    groups = collections.defaultdict(list)
    for r in _table(sf01, "sensor_readings"):
        if r["id"] is None or r["ts"] is None or r["ts"] < quality.SECONDS_LIMIT_MS:
            continue
        arrival = r["arrival_time"]
        arr_ms = int(arrival.timestamp() * 1_000_000) // 1000
        hour = arrival.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        groups[(r["id"], hour)].append(arr_ms - r["ts"])
    rows = quality.arrival_delay_profile(spark, sf01).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = sorted(groups[(r.id, r.hour)])
        n = len(vals)
        assert r.rows == n and r.max_ms == vals[-1]
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - target) <= max(1, 0.01 * n) for rank in ranks)


def test_tolerance_advice_brute_force(spark, sf01):
    from tidewater.plans import quality

    rows = [
        r for r in _table(sf01, "sensor_readings")
        if r["ts"] is not None and r["ts"] >= quality.SECONDS_LIMIT_MS
    ]
    rows.sort(key=lambda r: (r["arrival_time"], r["seq"]))
    groups, best = collections.defaultdict(list), None
    for r in rows:
        hour = r["arrival_time"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        groups[hour].append(0 if best is None else max(best - r["ts"], 0))
        best = r["ts"] if best is None else max(best, r["ts"])
    got = quality.tolerance_advice(spark, sf01).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[r.hour])
        n = len(vals)
        assert r.rows == n and r.max_ms == vals[-1]
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - target) <= max(1, 0.01 * n) for rank in ranks)
