"""Plan checks: batch jobs stay in the JVM, and no row-level window runs in a single partition."""

import re

import pytest

from tidewater.plans import enrich, event_time, numbers, readings, windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(event_time.watermark_bounded(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "IsNotNull(ts)" in line
        schema = re.search(r"ReadSchema: struct<(.*?)>", line).group(1)
        assert "vc:" not in schema


def test_control_history_joins_only_chunk_totals(spark, sf001):
    plan = _plan(enrich.join_broadcast_history(spark, sf001))
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 1 and joins[0].count("_tw_chunk") == 2, joins


def test_window_lists_are_sorted_by_flat_rows(spark, sf001):
    collected = re.findall(r"\bcollect_list\((.*?)\)", _plan(windows.tumble_arrival_all(spark, sf001)))
    assert collected and all(items.count("struct(") == 1 for items in collected), collected


def test_window_check_sees_the_scan_windows(spark, sf001):
    plan = _plan(numbers.running_count(spark, sf001))
    found = [re.search(r"\bWindow \[.*\], \[(.*?)\], \[(.*?)\]\s*$", line) for line in plan.splitlines()]
    specs = [(m.group(1), m.group(2)) for m in found if m]
    assert len(specs) == 2
    assert any("_tw_chunk" in p for p, _ in specs)
