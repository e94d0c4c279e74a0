"""The command-line runner lists every job and runs one into a Parquet folder."""

import os
import tempfile

from tidewater.__main__ import main


def test_list_names_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_levels.sensor_top_levels:" in out
    assert "event_time.watermark_trace:" in out


def test_run_writes_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["run", "top_levels.window_top_n", sf001, "--out", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["window_end", "rnk", "vc", "cnt"]
    assert got.count() > 0


def test_unknown_job(capsys):
    assert main(["run", "no_such.job", "/nowhere"]) == 2
