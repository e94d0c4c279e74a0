"""Build small input tables in a fresh folder, laid out like the real data folder."""

import datetime
import os
import tempfile

from tidewater.sources.tables import SCHEMAS

EPOCH = datetime.datetime(2026, 5, 4, 0, 0, 0)


def at_ms(ms: int) -> datetime.datetime:
    """Arrival time ``ms`` milliseconds after the start of the sample span (UTC)."""
    return EPOCH + datetime.timedelta(milliseconds=ms)


def make_data_dir(spark, **tables) -> str:
    """Write each ``name=rows`` as ``<dir>/<name>.parquet`` with the declared schema."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def readings(values):
    """Readings ``(id, ts, vc)`` in arrival order, one second apart."""
    return [(i, id_, ts, vc, at_ms(i * 1000)) for i, (id_, ts, vc) in enumerate(values)]


def numbers(values):
    return [(i, v) for i, v in enumerate(values)]
