"""Event time: per-row watermarks, lateness, late-data reports and timers.

A streaming engine advances its watermark as rows arrive: the watermark a row
meets is the largest event time among the rows that arrived before it, minus
the tolerated disorder.  On a table with an explicit arrival order this is an
exclusive running maximum, computed here with the chunked ordered scan, so a
batch job reproduces exactly which rows a live job would have kept, re-emitted
or dropped -- and does so in parallel over the whole table.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions._cols import ColumnOrName, col
from tidewater.functions.timefn import bucket_last_ms
from tidewater.operators import scan
from tidewater.operators.windows import assign_event_windows

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def with_row_watermark(
    df: DataFrame,
    ts_ms: ColumnOrName,
    delay_ms: int,
    order: Sequence[ColumnOrName],
    name: str = "watermark",
    chunk_by: Optional[ColumnOrName] = None,
    width: Optional[int] = None,
    read_once: bool = False,
) -> DataFrame:
    """Add the watermark each row meets: max event time of earlier rows minus ``delay_ms``.

    Null for the first row.  Every row of ``df`` with a non-null event time
    advances the watermark, so filter the input to the rows the job would see
    before calling this.  ``read_once`` as in ``scan.prefix_scan``.
    """
    out = scan.prefix_scan(
        df,
        order,
        {"_tw_max_ts": scan.maximum(col(ts_ms))},
        chunk_by=chunk_by,
        width=width,
        inclusive=False,
        read_once=read_once,
    )
    return out.withColumn(name, F.col("_tw_max_ts") - F.lit(delay_ms)).drop("_tw_max_ts")


def counts_in_window(watermark: ColumnOrName, window_end: ColumnOrName) -> Column:
    """A row counts in a window unless the watermark has already reached its end."""
    w = col(watermark)
    return w.isNull() | (w < col(window_end))


def lateness_status(watermark: ColumnOrName, window_end: ColumnOrName, lateness_ms: int) -> Column:
    """``on_time`` before the window closes, ``late`` within the allowed lateness, else ``dropped``."""
    w, e = col(watermark), col(window_end)
    return (
        F.when(w.isNull() | (w < e), F.lit(ON_TIME))
        .when(w < e + F.lit(lateness_ms), F.lit(LATE))
        .otherwise(F.lit(DROPPED))
    )


def windowed_counts(
    df: DataFrame,
    ts_ms: ColumnOrName,
    size_ms: int,
    keys: Sequence[ColumnOrName] = (),
    slide_ms: Optional[int] = None,
    watermark: Optional[str] = None,
    count: str = "cnt",
    spread_by: Sequence[str] = (),
    rows: Optional[int] = None,
) -> DataFrame:
    """Rows per (window, keys); with ``watermark``, rows for closed windows are left out.

    A sliding window repeats each row per window before the watermark test,
    so a row can be dropped from an older window and still count in a newer
    one.

    Where most groups hold few rows, combining per task saves little and takes
    memory for every group.  ``spread_by`` (some of the keys and the window's
    bounds) then deals the rows over tasks of bounded size before they are counted.
    ``rows`` is about the number of rows of ``df``, counted if not given.
    """
    w = assign_event_windows(df, ts_ms, size_ms, slide_ms)
    if spread_by:
        w = scan.spread(w, (df.count() if rows is None else rows) * -(-size_ms // (slide_ms or size_ms)), *spread_by)
    if watermark is not None:
        w = w.where(counts_in_window(watermark, "window_end"))
    return w.groupBy("window_start", "window_end", *keys).agg(F.count(F.lit(1)).alias(count))


def deadline_alerts(
    df: DataFrame,
    key: ColumnOrName,
    watermark: ColumnOrName,
    deadline_ms: int,
    name: str = "k",
) -> DataFrame:
    """One alert ``(key, fire_ts = deadline)`` per key seen while the watermark had not passed it.

    A key registers its timer on any row that meets a watermark at or below
    the deadline; timers of one key collapse into one alert.
    """
    w = col(watermark)
    hit = df.where(w.isNull() | (w <= F.lit(deadline_ms)))
    return hit.select(col(key).alias(name)).distinct().withColumn("fire_ts", F.lit(deadline_ms).cast("bigint"))


def bucket_end_alerts(
    df: DataFrame,
    key: ColumnOrName,
    ts_ms: ColumnOrName,
    size_ms: int,
    name: str = "k",
) -> DataFrame:
    """One alert per key and occupied bucket, firing at the bucket's last millisecond."""
    return df.select(col(key).alias(name), bucket_last_ms(ts_ms, size_ms).alias("fire_ts")).distinct()
