"""Event-time arithmetic on epoch milliseconds.

Windows are half open, ``[start, end)``, aligned to multiples of the slide
from the epoch.  Integer arithmetic keeps the whole computation inside
whole-stage codegen and exact for any ``bigint`` time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions._cols import ColumnOrName, col


def seconds_to_ms(ts: ColumnOrName) -> Column:
    """Epoch seconds to epoch milliseconds, as ``bigint``."""
    return col(ts).cast("bigint") * F.lit(1000)


def window_start(ts_ms: ColumnOrName, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts_ms`` (floor to a multiple of size).

    Null where the start lies outside 64 bits.
    """
    t = col(ts_ms)
    return F.try_subtract(t, F.pmod(t, F.lit(size_ms).cast("bigint")))


def bucket_last_ms(ts_ms: ColumnOrName, size_ms: int) -> Column:
    """Last millisecond of the bucket holding ``ts_ms``: ``start + size - 1``, or null outside 64 bits."""
    return F.try_add(window_start(ts_ms, size_ms), F.lit(size_ms - 1).cast("bigint"))


def sliding_window_starts(ts_ms: ColumnOrName, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window that holds ``ts_ms``.

    With ``size`` a multiple of ``slide`` a row lies in ``size / slide``
    windows; otherwise in ``floor`` or ``ceil`` of that, depending on phase.
    """
    if size_ms % slide_ms == 0:
        last = window_start(ts_ms, slide_ms)
        return F.array(*[F.try_subtract(last, F.lit(i * slide_ms).cast("bigint")) for i in range(size_ms // slide_ms)])
    n = -(-size_ms // slide_ms)
    last = window_start(ts_ms, slide_ms)
    t = col(ts_ms)
    starts = F.array(*[F.try_subtract(last, F.lit(i * slide_ms).cast("bigint")) for i in range(n)])
    return F.filter(starts, lambda s: F.try_add(s, F.lit(size_ms).cast("bigint")) > t)
