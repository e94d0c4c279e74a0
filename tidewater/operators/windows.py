"""Window assignment and whole-window aggregation.

Time windows are plain ``groupBy`` keys, so Spark plans them as a partial
aggregate before the shuffle and a final one after it.  Window contents are
returned as lists in arrival order; count windows and sessions, which depend on
the global order of rows, are built on the chunked ordered scan.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions._cols import ColumnOrName, col
from tidewater.functions.timefn import sliding_window_starts, window_start
from tidewater.operators import scan


def ordered_list(order: Sequence[ColumnOrName], value: ColumnOrName) -> Column:
    """Aggregate: the group's ``value`` list sorted by ``order``; nulls and repeats kept.

    The order columns lie beside the value, not in a struct of their own, which every comparison would have to unpack.
    """
    columns = [col(c).alias(f"o{i}") for i, c in enumerate(order)]
    items = F.sort_array(F.collect_list(F.struct(*columns, col(value).alias("v"))))
    return F.transform(items, lambda e: e["v"])


def group_lists(df: DataFrame, keys: Sequence[str], *aggs: Column, rows: int = 0) -> DataFrame:
    """Aggregate whole group contents (lists) per ``keys``.

    Rows are shuffled once by the group keys and gathered on the reduce side.
    Combining lists on the map side cannot shrink them, so the shuffle volume
    is the same either way, but gathering after the shuffle spreads the work
    over all reduce tasks instead of the tasks that happened to read the input.

    A task holds the lists of all its groups in memory.  Given the number of ``rows``, it gets no more of them as the
    table grows, whole groups aside.
    """
    spread = scan.spread(df, rows, *keys)
    return (df.repartition(*keys) if spread is df else spread).groupBy(*keys).agg(*aggs)


def ordered_list_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: ColumnOrName,
    name: str,
    width: int,
) -> DataFrame:
    """One row per key with all its ``value`` in ``order``, for keys of any size.

    The rows of a key are first gathered and sorted per ``(key, chunk)`` range
    of ``order`` in parallel; the final step only concatenates the already
    sorted pieces in chunk order, so no single task sorts a whole key.
    """
    chunked = df.withColumn(scan.CHUNK, F.expr(f"({order} - pmod({order}, {int(width)})) div {int(width)}"))
    pieces = group_lists(chunked, [*keys, scan.CHUNK], ordered_list([order], value).alias("_tw_piece"))
    merged = pieces.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(scan.CHUNK).alias("c"), F.col("_tw_piece").alias("p")))).alias(
            "_tw_pieces"
        )
    )
    return merged.select(*keys, F.flatten(F.transform("_tw_pieces", lambda e: e["p"])).alias(name))


def assign_event_windows(
    df: DataFrame,
    ts_ms: ColumnOrName,
    size_ms: int,
    slide_ms: Optional[int] = None,
    start: str = "window_start",
    end: str = "window_end",
) -> DataFrame:
    """Add ``[start, end)`` epoch-ms bounds; a sliding window repeats the row per window.

    A window with a bound outside 64 bits does not exist: rows are in none there.
    """
    t = col(ts_ms)
    sliding = slide_ms is not None and slide_ms != size_ms
    starts = F.explode(sliding_window_starts(t, size_ms, slide_ms)) if sliding else window_start(t, size_ms)
    bounded = df.withColumn(start, starts).withColumn(end, F.try_add(F.col(start), F.lit(size_ms).cast("bigint")))
    return bounded.where(F.col(end).isNotNull() | t.isNull())


def assign_time_windows(
    df: DataFrame,
    time_col: ColumnOrName,
    size: str,
    slide: Optional[str] = None,
    start: str = "window_start",
    end: str = "window_end",
) -> DataFrame:
    """Timestamp windows (processing or event time), aligned to the epoch."""
    w = F.window(col(time_col), size, slide) if slide else F.window(col(time_col), size)
    return df.withColumn("_tw_w", w).withColumn(start, F.col("_tw_w.start")).withColumn(
        end, F.col("_tw_w.end")
    ).drop("_tw_w")


def global_ordinal(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str = "ordinal",
    chunk_by: Optional[ColumnOrName] = None,
    width: Optional[int] = None,
) -> DataFrame:
    """1-based position of every row in ``order`` over the whole input, computed in parallel."""
    return scan.prefix_scan(df, order, {name: scan.count()}, chunk_by=chunk_by, width=width)


def count_windows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    size: int,
    value: ColumnOrName,
    window: str = "chunk",
    values: str = "vals",
    chunk_by: Optional[ColumnOrName] = None,
    width: Optional[int] = None,
) -> DataFrame:
    """Consecutive windows of ``size`` rows in ``order``; an incomplete tail is withheld.

    Row ``i`` (1-based) belongs to window ``(i - 1) div size``.  Each group has
    at most ``size`` rows, so the final aggregation is perfectly balanced.
    """
    numbered = global_ordinal(df, order, "_tw_ord", chunk_by, width)
    grouped = group_lists(
        numbered.withColumn(window, F.expr(f"(_tw_ord - 1) div {int(size)}")),
        [window],
        ordered_list(["_tw_ord"], value).alias(values),
        F.count(F.lit(1)).alias("_tw_n"),
    )
    return grouped.where(F.col("_tw_n") == F.lit(size)).drop("_tw_n")


def session_ids(
    df: DataFrame,
    time_col: str,
    gap_us: int,
    order: Sequence[ColumnOrName],
    session: str = "session_start",
    chunk_by: Optional[ColumnOrName] = None,
    width: Optional[int] = None,
    keep_chunk: bool = False,
) -> DataFrame:
    """Gap sessions over the whole input: tag each row with its session's first time.

    Rows sorted by ``order`` (which must sort by ``time_col`` first) stay in one
    session while each next time is at most ``gap_us`` microseconds after the
    previous one.  One pass over chunks of the order replaces a
    single-partition sort:

    1. inside each chunk, a running window finds the gaps between
       consecutive rows and the latest session start so far;
    2. per chunk, its first and last time and its latest start inside;
    3. over those small chunk rows in order: whether each chunk's first row
       starts a session (a gap after the previous chunk's last time), and the
       latest start of all earlier chunks, carried into the chunk.

    With ``keep_chunk`` the chunk column stays in the output; rows are then
    already clustered by it, so per-chunk aggregation needs no new shuffle.
    """
    order_cols = [col(o) for o in order]
    cb = F.col(chunk_by) if isinstance(chunk_by, str) else (chunk_by if chunk_by is not None else order_cols[0])
    if width is None:
        width = scan.scan_width(df, cb)
    fine = getattr(width, "fine", width)
    t = F.unix_micros(F.col(time_col))
    d = df.withColumn("_tw_t", t).withColumn("_tw_cb", cb.cast("bigint")).withColumn(
        scan.CHUNK, F.expr(f"(_tw_cb - pmod(_tw_cb, {int(fine)})) div {int(fine)}")
    ).drop("_tw_cb")
    d = scan.spread(d, getattr(width, "rows", 0), scan.CHUNK)
    w_before = Window.partitionBy(scan.CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy(scan.CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    prev = d.withColumn("_tw_prev", F.max("_tw_t").over(w_before))
    gap = F.col("_tw_prev").isNotNull() & ((F.col("_tw_t") - F.col("_tw_prev")) > F.lit(gap_us))
    local = prev.withColumn("_tw_start_in", F.when(gap, F.col("_tw_t"))).withColumn(
        "_tw_latest_in", F.max("_tw_start_in").over(w_upto)
    )

    chunks = local.groupBy(scan.CHUNK).agg(
        F.min("_tw_t").alias("_tw_first"), F.max("_tw_t").alias("_tw_last"), F.max("_tw_start_in").alias("_tw_in")
    )
    w_chunks = Window.orderBy(scan.CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.max("_tw_last").over(w_chunks)
    resolved = chunks.withColumn(
        "_tw_first_start",
        F.when(prev_last.isNull() | ((F.col("_tw_first") - prev_last) > F.lit(gap_us)), F.col("_tw_first")),
    ).withColumn("_tw_chunk_latest", F.coalesce("_tw_in", "_tw_first_start"))
    carried = resolved.select(
        scan.CHUNK, "_tw_first_start", F.max("_tw_chunk_latest").over(w_chunks).alias("_tw_carry")
    )

    joined = local.join(carried, scan.CHUNK)
    start_us = F.coalesce("_tw_latest_in", "_tw_first_start", "_tw_carry")
    extra = [F.col(scan.CHUNK)] if keep_chunk else []
    return joined.select(*[F.col(c) for c in df.columns], *extra, F.timestamp_micros(start_us).alias(session))
