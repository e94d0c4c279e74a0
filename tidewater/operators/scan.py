"""Ordered scans: per-row results over all earlier rows in an explicit order.

Running aggregates, watermarks, row ordinals and "latest value" lookups all ask
the same question of every row: what do the rows before it (of the same key)
add up to?  The obvious plan, a window partitioned by the key and ordered by
arrival, puts every row of a key -- or, without a key, of the whole table --
into a single task.  With a handful of keys, or one key holding a third of the
rows, that task is the whole job.

``prefix_scan`` instead cuts the order into contiguous *chunks* (ranges of a
monotone ``chunk_by`` column such as the arrival counter) and runs three small
steps that all parallelise over ``(key, chunk)``:

1. inside each ``(key, chunk)``: a running window over at most one chunk of
   rows;
2. per ``(key, chunk)``: a partial aggregate of the chunk (map-side combined,
   one row per group);
3. per key, over the chunk summaries only: an exclusive prefix of the earlier
   chunks, joined back on ``(key, chunk)`` and combined with step 1.

The chunk table in step 3 has one row per ``(key, chunk)`` pair, so its size is
bounded by the number of chunks times the number of keys and never by the
number of rows of a key.  Adaptive execution broadcasts it when it is small and
shuffles it (only it: the row side is already partitioned by
``(key, chunk)``) when it is not.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tidewater.functions._cols import ColumnOrName, col
from tidewater.session import default_parallelism

CHUNK = "_tw_chunk"
_CB = "_tw_chunk_by"
_ROWS = "_tw_rows"

# About the most rows per chunk.
MAX_ROWS_PER_CHUNK = 1 << 20
# The same for scans without keys, where chunks are the only way to deal rows evenly.
MAX_ROWS_PER_FINE_CHUNK = 1 << 16
# About as many rows go to one task, however large the table is.
ROWS_PER_TASK = 1 << 19
# Scans that gather lists write a whole list for each row, so few rows already fill a task.
ROWS_PER_LIST_CHUNK = 1 << 12


class Width(int):
    """A chunk width measured on a table.

    ``fine`` is the width for scans without keys and ``lists`` for scans that gather lists; ``rows`` is the number of
    rows to be dealt over tasks and ``lowest`` the smallest ``chunk_by`` among them.
    """

    fine: int
    lists: int
    rows: int
    lowest: int


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``kind`` applied to ``value`` over earlier rows."""

    kind: str
    value: Column


def count(value: Optional[ColumnOrName] = None) -> Prefix:
    """Rows so far (or non-null ``value`` so far)."""
    return Prefix("count", F.lit(1) if value is None else col(value))


def total(value: ColumnOrName) -> Prefix:
    """Sum so far; null until the first non-null value."""
    return Prefix("sum", col(value))


def minimum(value: ColumnOrName) -> Prefix:
    """Smallest non-null value so far, or null."""
    return Prefix("min", col(value))


def maximum(value: ColumnOrName) -> Prefix:
    """Largest non-null value so far, or null."""
    return Prefix("max", col(value))


def first(value: ColumnOrName) -> Prefix:
    """Value of the key's first row in the order (which may itself be null)."""
    return Prefix("first", col(value))


def last_non_null(value: ColumnOrName) -> Prefix:
    """Latest non-null value so far, or null."""
    return Prefix("last", col(value))


def collect(value: ColumnOrName) -> Prefix:
    """All values so far in order, nulls and repeats kept."""
    return Prefix("list", col(value))


def collect_present(value: ColumnOrName) -> Prefix:
    """All non-null values so far in order; rows without one add nothing."""
    return Prefix("present", col(value))


def _numeric(c: Column, df: DataFrame) -> Column:
    try:
        dtype = df.select(c).schema.fields[0].dataType
    except Exception:
        dtype = None
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c)
    return c.cast("bigint")


def scan_width(
    df: DataFrame,
    chunk_by: ColumnOrName,
    rows_per_chunk: int = MAX_ROWS_PER_CHUNK,
    min_chunks: Optional[int] = None,
) -> int:
    """Chunk width for ``chunk_by`` from one small min/max/count aggregate.

    Aims for at least ``min_chunks`` chunks (default: twice the task slots) so
    the scan uses the whole cluster, and about ``rows_per_chunk`` rows per
    chunk at most.  Scans also deal the rows they counted here over tasks of
    bounded size (see ``spread``).  The width is in units of
    ``chunk_by`` (arrival counter, or microseconds for a timestamp); rows are
    assumed to spread evenly over its span, and a denser stretch only makes
    some chunks larger, never the result different.
    """
    c = _numeric(col(chunk_by), df)
    target = min_chunks or 2 * default_parallelism(df.sparkSession)
    row = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n")).first()
    if row is None or row["lo"] is None:
        return 1
    span = int(row["hi"]) - int(row["lo"]) + 1
    chunks = max(-(-int(row["n"]) // rows_per_chunk), target)
    width = Width(max(1, -(-span // chunks)))
    width.fine = max(1, -(-span // max(chunks, -(-int(row["n"]) // min(rows_per_chunk, MAX_ROWS_PER_FINE_CHUNK)))))
    # Late chunks have the longest lists: small ones spread them evenly. Each chunk also holds the list before it, so their number is bounded.
    width.lists = max(1, -(-span // max(chunks, min(int(row["n"]) // ROWS_PER_LIST_CHUNK, 4 * target))))
    width.rows = int(row["n"])
    width.lowest = int(row["lo"])
    return width


def spread(df: DataFrame, rows: int, *keys: ColumnOrName) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` so that the rows of one task don't grow with the table.

    Tables that need no more tasks than there are slots are left to adaptive execution.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > default_parallelism(df.sparkSession) else df


def _local(p: Prefix, w) -> Column:
    v = p.value
    if p.kind == "count":
        return F.count(v).over(w)
    if p.kind == "sum":
        return F.sum(v).over(w)
    if p.kind == "min":
        return F.min(v).over(w)
    if p.kind == "max":
        return F.max(v).over(w)
    if p.kind == "first":
        return F.first(v).over(w)
    if p.kind == "last":
        return F.last(v, ignorenulls=True).over(w)
    if p.kind in ("list", "present"):
        # how many items of the chunk's list the row has seen
        return F.count(F.lit(1) if p.kind == "list" else v).over(w)
    raise ValueError(p.kind)


def _chunk_total(p: Prefix, order_struct: Column) -> Column:
    v = p.value
    if p.kind == "count":
        return F.count(v)
    if p.kind == "sum":
        return F.sum(v)
    if p.kind == "min":
        return F.min(v)
    if p.kind == "max":
        return F.max(v)
    if p.kind == "first":
        return F.min_by(v, order_struct)
    if p.kind == "last":
        return F.max_by(v, F.when(v.isNotNull(), order_struct))
    if p.kind == "list":
        items = F.sort_array(F.collect_list(F.struct(order_struct.alias("o"), v.alias("v"))))
        return F.transform(items, lambda e: e["v"])
    if p.kind == "present":
        item = F.when(v.isNotNull(), F.struct(order_struct.alias("o"), v.alias("v")))
        return F.transform(F.sort_array(F.collect_list(item)), lambda e: e["v"])
    raise ValueError(p.kind)


def _prior(p: Prefix, t: Column, w) -> Column:
    if p.kind in ("count", "sum"):
        return F.sum(t).over(w)
    if p.kind == "min":
        return F.min(t).over(w)
    if p.kind == "max":
        return F.max(t).over(w)
    if p.kind == "first":
        return F.first(t).over(w)
    if p.kind == "last":
        return F.last(t, ignorenulls=True).over(w)
    if p.kind in ("list", "present"):
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = F.coalesce(F.sum(F.size(t)).over(w), F.lit(0))
        lists = F.collect_list(t).over(upto)
        return F.struct((lists if p.kind == "list" else F.flatten(lists)).alias("items"), before.alias("before"))
    raise ValueError(p.kind)


def _combine(p: Prefix, prior: Column, local: Column, has_prior: Column) -> Column:
    if p.kind == "count":
        return F.coalesce(prior, F.lit(0)) + local
    if p.kind == "sum":
        return F.when(prior.isNull(), local).when(local.isNull(), prior).otherwise(prior + local)
    if p.kind == "min":
        return F.least(prior, local)
    if p.kind == "max":
        return F.greatest(prior, local)
    if p.kind == "first":
        return F.when(has_prior, prior).otherwise(local)
    if p.kind == "last":
        return F.coalesce(local, prior)
    if p.kind in ("list", "present"):
        return F.slice(prior["items"], F.lit(1), (prior["before"] + local).cast("int"))
    raise ValueError(p.kind)


def prefix_scan(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    aggs: dict[str, Prefix],
    keys: Sequence[str] = (),
    chunk_by: Optional[ColumnOrName] = None,
    width: Optional[int] = None,
    inclusive: bool = True,
    read_once: bool = False,
) -> DataFrame:
    """Add one column per entry of ``aggs``: its running value at each row.

    ``order`` is the total order of rows (ties only between identical rows);
    ``keys`` are non-null grouping columns (each key is scanned separately);
    ``chunk_by`` is a numeric or timestamp column that never decreases along
    ``order`` (default: the first order column); ``width`` is the chunk width
    in its units (default: from ``scan_width``).  ``inclusive=False`` gives
    each row the aggregate of the rows strictly before it.

    By default the chunk totals are aggregated straight from ``df`` (a second,
    column-pruned read of the input).  With ``read_once`` they are aggregated
    from the rows after their shuffle instead, which evaluates ``df`` once at
    the cost of a second pass over the sorted chunks: the better choice when
    producing ``df`` is expensive (parsing text, for example).
    """
    order_cols = [col(o) for o in order]
    keys = list(keys)
    base_cb = col(chunk_by) if chunk_by is not None else order_cols[0]
    cb = _numeric(base_cb, df)
    if width is None:
        width = scan_width(df, cb)
    rows = getattr(width, "rows", 0)
    lists = any(p.kind in ("list", "present") for p in aggs.values())
    if lists:
        width = getattr(width, "lists", width)
    elif not keys:
        width = getattr(width, "fine", width)
    d = df.withColumn(_CB, cb).withColumn(CHUNK, F.expr(f"({_CB} - pmod({_CB}, {int(width)})) div {int(width)}"))

    upto = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upto)
    local_names = {name: f"_tw_l_{name}" for name in aggs}
    if lists and rows:
        # Lists are far larger than the rows they come from, by which adaptive execution would choose the number of tasks.
        slots = default_parallelism(df.sparkSession)
        tasks = max(4 * slots, min(2 * rows // ROWS_PER_LIST_CHUNK, 16 * slots), -(-rows // ROWS_PER_TASK))
        dealt = d.repartition(tasks, *keys, CHUNK)
    else:
        dealt = spread(d, rows, *keys, CHUNK)
    local = dealt.select("*", *[_local(p, w_local).alias(local_names[n]) for n, p in aggs.items()])

    order_struct = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)])
    source = local if read_once else d
    totals = source.groupBy(*keys, CHUNK).agg(
        *[_chunk_total(p, order_struct).alias(f"_tw_t_{n}") for n, p in aggs.items()]
    )
    w_prior = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *keys,
        CHUNK,
        (F.count(F.lit(1)).over(w_prior) > 0).alias("_tw_has_prior"),
        *[_prior(p, F.col(f"_tw_t_{n}"), w_prior).alias(f"_tw_p_{n}") for n, p in aggs.items()],
    )

    whole = [f"_tw_p_{n}" for n, p in aggs.items() if p.kind == "list"]
    if whole:
        # Every row adds an item, so the rows of a chunk are no more than its list: they travel as one row and share it.
        rest = [c for c in local.columns if c not in (*keys, CHUNK)]
        local = local.groupBy(*keys, CHUNK).agg(F.collect_list(F.struct(*rest)).alias(_ROWS))
    # Rows must stay dealt as they are while they get their lists, however few they are.
    joined = (local.hint("merge") if lists else local).join(prior, on=[*keys, CHUNK], how="inner")
    if whole:
        shared = {c: F.struct(F.flatten(F.col(c)["items"]).alias("items"), F.col(c)["before"].alias("before")) for c in whole}
        joined = joined.withColumns(shared).select(*keys, *prior.drop(*keys, CHUNK).columns, F.inline(_ROWS))
    out_cols = [F.col(c) for c in df.columns]
    results = [
        _combine(p, F.col(f"_tw_p_{n}"), F.col(local_names[n]), F.col("_tw_has_prior")).alias(n)
        for n, p in aggs.items()
    ]
    return joined.select(*out_cols, *results)
