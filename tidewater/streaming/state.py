"""Stateful processors for per-row keyed state on streams.

Streaming aggregations emit one row per key and trigger; jobs that must emit a
result for *every* input row (running histories, count windows) use
``transformWithStateInPandas``.  State lives in the RocksDB state store and is
checkpointed with the query, so a restart continues where the last committed
micro-batch ended.  Within a micro-batch a key's rows arrive unordered and in
several pieces, so each processor gathers and sorts them first.
"""

from __future__ import annotations

from typing import Iterator, Optional, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, DataType, IntegralType, LongType, StringType, StructField, StructType

from tidewater.session import use_rocksdb_state


def _python_values(series: pd.Series, value_type: DataType) -> list:
    """Plain Python values of a pandas column; pandas widens int columns with nulls to float."""
    integral = isinstance(value_type, IntegralType)
    out = []
    for v in series.tolist():
        if v is None or (isinstance(v, float) and v != v):
            out.append(None)
        else:
            out.append(int(v) if integral else v)
    return out


class OrderedHistory(StatefulProcessor):
    """Per key, all values so far in order; emits the history after every row."""

    def __init__(self, order: Sequence[str], value: str, value_type: DataType, out: Sequence[str]):
        self.order = list(order)
        self.value = value
        self.value_type = value_type
        self.out = list(out)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.items = handle.getListState("items", StructType([StructField("v", self.value_type, True)]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        history = [r[0] for r in self.items.get()] if self.items.exists() else []
        new_values = []
        hist_out = []
        for v in _python_values(pdf[self.value], self.value_type):
            history.append(v)
            new_values.append((v,))
            hist_out.append(list(history))
        self.items.appendList(new_values)
        out = pdf[[c for c in self.out if c in pdf.columns]].copy()
        out["history"] = hist_out
        yield out

    def close(self) -> None:
        pass


def history_stream(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: Sequence[str],
    out_schema: str,
) -> DataFrame:
    """Append-mode stream of ``out`` columns plus ``history`` for every input row."""
    use_rocksdb_state(df.sparkSession)
    value_type = df.schema[value].dataType
    processor = OrderedHistory(order, value, value_type, out)
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor,
        outputStructType=out_schema,
        outputMode="Append",
        timeMode="None",
    )


class CountWindows(StatefulProcessor):
    """Fire and purge a window on every ``size``-th row of a key; the buffer and the
    firing counter are state, so they survive restarts."""

    def __init__(self, size: int, order: Sequence[str], value: str, value_type: DataType, key_names: Sequence[str]):
        self.size = size
        self.order = list(order)
        self.value = value
        self.value_type = value_type
        self.key_names = list(key_names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getListState("pending", StructType([StructField("v", self.value_type, True)]))
        self.fired = handle.getValueState("fired", StructType([StructField("n", LongType(), False)]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        buf = [r[0] for r in self.pending.get()] if self.pending.exists() else []
        fired = self.fired.get()[0] if self.fired.exists() else 0
        windows, vals = [], []
        for v in _python_values(pdf[self.value], self.value_type):
            buf.append(v)
            if len(buf) == self.size:
                windows.append(fired)
                vals.append(buf)
                fired += 1
                buf = []
        self.pending.clear()
        if buf:
            self.pending.put([(v,) for v in buf])
        self.fired.update((fired,))
        if windows:
            out = {name: [k] * len(windows) for name, k in zip(self.key_names, key)}
            out["firing"] = windows
            out["vals"] = pd.Series(vals, dtype=object)
            yield pd.DataFrame(out)

    def close(self) -> None:
        pass


def count_window_stream(
    df: DataFrame,
    size: int,
    order: Sequence[str],
    value: str,
    key: Optional[str] = None,
) -> DataFrame:
    """``(key, firing, vals)`` for every full window of ``size`` rows per key.

    Without a key all rows form one global window, which is serial by
    nature; pass a key to spread independent windows over tasks.
    """
    use_rocksdb_state(df.sparkSession)
    value_type = df.schema[value].dataType
    if key is None:
        df = df.withColumn("_tw_all", F.lit(0))
        key = "_tw_all"
    key_type = df.schema[key].dataType
    schema = StructType(
        [
            StructField(key, key_type, True),
            StructField("firing", LongType(), False),
            StructField("vals", ArrayType(value_type, True), True),
        ]
    )
    processor = CountWindows(size, order, value, value_type, [key])
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode="None"
    )


class RunningAggregates(StatefulProcessor):
    """Per key, running count / sum / min / max / first over the rows so far; one result per row.

    The running values of a key are one value-state row, so the state stays
    small however long the key's history grows.
    """

    def __init__(self, order: Sequence[str], specs: Sequence[tuple], out: Sequence[str], state_schema: StructType):
        self.order = list(order)
        self.specs = list(specs)
        self.out = list(out)
        self.state_schema = state_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("running", self.state_schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        current = list(self.state.get()) if self.state.exists() else [None] * (len(self.specs) + 1)
        seen = current[-1] or 0
        values = {name: _python_values(pdf[col], dtype) if col else None for name, _, col, dtype in self.specs}
        results = {name: [] for name, _, _, _ in self.specs}
        for i in range(len(pdf)):
            for j, (name, kind, _, _) in enumerate(self.specs):
                v = values[name][i] if values[name] is not None else None
                acc = current[j]
                if kind == "count":
                    acc = (acc or 0) + 1
                elif kind == "sum":
                    acc = acc if v is None else (v if acc is None else acc + v)
                elif kind == "min":
                    acc = acc if v is None else (v if acc is None else min(acc, v))
                elif kind == "max":
                    acc = acc if v is None else (v if acc is None else max(acc, v))
                elif kind == "first":
                    acc = v if seen == 0 else acc
                current[j] = acc
                results[name].append(acc)
            seen += 1
        current[-1] = seen
        self.state.update(tuple(current))
        out = pdf[[c for c in self.out if c in pdf.columns]].copy()
        for name, _, _, _ in self.specs:
            out[name] = pd.Series(results[name], dtype=object)
        yield out

    def close(self) -> None:
        pass


def running_stream(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    aggs: dict,
    out: Sequence[str],
    out_schema: str,
) -> DataFrame:
    """Append-mode stream of ``out`` columns plus one running value per entry of ``aggs``.

    ``aggs`` maps a result name to ``(kind, column)`` with kind one of
    ``count`` (column may be None), ``sum``, ``min``, ``max`` and ``first``.
    Sums are kept as ``bigint``; the other results keep their column's type.
    """
    use_rocksdb_state(df.sparkSession)
    specs, fields = [], []
    for name, (kind, column) in aggs.items():
        if kind in ("count", "sum"):
            dtype = LongType()
        else:
            dtype = df.schema[column].dataType
        specs.append((name, kind, column, df.schema[column].dataType if column else LongType()))
        fields.append(StructField(name, dtype, True))
    fields.append(StructField("_rows", LongType(), True))
    processor = RunningAggregates(order, specs, out, StructType(fields))
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=out_schema, outputMode="Append", timeMode="None"
    )


class LatestValue(StatefulProcessor):
    """Update rows replace the key's stored value and emit nothing; each probe row emits
    once with the stored value (or null).  The stored value never expires."""

    def __init__(self, order: Sequence[str], is_update: str, value: str, out: Sequence[str]):
        self.order = list(order)
        self.is_update = is_update
        self.value = value
        self.out = list(out)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", StructType([StructField("v", StringType(), True)]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        stored = self.latest.get()[0] if self.latest.exists() else None
        keep, latest = [], []
        for i, (upd, v) in enumerate(zip(pdf[self.is_update].tolist(), pdf[self.value].tolist())):
            if upd:
                stored = v
            else:
                keep.append(i)
                latest.append(stored)
        if stored is not None:
            self.latest.update((stored,))
        if keep:
            out = pdf.iloc[keep][[c for c in self.out if c in pdf.columns]].copy()
            out["latest"] = pd.Series(latest, dtype=object, index=out.index)
            yield out

    def close(self) -> None:
        pass


def latest_value_stream(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    is_update: str,
    value: str,
    out: Sequence[str],
    out_schema: str,
) -> DataFrame:
    """Probe rows of a two-sided keyed stream enriched with the latest earlier update."""
    use_rocksdb_state(df.sparkSession)
    processor = LatestValue(order, is_update, value, out)
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=out_schema, outputMode="Append", timeMode="None"
    )
