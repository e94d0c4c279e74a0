"""Tables filled from message topics, each by a stream that goes on at its committed position after a stop."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.binary import decode_utf8_lenient
from tidewater.functions.numeric import parse_int_text, signed_mod
from tidewater.operators import scan
from tidewater.sinks.topics import header_seq
from tidewater.streaming.ingest import append_new
from tidewater.streaming.tables import run_batches

HISTORY = "seq bigint, k int, value int, seq_block bigint"


def start_history(records: DataFrame, folder: str, keys: int = 3, available_now: bool = False, trigger_seconds: int = 5) -> StreamingQuery:
    """Store each integer of a record stream once, by the ``seq`` in its headers, under ``k``, its remainder by ``keys``."""
    value = parse_int_text(decode_utf8_lenient("value"))
    rows = records.select(header_seq("headers").alias("seq"), value.alias("value")).where("seq is not null and value is not null")
    rows = rows.select("seq", signed_mod("value", keys).alias("k"), "value")

    def each(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, posixpath.join(folder, "history"), HISTORY)

    return run_batches(rows, each, posixpath.join(folder, "checkpoint"), available_now, trigger_seconds)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """``(seq, k, pos, value)``: every stored integer with its position among those of its key, in order of ``seq``.

    The history of a key up to a row is the key's rows with no larger position.
    """
    rows = spark.read.schema(HISTORY).parquet(posixpath.join(folder, "history"))
    placed = scan.prefix_scan(rows.drop("seq_block"), ["seq"], {"pos": scan.count()}, keys=["k"], inclusive=False)
    return placed.select("seq", "k", F.col("pos").cast("bigint").alias("pos"), "value")
