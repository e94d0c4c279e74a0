"""Relays from streams into message topics, resumable from a checkpoint.

A message broker delivers at least once: after a restart the last
micro-batch may be written again.  Every record therefore carries its source
``seq`` in a header, and readers collapse records of equal ``seq``.  The
checkpoint interval of the line relay is 5 s; the checkpoint is never deleted,
so a stopped relay resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.numeric import floor_mod, int_text
from tidewater.sinks.topics import Topic, keyed_records, start_publishing, value_records


def start_line_relay(lines: DataFrame, topic: Topic, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Raw lines to ``topic``; key and value are the line's own bytes."""
    return start_publishing(keyed_records(lines, "value", seq="seq"), topic, checkpoint, 5, available_now)


def start_value_relay(numbers: DataFrame, topic: Topic, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Non-null integers to ``topic`` as value-only records of their decimal text."""
    nums = numbers.where(F.col("value").isNotNull())
    return start_publishing(value_records(nums, int_text("value"), seq="seq"), topic, checkpoint, available_now=available_now)


def start_keyed_relay(
    numbers: DataFrame, topic: Topic, checkpoint: str, partitions: int = 4, available_now: bool = False
) -> StreamingQuery:
    """Non-null integers to ``topic`` with key = value, pinned to partition ``value mod partitions``."""
    nums = numbers.where(F.col("value").isNotNull())
    recs = keyed_records(nums, int_text("value"), floor_mod("value", partitions), seq="seq")
    return start_publishing(recs, topic, checkpoint, available_now=available_now)
