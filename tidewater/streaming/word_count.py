"""Running word totals over a stream of text lines, restartable.

The streaming aggregation keeps one running total per word in the state
store; every micro-batch publishes the totals it changed (update mode).  Each
micro-batch is written with ``write_batch_once``, so a replay after a restart
cannot publish a batch twice, and the checkpoint guarantees no line is counted
twice or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.words import tokenize, word_totals
from tidewater.sinks.files import BATCH, read_batches_once, write_batch_once

TOTALS_SCHEMA = "word string, cnt bigint"


def word_counts(lines: DataFrame) -> DataFrame:
    """``(word, cnt)`` over ``lines.value``; a batch or a streaming frame."""
    return word_totals(tokenize(lines))


def start_word_count(
    lines: DataFrame,
    output_dir: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int = 2,
) -> StreamingQuery:
    """Start the job: publish every changed total of every micro-batch under ``output_dir``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, output_dir, batch_id)

    writer = (
        word_counts(lines)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def current_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest published total of every word."""
    updates = read_batches_once(spark, output_dir, TOTALS_SCHEMA)
    return updates.groupBy("word").agg(F.max_by("cnt", BATCH).alias("cnt"))
