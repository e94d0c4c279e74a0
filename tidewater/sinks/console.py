"""Console sink: print rows of a stream, optionally prefixed with a label."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(df: DataFrame, text: F.Column, label: Optional[str] = None) -> DataFrame:
    """One ``line`` per row: ``label> text``, or the text alone without a label."""
    line = F.concat(F.lit(f"{label}> "), text) if label else text
    return df.select(line.alias("line"))


def start_console(
    df: DataFrame,
    text: F.Column,
    label: Optional[str] = None,
    trigger_seconds: int = 2,
    available_now: bool = False,
    most: Optional[int] = None,
) -> StreamingQuery:
    """Print the lines of each micro-batch to standard output, one partition at a time.

    ``most`` limits what is printed of a batch; without it every line is.
    """

    def show(batch: DataFrame, _: int) -> None:
        for row in (batch if most is None else batch.limit(most)).toLocalIterator():
            print(row["line"])

    writer = labelled(df, text, label).writeStream.foreachBatch(show)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
