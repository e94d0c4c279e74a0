"""Tables that streams keep and correct.

A micro-batch adds partial results, one row for each key it saw, and partial results of equal keys combine into one.
Because they combine in any order, a row that comes late corrects what is stored, and the table doesn't depend on how the
input was cut into batches.  A replayed batch counts once.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sinks.files import BATCH, last_batch, read_batches_once, write_batch_once


def run_batches(
    stream: DataFrame,
    each: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int = 5,
    output_mode: str = "append",
) -> StreamingQuery:
    """Hand every micro-batch of ``stream`` to ``each``; a restart on the same ``checkpoint`` goes on after the last one."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class MergedTable:
    """A table under ``folder`` with one row for each distinct ``keys``.

    ``merge`` gives the aggregates that combine partial rows, one for each other column of ``schema`` and of the same
    name.  Batches stay in folders of their own; after every ``merge_every`` of them the whole table is written
    anew, so a reader meets that copy and a bounded number of batches.
    """

    folder: str
    schema: str
    keys: tuple[str, ...]
    merge: Callable[[], list[Column]]
    merge_every: int = 50

    @property
    def _batches(self) -> str:
        return posixpath.join(self.folder, "batches")

    @property
    def _copies(self) -> str:
        return posixpath.join(self.folder, "copies")

    def combine(self, partials: DataFrame) -> DataFrame:
        """Partial rows of equal keys as one."""
        return partials.groupBy(*self.keys).agg(*self.merge())

    def add(self, partials: DataFrame, batch_id: int) -> None:
        """Store the partial rows of a micro-batch."""
        write_batch_once(partials, self._batches, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            write_batch_once(self._read(partials.sparkSession, batch_id), self._copies, batch_id)

    def _read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        copy = last_batch(spark, self._copies, before)
        rows = read_batches_once(spark, self._batches, self.schema)
        if copy is not None:
            rows = rows.where(F.col(BATCH) > copy)
            rows = rows.unionByName(read_batches_once(spark, self._copies, self.schema).where(F.col(BATCH) == copy))
        return self.combine(rows.drop(BATCH))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it is now."""
        return self._read(spark)
