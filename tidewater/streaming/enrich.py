"""Control history on a stream.

Every micro-batch of the data stream meets the control table as it is at that moment, so control
values written between batches reach the rows of later batches, and each row gets exactly the control
values that arrived before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.enrich import join_broadcast_history
from tidewater.sinks.files import write_batch_once


def start_control_history(
    data: DataFrame,
    read_control: Callable[[], DataFrame],
    output_dir: str,
    checkpoint: str,
    time: str = "arrival_time",
    name: str = "thresholds",
    available_now: bool = False,
    trigger_seconds: int = 2,
) -> StreamingQuery:
    """Write each row of the ``data`` stream with all control values that arrived before it.

    ``read_control`` gives the control table (``seq``, ``value`` and the column ``time``) for a batch.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = join_broadcast_history(batch, read_control(), time, time, "seq", "value", name=name)
        write_batch_once(rows, output_dir, batch_id)

    writer = data.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()
