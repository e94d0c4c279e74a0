"""Idempotent load of raw sensor lines into a typed readings table.

Each micro-batch (or a one-off batch) is parsed; valid lines go to the target
table and invalid ones to a quarantine table, both keyed by ``seq``.  Before
appending, rows whose ``seq`` is already present are removed with an anti
join, so a line delivered again -- in a replayed micro-batch, a restarted
job, or a second load of the same file -- is loaded once.

Both tables are partitioned by ``seq_block = seq div 2^20``.  A batch reads
back only the blocks its own ``seq`` range touches (partition pruning on
literal bounds), so the duplicate check stays cheap as the table grows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.lines import parse_lines, quarantined, valid_readings
from tidewater.sinks.files import is_missing

BLOCK_BITS = 20
TARGET_SCHEMA = "seq bigint, id int, ts_ms bigint, vc int, seq_block bigint"
QUARANTINE_SCHEMA = "seq bigint, raw string, seq_block bigint"


def _block(seq: str = "seq"):
    return F.shiftright(F.col(seq), BLOCK_BITS)


def _existing(spark: SparkSession, path: str, schema: str, lo: int, hi: int) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    return df.where(F.col("seq_block").between(lo, hi)).select("seq")


def _append_new(rows: DataFrame, path: str, schema: str, lo: int, hi: int) -> None:
    rows = rows.dropDuplicates(["seq"]).withColumn("seq_block", _block())
    have = _existing(rows.sparkSession, path, schema, lo, hi)
    if have is not None:
        rows = rows.join(have, "seq", "left_anti")
    # a block holds at most 2^20 lines: one task and one file each
    rows.repartition("seq_block").write.mode("append").partitionBy("seq_block").parquet(path)


def append_new(rows: DataFrame, path: str, schema: str) -> None:
    """Append the rows whose ``seq`` the table at ``path`` doesn't hold yet; ``schema`` ends with ``seq_block bigint``."""
    bounds = rows.agg(F.min(_block()).alias("lo"), F.max(_block()).alias("hi")).first()
    if bounds["lo"] is not None:
        _append_new(rows, path, schema, int(bounds["lo"]), int(bounds["hi"]))


def load_lines(lines: DataFrame, target_dir: str, quarantine_dir: str) -> None:
    """Load ``(seq, value)`` lines: valid ones into the target, invalid ones into quarantine."""
    bounds = lines.agg(F.min(_block()).alias("lo"), F.max(_block()).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    parsed = parse_lines(lines).persist()
    try:
        _append_new(valid_readings(parsed), target_dir, TARGET_SCHEMA, lo, hi)
        _append_new(quarantined(parsed), quarantine_dir, QUARANTINE_SCHEMA, lo, hi)
    finally:
        parsed.unpersist()


def start_ingest(
    lines: DataFrame,
    target_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int = 5,
) -> StreamingQuery:
    """Start the streaming load; the checkpoint lets it resume after a stop."""

    def each(batch: DataFrame, batch_id: int) -> None:
        load_lines(batch, target_dir, quarantine_dir)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def read_loaded(spark: SparkSession, target_dir: str) -> DataFrame:
    """The typed readings table: ``(seq, id, ts_ms, vc)``."""
    return spark.read.schema(TARGET_SCHEMA).parquet(target_dir).select("seq", "id", "ts_ms", "vc")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The quarantine table: ``(seq, raw)`` of every line that did not parse."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_dir).select("seq", "raw")
