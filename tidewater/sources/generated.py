"""Generated sources: index sequences and the readings derived from them.

Used to drive jobs without external inputs (load tests, demos).  Every value
is a pure function of the row index, so a replayed micro-batch regenerates
exactly the same rows.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence(spark: SparkSession, n: int, partitions: Optional[int] = None) -> DataFrame:
    """Bounded index stream ``0 .. n-1`` as column ``n``, split over ``partitions`` tasks."""
    return spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "n")


def rate_sequence(spark: SparkSession, rows_per_second: int, partitions: Optional[int] = None) -> DataFrame:
    """Unbounded, throttled index stream (column ``n``) with its generation time."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load().select(F.col("value").alias("n"), F.col("timestamp").alias("generated_at"))


def prefixed(index: DataFrame, prefix: str, name: str = "value") -> DataFrame:
    """Each index as text with a fixed prefix, e.g. ``Number:7``."""
    return index.select(F.concat(F.lit(prefix), F.col("n").cast("string")).alias(name))


def ramp_readings(index: DataFrame) -> DataFrame:
    """Readings ``(n+1, (n+1) * 1000, n+1)``: one sensor per index, one second apart."""
    k = F.col("n") + F.lit(1)
    return index.select(k.cast("int").alias("id"), (k * F.lit(1000)).alias("ts"), k.cast("int").alias("vc"))


def cycling_readings(index: DataFrame, sensors: int = 10, levels: int = 10, base: int = 100, seed: int = 0) -> DataFrame:
    """Readings ``(n % sensors, n, base + h(n) % levels)`` with a seeded hash ``h``.

    Where a generator would draw a random level, the level here is a hash of
    the index and a seed, so replays agree.
    """
    n = F.col("n")
    level = F.lit(base) + F.pmod(F.xxhash64(n, F.lit(seed)), F.lit(levels))
    return index.select((n % sensors).cast("int").alias("id"), n.alias("ts"), level.cast("int").alias("vc"))
