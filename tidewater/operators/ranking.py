"""Top-N per group."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions._cols import ColumnOrName


def top_n(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[Column],
    n: int,
    rank: str = "rnk",
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order_by``, numbered 1..n.

    ``order_by`` must make the order total (add a tie-breaker), so ranks do not
    depend on arrival order.  Spark plans ``row_number() <= n`` with a
    group limit before the shuffle, so each task ships at most ``n`` rows per
    group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(n))
