"""Sketch-based aggregates for very high rates.

All of them are mergeable aggregate buffers, so Spark combines them per task
before the shuffle and the shuffle volume does not grow with the row rate.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions._cols import ColumnOrName, col

# HyperLogLog++ relative standard deviation: two deviations (4 %) stay under 5 %.
DISTINCT_RSD = 0.02
# Rank accuracy of percentile sketches: rank error at most 1 / accuracy of the group
# (0.1 %), ten times inside a 1 % requirement, with sketches a tenth the size of 10,000.
QUANTILE_ACCURACY = 1_000


def approx_distinct(
    df: DataFrame, group_by: Sequence[ColumnOrName], value: ColumnOrName, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Exact row count and estimated distinct ``value`` per group; the estimate never exceeds the rows."""
    rows = F.count(F.lit(1))
    est = F.approx_count_distinct(col(value), rsd)
    out = df.groupBy(*group_by).agg(rows.alias("rows"), est.alias("_tw_est"))
    return out.withColumn("sensors", F.least(F.col("_tw_est"), F.col("rows"))).drop("_tw_est")


def approx_quantiles(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group."""
    q = F.percentile_approx(col(value), list(probabilities), accuracy)
    out = df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("cnt"), q.alias("_tw_q"))
    for i, n in enumerate(names):
        out = out.withColumn(n, F.col("_tw_q")[i])
    return out.drop("_tw_q")
