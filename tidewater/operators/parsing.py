"""Strict parsing of ``id,ts,vc`` sensor lines as staged projections.

The same rules as ``tidewater.functions.parse_sensor_line``, laid out as
successive projections: split once, extract each field once, convert once.
Spark keeps projections apart when merging them would evaluate an expensive
expression (a split or a regular expression) several times, so every line is
split and matched exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.readings import SENSOR_FIELD
from tidewater.functions.text import strip_one_cr


def parse_sensor_lines(df: DataFrame, value: str = "value", ts_unit_ms: int = 1000, positions=(0, 1, 2)) -> DataFrame:
    """Add ``ok, id, ts_ms, vc`` to ``df`` (fields null unless ``ok``); other columns are kept."""
    keep = [F.col(c) for c in df.columns]
    line = strip_one_cr(value)
    # only lines with exactly two commas can split into three fields; others are not split at all
    commas = F.length(line) - F.length(F.translate(line, ",", ""))
    shaped = df.select(*keep, line.alias("_tw_line"), (commas == F.lit(2)).alias("_tw_shape")).select(
        *keep, "_tw_shape", F.when(F.col("_tw_shape"), F.split("_tw_line", ",", -1)).alias("_tw_parts")
    )
    # the field patterns run only on lines of the right shape (junk lines can be long)
    fields = shaped.select(
        *keep,
        "_tw_shape",
        *[
            F.when(F.col("_tw_shape"), F.regexp_extract(F.get("_tw_parts", p), SENSOR_FIELD, 1)).alias(f"_tw_f{i}")
            for i, p in enumerate(positions)
        ],
    )
    typed = fields.select(
        *keep,
        "_tw_shape",
        F.when(F.length("_tw_f0") > 0, F.col("_tw_f0")).try_cast("int").alias("_tw_id"),
        F.try_multiply(
            F.when(F.length("_tw_f1") > 0, F.col("_tw_f1")).try_cast("bigint"), F.lit(ts_unit_ms).cast("bigint")
        ).alias("_tw_ts"),
        F.when(F.length("_tw_f2") > 0, F.col("_tw_f2")).try_cast("int").alias("_tw_vc"),
    )
    ok = F.coalesce(
        F.col("_tw_shape") & F.col("_tw_id").isNotNull() & F.col("_tw_ts").isNotNull() & F.col("_tw_vc").isNotNull(),
        F.lit(False),
    )
    flagged = typed.select(*keep, "_tw_id", "_tw_ts", "_tw_vc", ok.alias("ok"))
    result = F.struct(
        F.col("ok").alias("ok"),
        F.when(F.col("ok"), F.col("_tw_id")).alias("id"),
        F.when(F.col("ok"), F.col("_tw_ts")).alias("ts_ms"),
        F.when(F.col("ok"), F.col("_tw_vc")).alias("vc"),
    )
    # The result leaves through a one-row generator: a later filter on ``ok``
    # (or on the typed fields) stays above it instead of being pushed below the
    # projections, where it would repeat the split and the matches.
    return flagged.select(*keep, F.inline(F.array(result)))
