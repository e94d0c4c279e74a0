"""Stream enrichment: latest value per key, and broadcast control history."""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions._cols import ColumnOrName, col
from tidewater.operators import scan

def join_latest_value(
    df: DataFrame,
    key: str,
    is_update: ColumnOrName,
    value: ColumnOrName,
    order: Sequence[ColumnOrName],
    latest: str = "latest",
    chunk_by: Optional[ColumnOrName] = None,
    width: Optional[int] = None,
) -> DataFrame:
    """As-of outer join of probes to the latest earlier update of the same key.

    ``df`` holds both inputs interleaved in one arrival order.  Update rows
    replace the key's stored value and emit nothing; each probe row is kept
    once with ``latest`` = the value of the last update before it, or null.
    The per-key running "last non-null" is computed with the chunked ordered
    scan, so a hot key does not serialise the job.
    """
    upd = col(is_update)
    tagged = df.withColumn("_tw_upd", upd)
    out = scan.prefix_scan(
        tagged,
        order,
        {latest: scan.last_non_null(F.when(F.col("_tw_upd"), col(value)))},
        keys=[key],
        chunk_by=chunk_by,
        width=width,
        inclusive=False,
    )
    return out.where(~F.col("_tw_upd")).drop("_tw_upd")


def join_broadcast_history(
    data: DataFrame,
    control: DataFrame,
    data_time: str,
    control_time: str,
    control_seq: str,
    control_value: str,
    name: str = "thresholds",
) -> DataFrame:
    """Attach to each data row all control values that arrived before it, in order.

    Both inputs are ordered together by time; on equal time control comes first.  Values are kept as
    they are, nulls and repeats included; rows before the first control value, and rows without a
    time, get null.  Control rows without a time reach no row.  The history is a chunked ordered scan
    over both inputs that gathers control rows only, so the plan is the same for every control size.
    """
    no_history = F.lit(None).cast("array<string>")
    rows = data.where(F.col(data_time).isNotNull()).select(
        F.struct("*").alias("_tw_row"),
        F.col(data_time).alias("_tw_t"),
        F.lit(1).alias("_tw_side"),
        F.lit(None).cast("bigint").alias("_tw_cseq"),
        F.lit(None).cast("struct<v:string>").alias("_tw_cval"),
    )
    values = control.where(F.col(control_time).isNotNull()).select(
        F.lit(None).cast(rows.schema["_tw_row"].dataType).alias("_tw_row"),
        F.col(control_time).alias("_tw_t"),
        F.lit(0).alias("_tw_side"),
        F.col(control_seq).cast("bigint").alias("_tw_cseq"),
        F.struct(F.col(control_value).cast("string").alias("v")).alias("_tw_cval"),
    )
    seen = scan.prefix_scan(
        rows.unionByName(values),
        ["_tw_t", "_tw_side", "_tw_cseq"],
        {"_tw_hist": scan.collect_present("_tw_cval")},
        chunk_by="_tw_t",
    )
    history = F.when(F.size("_tw_hist") > 0, F.transform("_tw_hist", lambda x: x["v"])).otherwise(no_history)
    timed = seen.where("_tw_side = 1").select("_tw_row.*", history.alias(name))
    return timed.unionByName(data.where(F.col(data_time).isNull()).withColumn(name, no_history))
