"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_run_dir

#: Columns that identify a document inside an operator.
DOC_KEY = ["_id", "_hash"]

_NO_ID = -(1 << 62)


#: Texts differ much in length, so it is their bytes that bound the memory of a Python worker.
BATCH_BYTES = 8 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table ``<data_dir>/<table>.parquet``; the session then hands rows to Python in batches of ``BATCH_BYTES``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def keyed_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """``_id, _hash, doc_id, text`` and ``more`` of every document; a null text reads as empty.

    The key is the id together with a hash of id and text, so documents that share an id, or have
    none, stay apart.  Rows equal in both share a key; every operator gives them equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        F.coalesce(doc_id, F.lit(_NO_ID)).alias("_id"),
        F.xxhash64(doc_id, text).alias("_hash"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        *more,
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps start from the files, also after the loss of executors.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def in_groups(sizes: Iterable[int], limit: int) -> Iterator[range]:
    """Consecutive index ranges whose sizes sum to about ``limit`` at most."""
    start, total, i = 0, 0, -1
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield range(start, i)
            start, total = i, 0
        total += size
    if i >= start:
        yield range(start, i + 1)


def rows_with_keys(docs: DataFrame, keys: DataFrame, wanted: bool = True) -> DataFrame:
    """The rows of ``docs``, all columns, whose key is in ``keys`` (or is not, if not ``wanted``)."""
    rows = keyed_texts(docs, F.struct("*").alias("row")).select(*DOC_KEY, "row")
    return rows.join(keys.select(*DOC_KEY).hint("shuffle_hash"), DOC_KEY, "left_semi" if wanted else "left_anti").select("row.*")
