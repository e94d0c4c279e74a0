"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept: texts of poor quality go, then lines that many documents
share, near duplicates but one of each class, and documents with benchmark items.  The last stage
packs the tokens of what remains.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import common, decontaminate, line_dedup, near_dedup, packing, perplexity


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for their language."""
    trusted = common.read(spark, sf_dir, "labels").where("quality = 1")
    return common.rows_with_keys(docs, perplexity.judge_quality(docs, trusted).where("not rejected"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that many share; ``n_chars`` counts the remaining text."""
    kept = line_dedup.drop_shared_lines(docs, carry=[c for c in docs.columns if c not in ("text", "n_chars")])
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    stays = common.stored(near_dedup.near_duplicate_classes(docs).where("stays"), "stays")
    kept = common.rows_with_keys(docs, stays)
    repeated = stays.groupBy(*common.DOC_KEY).count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontaminate.find_items(docs, common.read(spark, sf_dir, "benchmark"))
    return common.rows_with_keys(docs, common.stored(found, "benchmark-hits"), wanted=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality", drop_poor_texts),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again by the next."""
    docs = common.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = common.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
