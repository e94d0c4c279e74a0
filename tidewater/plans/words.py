"""Word counts over text lines split on single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import split_single_spaces
from tidewater.operators import scan
from tidewater.session import use_utc
from tidewater.sources.tables import read_table


def tokenize(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(seq, pos, word, one)``: one row per token, 0-based position within its line."""
    return lines.select("seq", F.posexplode(split_single_spaces(value)).alias("pos", "word")).withColumn(
        "one", F.lit(1).cast("bigint")
    )


def word_totals(tokens: DataFrame) -> DataFrame:
    """``(word, cnt)``: occurrences per word.

    Partial counts are combined inside each task before the shuffle, so a
    very frequent word costs one row per task, not one per occurrence.
    """
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split text lines on single spaces into (word, 1) pairs with line and position."""
    use_utc(spark)
    return tokenize(read_table(spark, data_dir, "text_lines"))


def file_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs over all lines of the text file."""
    use_utc(spark)
    return word_totals(tokenize(read_table(spark, data_dir, "text_lines")))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the running count after each occurrence in file order ``(seq, pos)``."""
    use_utc(spark)
    lines = read_table(spark, data_dir, "text_lines")
    width = scan.scan_width(lines, "seq")
    tokens = tokenize(lines).drop("one")
    return scan.prefix_scan(
        tokens, ["seq", "pos"], {"cnt": scan.count()}, keys=["word"], chunk_by="seq", width=width
    ).select("seq", "pos", "word", "cnt")


# Expected-result SQL (DuckDB), used by the tests.

# Tokens of every line: trailing spaces removed, split at each single space.
TOKENIZE_LINES_SQL = r"""
with t as (
  select seq,
         case when rtrim(value, ' ') = '' and value <> '' then []::varchar[]
              else string_split(rtrim(value, ' '), ' ') end as toks
  from text_lines)
select seq, cast(unnest(range(len(toks))) as integer) as pos, unnest(toks) as word, cast(1 as bigint) as one
from t
"""

FILE_WORD_COUNT_SQL = f"select word, count(*) as cnt from ({TOKENIZE_LINES_SQL}) group by word"

RUNNING_WORD_COUNT_SQL = f"""
select seq, pos, word,
       count(*) over (partition by word order by seq, pos rows between unbounded preceding and current row) as cnt
from ({TOKENIZE_LINES_SQL})
"""
