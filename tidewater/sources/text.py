"""Text sources: a file read once, and a watched folder read as a stream."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

# Lines end at LF only, so a carriage return that belongs to a line's own text
# (for example a record sent as "1,2,3\r") is kept as part of that line.
LINE_SEP = "\n"


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file (or a folder of part files) once: one row per line, column ``value``."""
    return spark.read.option("lineSep", LINE_SEP).option("wholetext", "false").text(path)


def read_line_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: Optional[int] = None,
) -> DataFrame:
    """Unbounded stream of lines from files appearing in ``folder``.

    Replaces a socket source: files are durable and replayable, and the file
    source logs processed file names in the checkpoint, so a restarted query
    does not read a file twice.  Several files are read in parallel.  By
    default a micro-batch takes every new file; ``max_files_per_trigger``
    bounds it.
    """
    reader = spark.readStream.option("lineSep", LINE_SEP)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(folder)
