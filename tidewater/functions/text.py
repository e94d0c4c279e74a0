"""Text column expressions: line cleanup, single-space tokenizing, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions._cols import ColumnOrName, col


def strip_one_cr(line: ColumnOrName) -> Column:
    """Remove one trailing carriage return, as a line reader on LF would leave it."""
    s = col(line)
    return F.when(s.endswith("\r"), F.substring(s, F.lit(1), F.length(s) - F.lit(1))).otherwise(s)


def rtrim_spaces(line: ColumnOrName) -> Column:
    """Remove trailing U+0020 spaces only; tabs and other white space stay."""
    return F.regexp_replace(col(line), r" +\z", "")


def split_single_spaces(line: ColumnOrName) -> Column:
    """Split at every single U+0020 space after removing trailing spaces.

    Leading or doubled spaces give empty tokens ``''``.  An empty line gives
    ``['']`` and a line of spaces only gives ``[]``.  No case folding, trimming
    of punctuation or Unicode normalisation.
    """
    s = col(line)
    trimmed = rtrim_spaces(s)
    return F.when((F.length(trimmed) == 0) & (F.length(s) > 0), F.array().cast("array<string>"))\
        .otherwise(F.split(trimmed, " ", -1))


def first_token(line: ColumnOrName) -> Column:
    """Text before the first U+0020 space, or the whole line without one.

    A line that starts with a space, and an empty line, have key ``''``.
    """
    return F.substring_index(col(line), " ", 1)
