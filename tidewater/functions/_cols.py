"""Shared helper: accept a column name or a Column wherever a column is expected."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def col(c: ColumnOrName) -> Column:
    """The Column for a name, or the Column itself."""
    return F.col(c) if isinstance(c, str) else c
