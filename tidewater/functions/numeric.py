"""Integer column expressions with the semantics sensor jobs rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions._cols import ColumnOrName, col

# Text of a plain integer: optional sign, ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def signed_mod(value: ColumnOrName, n: int) -> Column:
    """Remainder with the sign of the dividend (``-7 % 3 == -1``), as in Java.

    Spark's ``%`` already keeps the dividend's sign; the name states the intent
    where a key is derived from it.
    """
    return col(value) % F.lit(n)


def floor_mod(value: ColumnOrName, n: int) -> Column:
    """Non-negative remainder in ``[0, n)``, for routing to ``n`` targets."""
    return F.pmod(col(value), F.lit(n))


def plus_one_wide(value: ColumnOrName) -> Column:
    """``value + 1`` computed in ``bigint`` so the int limit does not overflow."""
    return col(value).cast("bigint") + F.lit(1)


def in_half_open(value: ColumnOrName, low: int, high: int) -> Column:
    """``low <= value < high``; null stays null."""
    v = col(value)
    return (v >= F.lit(low)) & (v < F.lit(high))


def range_bucket(value: ColumnOrName, cuts: list[int], inclusive: bool = False) -> Column:
    """Index of the first cut point the value falls under, else ``len(cuts)``.

    ``inclusive=False`` tests ``value < cut`` and ``inclusive=True`` tests
    ``value <= cut``.  Nulls fall through to the last bucket, like the default
    branch of an if/else chain.
    """
    v = col(value)
    expr = None
    for i, cut in enumerate(cuts):
        cond = (v <= F.lit(cut)) if inclusive else (v < F.lit(cut))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(cuts))) if expr is not None else F.lit(0)


def parse_int_text(text: ColumnOrName) -> Column:
    """Strict text-to-int: optional sign and ASCII digits, within 32-bit range.

    Anything else (spaces, decimals, exponents, non-ASCII digits, overflow)
    gives null, so callers can quarantine it.
    """
    t = col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def int_text(value: ColumnOrName) -> Column:
    """Decimal text of an integer: leading minus for negatives, no padding."""
    return col(value).cast("string")
