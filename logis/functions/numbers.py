"""Strict number parsing of text cells.

Raw exports hold numbers as text, sometimes with a decimal comma. A bare cast is too lenient
(Spark reads ``1d`` as 1 and ``0x1p3`` as 8, and ``nan`` as a NaN that passes ``> 0``), so a
value is only parsed when the whole cell is a plain decimal number, optionally padded with
white space. Anything else becomes null rather than raising, whatever the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logis.functions._util import as_col

# A plain decimal number: optional sign, digits with an optional point (or a leading point),
# optional exponent, optional surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Characters a plain decimal number can hold: digits, sign, point, exponent, ASCII white space.
_NUMBER_CHARS = "0123456789+-.eE \t\n\u000b\f\r"


def to_number(c) -> Column:
    """Text to double when the cell is a plain decimal number (``NUMBER_PATTERN``), else null.

    A cell made only of number characters parses exactly when it matches the pattern (the
    cast rejects everything else, such as ``1e`` or ``1.2.3``), and ``nan``, ``inf``, hex
    and type suffixes never get that far. This avoids a regular expression per cell, which
    matters because filters repeat the parse of the columns they test.
    """
    c = as_col(c)
    plain = (F.length(c) > 0) & (F.translate(c, _NUMBER_CHARS, "") == "")
    return F.when(plain, c.try_cast("double"))


def to_number_comma(c) -> Column:
    """Like ``to_number`` after replacing every comma by a point (``12,5`` -> 12.5)."""
    return to_number(F.translate(as_col(c), ",", "."))


def integral(x, type_name: str) -> Column:
    """A parsed double as an integer type when it is integral and in range, else null."""
    x = as_col(x)
    return F.when(x % 1 == 0, x.try_cast(type_name))


def to_int(c, comma: bool = False) -> Column:
    """Text to int when it parses as an integral number (``2021.0`` -> 2021, ``2.5`` -> null)."""
    return integral(to_number_comma(c) if comma else to_number(c), "int")


def to_long(c, comma: bool = False) -> Column:
    """Text to bigint when it parses as an integral number."""
    return integral(to_number_comma(c) if comma else to_number(c), "bigint")
