"""Text helpers: trimming, code prefixes, null-like tokens, file names and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logis.functions._util import as_col

# Cell values that pandas' CSV reader turns into missing values by default (pandas 2.x),
# listed as text exactly as they must appear in a cell.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def strip_text(c) -> Column:
    """Cast to text and strip leading and trailing Unicode white space (no-break space too)."""
    return F.regexp_replace(as_col(c).cast("string"), r"(?U)^\s+|\s+$", "")


def code_prefix(c, n: int = 5) -> Column:
    """The first ``n`` characters of a code; shorter values are unchanged."""
    return F.substring(as_col(c), 1, n)


def is_null_token(c) -> Column:
    """True when a non-null cell is exactly one of the null-like tokens."""
    return as_col(c).isin(NULL_TOKENS)


# The Unicode White_Space characters (tab to carriage return, space, next line, no-break space,
# ogham space, the en quad to hair space range, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def is_blank(c) -> Column:
    """True when a non-empty cell holds only white space, no-break space included."""
    c = as_col(c)
    return (F.length(c) > 0) & (F.translate(c, WHITE_SPACE, "") == "")


def file_name(path) -> Column:
    """Last segment of a slash-separated path."""
    return F.regexp_extract(as_col(path), r"([^/]*)$", 1)


def year_from_file_name(path) -> Column:
    """Integer formed by the digits right after the last underscore of the file name.

    ``bronze/dvf/lot_007/dvf_paris_2023.csv.gz`` gives 2023; null when there are none.
    """
    digits = F.regexp_extract(as_col(path), r"_(\d+)[^_/]*$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def year_of_date(c) -> Column:
    """Year of a ``YYYY-MM-DD`` text date, null for any other text."""
    c = as_col(c)
    return F.when(c.rlike(DATE_PATTERN), F.substring(c, 1, 4).try_cast("int"))


def month_of_date(c) -> Column:
    """``YYYY-MM`` of a ``YYYY-MM-DD`` text date, null for any other text."""
    c = as_col(c)
    return F.when(c.rlike(DATE_PATTERN), F.substring(c, 1, 7))


def calendar_date(c) -> Column:
    """The date of a ``YYYY-MM-DD`` text, null for any other text and for days that do not exist."""
    c = as_col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def quarter_of_date(c) -> Column:
    """``YYYY-Qn`` of a ``YYYY-MM-DD`` calendar date, null for any other text."""
    day = calendar_date(c)
    return F.concat(F.substring(as_col(c), 1, 4), F.lit("-Q"), F.quarter(day).cast("string"))
