"""Column helpers: ASCII whitespace stripping, leading integers, ASCII case folding and values computed once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing runs of ASCII whitespace: tab, LF, VT, FF, CR and space.
_EDGE_WS = r"^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$"

# An optional sign and ASCII digits, single underscores allowed between digits.
_LEADING_INT = r"^[+-]?[0-9]+(?:_[0-9]+)*"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def strip_ascii(c) -> Column:
    """Remove leading and trailing ASCII whitespace, CR included."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def leading_int(c) -> Column:
    """Read the integer at the start of a string: sign and digits, else 0.

    ``12abc`` gives 12; ``abc``, ``+``, an empty string and full-width digits give 0.
    A value beyond 64 bits also gives 0.
    """
    digits = F.regexp_replace(F.regexp_extract(col_of(c), _LEADING_INT, 0), "_", "")
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    return F.translate(col_of(c), _UPPER, _LOWER)


def utf8_length(c) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(col_of(c)).cast("bigint")
