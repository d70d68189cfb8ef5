"""Normalisation of raw play-mode, category and period labels onto the fixed enums.

Matching is exact: case and surrounding spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from decklens.config import CATEGORIES, PERIOD_DAYS, SOURCE_LABELS
from decklens.functions.text import col_of


def _lookup(c: Column, mapping: dict, default: str) -> Column:
    out = F.lit(default)
    for raw, value in reversed(list(mapping.items())):
        out = F.when(c == raw, F.lit(value)).otherwise(out)
    return out


def normalize_source(c) -> Column:
    """athletic; entertain/entertainment; handWritten/handwritten; else unknown."""
    return _lookup(col_of(c), SOURCE_LABELS, "unknown")


def normalize_category(c) -> Column:
    """monster, spell, trap, side, ex map to themselves; anything else is unknown."""
    known = [x for x in CATEGORIES if x != "unknown"]
    return _lookup(col_of(c), {k: k for k in known}, "unknown")


def normalize_period(c) -> Column:
    """day, week, halfmonth, month, season map to themselves; anything else is day."""
    return _lookup(col_of(c), {k: k for k in PERIOD_DAYS}, "day")


def period_days(period) -> Column:
    """Length in days of a normalized period; 0 for the season."""
    return _lookup(col_of(period), {k: str(v) for k, v in PERIOD_DAYS.items()}, "1").cast("int")
