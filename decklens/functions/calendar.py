"""Calendar labels of dates: day, Sunday-to-Saturday week, month and quarter ("season").

Week numbers follow ``%U``: weeks start on Sunday and the days before a year's first
Sunday are week 00. A week is labelled by the year and ``%U`` number of its Saturday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from decklens.functions.text import col_of

GRAINS = ["day", "week", "month", "season"]


def week_number(d) -> Column:
    """``%U`` week of the year (0-53) of a date."""
    d = col_of(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def week_end(d) -> Column:
    """The Saturday closing the week of ``d``."""
    d = col_of(d)
    return F.date_add(d, 7 - F.dayofweek(d))


def quarter_end(d) -> Column:
    d = col_of(d)
    return F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)


def day_label(d) -> Column:
    d = col_of(d)
    return F.concat_ws("_", F.lit("Day"), F.year(d).cast("string"), F.month(d).cast("string"),
                       F.dayofmonth(d).cast("string"))


def week_label(d) -> Column:
    sat = week_end(d)
    return F.concat_ws("_", F.lit("Week"), F.year(sat).cast("string"), two_digits(week_number(sat)))


def month_label(d) -> Column:
    d = col_of(d)
    return F.concat_ws("_", F.lit("Month"), F.year(d).cast("string"), F.month(d).cast("string"))


def season_label(d) -> Column:
    d = col_of(d)
    return F.concat_ws("_", F.lit("Season"), F.year(d).cast("string"), F.quarter(d).cast("string"))


def period_entries(d) -> Column:
    """``array<struct<grain, label, period_end>>`` of the four periods containing ``d``."""
    d = col_of(d)
    return F.array(
        F.struct(F.lit("day").alias("grain"), day_label(d).alias("label"), d.alias("period_end")),
        F.struct(F.lit("week").alias("grain"), week_label(d).alias("label"), week_end(d).alias("period_end")),
        F.struct(F.lit("month").alias("grain"), month_label(d).alias("label"), F.last_day(d).alias("period_end")),
        F.struct(F.lit("season").alias("grain"), season_label(d).alias("label"), quarter_end(d).alias("period_end")))


def day_caption(d) -> Column:
    return F.date_format(col_of(d), "yyyy-MM-dd")


def week_caption(d) -> Column:
    d = col_of(d)
    return F.concat(F.year(d).cast("string"), F.lit("-"), two_digits(week_number(d)))
