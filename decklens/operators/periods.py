"""Rollups of the daily tables over trailing, seasonal, arbitrary and calendar periods.

A rollup is described by a small table of windows ``(as_of, period, period_days, lo, hi)``
covering the days ``lo < day <= hi``. The windows are expanded into their days (at most
92 per window) and equi-joined to the daily table on ``day``: the window side is small
unless the parameters span decades, so it is broadcast after a check of its size, and the daily table is
scanned once with a literal day range that prunes partitions and row groups. The sum
after the join is a partial-then-final hash aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.config import PERIOD_DAYS, TRAILING_PERIODS
from decklens.operators.usage import sum_measures
from decklens.schemas import MEASURES
from decklens.session import broadcast_if_small, cut_lineage

ROLLUP_KEY = ["card_id", "category", "source"]
PERIOD_COLUMNS = ["as_of", "period", "period_days", "card_id", "category", "source"] + MEASURES

# Longest window: a full quarter.
MAX_WINDOW_DAYS = 92


def to_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def quarter_start(day) -> Column:
    """First day of the calendar quarter of a date column."""
    return F.trunc(day, "quarter")


def window_bounds(as_of: Column, period: str, include_season_start: bool = False) -> tuple[Column, Column]:
    """``(lo, hi)`` of a period ending at ``as_of``: days ``lo < day <= hi``. The season
    starts after the first day of the quarter, unless ``include_season_start``."""
    if period == "season":
        return F.date_sub(quarter_start(as_of), int(include_season_start)), as_of
    return F.date_sub(as_of, PERIOD_DAYS[period]), as_of


def windows_for_dates(as_of_dates: DataFrame, periods, include_season_start: bool = False) -> DataFrame:
    """Windows of ``periods`` for every ``as_of`` row of a DataFrame."""
    parts = []
    for period in periods:
        lo, hi = window_bounds(F.col("as_of"), period, include_season_start)
        parts.append(as_of_dates.select(
            "as_of", F.lit(period).alias("period"), F.lit(PERIOD_DAYS[period]).alias("period_days"),
            lo.alias("lo"), hi.alias("hi")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def date_range_frame(spark: SparkSession, first, last) -> DataFrame:
    """One row per date ``first..last`` inclusive, as column ``as_of``."""
    first, last = to_date(first), to_date(last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("as_of"))


def window_days(windows: DataFrame) -> DataFrame:
    """Expand windows into one row per covered day (empty windows give none)."""
    nonempty = windows.filter(F.col("lo") < F.col("hi"))
    return nonempty.select(
        "as_of", "period", "period_days",
        F.explode(F.sequence(F.date_add("lo", 1), F.col("hi"))).alias("day"))


def rollup(daily: DataFrame, windows: DataFrame, key=ROLLUP_KEY, measures=MEASURES,
           day_range: tuple | None = None, only: Column | None = None) -> DataFrame:
    """Sum ``measures`` of ``daily`` over each window, by ``key``.

    ``day_range`` = ``(lo, hi)`` literal bounds of all windows, when known, restricts the
    daily scan before the join. ``only`` is a condition on the columns of both, for windows that
    leave out some rows of their days.
    """
    if day_range is not None:
        lo, hi = day_range
        daily = daily.filter((F.col("day") > F.lit(to_date(lo))) & (F.col("day") <= F.lit(to_date(hi))))
    joined = daily.join(broadcast_if_small(window_days(windows)), "day")
    return ((joined if only is None else joined.filter(only))
            .groupBy("as_of", "period", "period_days", *key)
            .agg(*sum_measures(measures)))


def rollup_many(daily: DataFrame, windows: DataFrame, cell=(), key=ROLLUP_KEY, measures=MEASURES) -> DataFrame:
    """As ``rollup``, for many or long windows: ``windows`` (as_of, period, *cell, lo, hi) of each cell of ``daily``.

    The dates on which windows begin or end cut the days into spans. Daily rows are summed up once per span and key, and
    these sums once more into running totals, so that each window is the difference of two of them. The cost grows with
    the number of windows, not with their lengths.
    """
    cell, key = list(cell), list(key)
    windows = cut_lineage(windows.filter("lo < hi"))
    in_cell = Window.partitionBy(*(cell or [F.lit(0)]))  # as many rows as dates and cells that the windows name
    edges = cut_lineage(windows.select(*cell, F.explode(F.array("lo", "hi")).alias("edge")).distinct()
                        .withColumn("nth", F.row_number().over(in_cell.orderBy("edge")))
                        .withColumn("edge_before", F.lag("edge").over(in_cell.orderBy("edge")))
                        .withColumn("last", F.count(F.lit(1)).over(in_cell).cast("int")))
    days = (edges.filter("edge_before IS NOT NULL")
            .select(*cell, "nth", "last", F.explode(F.sequence(F.date_add("edge_before", 1), F.col("edge"))).alias("day")))
    sums = (daily.join(broadcast_if_small(days), ["day", *cell]).groupBy(*cell, *key, "nth", "last")
            .agg(*sum_measures(measures)))
    own = Window.partitionBy(*cell, *key).orderBy("nth")
    totals = (sums.select(*cell, *key, "nth", F.coalesce(F.lead("nth").over(own) - 1, "last").alias("until"),
                          *[F.sum(m).over(own).alias(m) for m in measures])
              .withColumn("at", F.explode(F.sequence("nth", "until"))))
    numbers = edges.select(*cell, "edge", "nth")
    ends = F.array(F.struct(F.col("through").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("after").alias("at"), F.lit(-1).alias("sign")))
    signed = (windows.join(numbers.withColumnsRenamed({"edge": "lo", "nth": "after"}), [*cell, "lo"])
              .join(numbers.withColumnsRenamed({"edge": "hi", "nth": "through"}), [*cell, "hi"])
              .select("as_of", "period", *cell, "after", "through", F.inline(ends)))
    # A key without rows in a window has the same total at both ends. Such pairs are left out before the sum, which
    # would otherwise hold every key of a cell for each of its windows.
    has_rows = (F.col("nth") > F.col("after")) | (F.col("until") < F.col("through"))
    # The totals are dealt by cell and key already, so this sum needs no shuffle of its own.
    return (totals.join(broadcast_if_small(signed), [*cell, "at"]).filter(has_rows).groupBy("as_of", "period", *cell, *key)
            .agg(*[F.sum(F.col("sign") * F.col(m)).cast("bigint").alias(m) for m in measures]))


def _as_of_frame(spark: SparkSession, as_of) -> DataFrame:
    return spark.range(1).select(F.lit(to_date(as_of)).alias("as_of"))


def _single_day_range(as_of, periods) -> tuple:
    as_of = to_date(as_of)
    longest = max(MAX_WINDOW_DAYS if p == "season" else PERIOD_DAYS[p] for p in periods)
    return as_of - dt.timedelta(days=longest), as_of


def periods_card_usage(daily: DataFrame, as_of, periods, include_season_start: bool = False) -> DataFrame:
    spark = daily.sparkSession
    windows = windows_for_dates(_as_of_frame(spark, as_of), periods, include_season_start)
    return rollup(daily, windows, day_range=_single_day_range(as_of, periods)).select(*PERIOD_COLUMNS)


def trailing_card_usage(daily: DataFrame, as_of) -> DataFrame:
    """Sums over the trailing 7, 15 and 30 days ending at ``as_of``."""
    return periods_card_usage(daily, as_of, TRAILING_PERIODS)


def season_card_usage(daily: DataFrame, as_of, include_season_start: bool = False) -> DataFrame:
    """Sums over the quarter to date, excluding the quarter's first day unless ``include_season_start``."""
    return periods_card_usage(daily, as_of, ["season"], include_season_start)


def range_card_usage(daily: DataFrame, start, end) -> DataFrame:
    """Sums over ``start < day <= end`` by card, category and source."""
    start, end = to_date(start), to_date(end)
    return (daily.filter((F.col("day") > F.lit(start)) & (F.col("day") <= F.lit(end)))
            .groupBy(*ROLLUP_KEY).agg(*sum_measures())
            .select(*ROLLUP_KEY, *MEASURES))


def backfill_card_usage(daily: DataFrame, first, last, periods=("week", "halfmonth", "month", "season")) -> DataFrame:
    """Trailing and season rollups for every ``as_of`` in ``first..last``."""
    spark = daily.sparkSession
    first, last = to_date(first), to_date(last)
    windows = windows_for_dates(date_range_frame(spark, first, last), periods)
    lo = first - dt.timedelta(days=MAX_WINDOW_DAYS)
    recent = daily.filter((F.col("day") > F.lit(lo)) & (F.col("day") <= F.lit(last)))
    lengths = windows.select("period", "period_days").distinct()  # one row per period
    return rollup_many(recent, windows).join(F.broadcast(lengths), "period").select(*PERIOD_COLUMNS)


def period_deck_counts(counts: DataFrame, as_of, periods=("day", "week", "halfmonth", "month", "season"),
                       key=("source",)) -> DataFrame:
    """Daily deck counts rolled up per ``key`` over each period ending at ``as_of``."""
    spark = counts.sparkSession
    windows = windows_for_dates(_as_of_frame(spark, as_of), periods)
    out = rollup(counts, windows, key=key, measures=["deck_count"],
                 day_range=_single_day_range(as_of, periods))
    return (out.filter(F.col("deck_count") > 0)
            .select("as_of", "period", "period_days", *key, "deck_count"))
