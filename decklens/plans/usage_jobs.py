"""Jobs from decks to daily usage, rollups and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.config import DEFAULT_TOP_N
from decklens.operators import catalog, periods, ranking, trends, turning_points, usage
from decklens.plans.inputs import DEFAULT_AS_OF, Inputs, utc_micros
from decklens.sources import submissions as subs


def canonical_card_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id each catalog card's usage is counted under."""
    return catalog.canonical_card_ids(Inputs(spark, data_dir).datas)


def daily_card_usage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Usage measures by canonical card, category, play mode and day. ``options`` are those of ``Inputs``."""
    return Inputs(spark, data_dir, **options).daily


def daily_deck_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Decks per play mode and day. ``options`` are those of ``Inputs``."""
    return Inputs(spark, data_dir, **options).deck_counts


def report_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage restricted to the published play modes and categories."""
    return usage.report_scope(Inputs(spark, data_dir).daily)


def trailing_card_usage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usage over the trailing 7, 15 and 30 days ending at ``as_of``."""
    return periods.trailing_card_usage(Inputs(spark, data_dir).daily, as_of)


def season_card_usage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, include_season_start: bool = False) -> DataFrame:
    """Usage over the quarter to ``as_of``, its first day excluded unless ``include_season_start``."""
    return periods.season_card_usage(Inputs(spark, data_dir).daily, as_of, include_season_start)


def range_card_usage(spark: SparkSession, data_dir: str, start="2024-02-28", end="2024-03-31") -> DataFrame:
    """Usage over ``start < day <= end``."""
    return periods.range_card_usage(Inputs(spark, data_dir).daily, start, end)


def period_deck_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deck counts per play mode over the day, week, halfmonth, month and season."""
    return periods.period_deck_counts(Inputs(spark, data_dir).deck_counts, as_of)


def top_cards(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = DEFAULT_TOP_N,
              include_season_start: bool = False, **options) -> DataFrame:
    """The ``n`` most played cards per period, play mode and category on ``as_of``. ``options`` are those of ``Inputs``."""
    return ranking.top_cards(Inputs(spark, data_dir, **options).daily, as_of, n, include_season_start)


def enrich_leaderboard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = DEFAULT_TOP_N,
                       attributes=ranking.ENRICH_ATTRIBUTES) -> DataFrame:
    """Leaderboard rows with the configured catalog attributes appended."""
    inp = Inputs(spark, data_dir)
    top = ranking.top_cards(inp.daily, as_of, n)
    return ranking.enrich_leaderboard(top, inp.datas, inp.texts, attributes)


def leaderboard_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Every published cell with its ranked, named cards."""
    enriched = enrich_leaderboard(spark, data_dir, as_of, n)
    return ranking.leaderboard_summary(enriched, as_of)


def deck_count_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deck counts per period and published play mode, zero-filled."""
    counts = periods.period_deck_counts(Inputs(spark, data_dir).deck_counts, as_of)
    return ranking.deck_count_summary(counts, as_of)


def whole_deck_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and canonical card, the measures over whole decks (3+ copies as three)."""
    inp = Inputs(spark, data_dir)
    return usage.whole_deck_usage(inp.parsed, inp.lookup)


def combine_usage_tables(spark: SparkSession, data_dir: str, split_at="2024-03-01T00:00:00") -> DataFrame:
    """Daily usage of submissions received before ``split_at`` (UTC) combined with that of
    the rest: keys unioned, all five measures added."""
    inp = Inputs(spark, data_dir)
    cut = utc_micros(split_at)
    arrival = F.unix_micros("received_at")
    a = usage.daily_card_usage(subs.parsed_decks(inp.submissions.filter(arrival < cut)), inp.lookup)
    b = usage.daily_card_usage(subs.parsed_decks(inp.submissions.filter(arrival >= cut)), inp.lookup)
    return usage.combine_usage_tables(a, b)


def card_trends(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rising and falling cards: each trailing period against the one before it."""
    inp = Inputs(spark, data_dir)
    return trends.card_trends(inp.daily, inp.deck_counts, as_of)


def usage_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which each card's play rate moved to a new level, as stretches of constant rate."""
    inp = Inputs(spark, data_dir)
    return turning_points.usage_turning_points(inp.parsed, inp.lookup)
