"""Daily usage and deck counts.

The daily card-usage table is bounded by cards x categories x play modes x days however
many decks arrive: ingest is the only stage that grows with the input. Popular cards
are hot keys, but each sum runs as a partial aggregate on the map side first, so a hot
key sends one row per map task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.config import REPORT_CATEGORIES, REPORT_SOURCES
from decklens.operators.decks import classified_copies, deck_card_copies, usage_measures
from decklens.schemas import MEASURES

DAILY_KEY = ["card_id", "category", "day", "source"]
DAILY_COLUMNS = DAILY_KEY + MEASURES


def measure_sums(copies_col: str = "copies", clamp: bool = False, first=None) -> list:
    """Aggregates summing the five measures of per-deck copies. Rows that are not ``first``
    hold one more copy each of a card counted already."""
    c = F.col(copies_col)
    first = F.lit(True) if first is None else F.col(first)
    three = (c >= 3) if clamp else (c == 3)
    return [F.count_if(first).alias("frequency"), F.sum(c).cast("bigint").alias("numbers"),
            F.count_if(first & (c == 1)).alias("put_one"), F.count_if(c == 2).alias("put_two"),
            F.count_if(three).alias("put_three")]


def sum_measures(cols=MEASURES) -> list:
    return [F.sum(m).cast("bigint").alias(m) for m in cols]


def daily_card_usage(decks: DataFrame, lookup: DataFrame, split_extra: bool = True, fold_aliases: str = "after") -> DataFrame:
    """Usage measures summed by canonical card, category, play mode and day.

    ``decks`` holds ``deck_id, day, source, main, ex, side`` before the extra-deck split
    (``split_extra`` applies it while counting). Alternate artworks fold into their
    canonical id after per-deck counting, so a card and its alternate art in one deck
    add 2 to ``frequency``. With ``fold_aliases="before"`` they count as copies of one card,
    which takes one more shuffle, by deck.
    """
    if fold_aliases not in ("after", "before"):
        raise ValueError(f"fold_aliases must be 'after' or 'before', not {fold_aliases!r}")
    per_deck = classified_copies(decks, lookup, keys=("day", "source"), split_extra=split_extra)
    if fold_aliases == "before":
        per_deck = per_deck.groupBy("deck_id", "day", "source", "category", "canonical_id").agg(F.sum("copies").alias("copies"), F.lit(True).alias("first"))
    return (per_deck
            .groupBy(F.col("canonical_id").alias("card_id"), "category", "day", "source")
            .agg(*measure_sums(first="first"))
            .select(*DAILY_COLUMNS))


def usage_from_vectors(vectors: DataFrame, lookup: DataFrame, deck_keys: DataFrame) -> DataFrame:
    """Daily usage from per-deck usage vectors (``deck_id, category, card_id`` + measures)
    and the decks' ``deck_id, day, source``: fold aliases, then sum."""
    canon = lookup.select("card_id", "canonical_id")
    return (vectors.join(deck_keys, "deck_id")
            .join(canon, "card_id", "left")
            .groupBy(F.coalesce("canonical_id", "card_id").alias("card_id"), "category", "day", "source")
            .agg(*sum_measures())
            .select(*DAILY_COLUMNS))


def daily_deck_counts(decks: DataFrame) -> DataFrame:
    """Decks per day and play mode; empty decks and repeated lists all count."""
    return decks.groupBy("day", "source").agg(F.count(F.lit(1)).alias("deck_count"))


def whole_deck_usage(decks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per day and canonical card, the measures over whole decks (all zones together,
    no play mode or category); 3 or more copies count as ``put_three``."""
    copies = deck_card_copies(decks, keep=("day",))
    canon = lookup.select("card_id", "canonical_id")
    return (copies.join(canon, "card_id", "left")
            .groupBy("day", F.coalesce("canonical_id", "card_id").alias("card_id"))
            .agg(*measure_sums(clamp=True))
            .select("day", "card_id", *MEASURES))


def report_scope(usage: DataFrame) -> DataFrame:
    """Keep the published scope: play modes athletic and entertainment, categories
    monster, spell, trap, side and ex."""
    return usage.filter(F.col("source").isin(*REPORT_SOURCES) & F.col("category").isin(*REPORT_CATEGORIES))


def combine_usage_tables(a: DataFrame, b: DataFrame, key=DAILY_KEY) -> DataFrame:
    """Union the keys of two usage tables and add all five measures."""
    cols = list(key) + MEASURES
    return (a.select(*cols).unionByName(b.select(*cols))
            .groupBy(*key).agg(*sum_measures())
            .select(*cols))
