"""How play changes: rising and falling cards, and the archetypes that decks belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklens.config import PERIOD_DAYS, TRAILING_PERIODS
from decklens.operators import periods
from decklens.operators.decks import deck_card_copies
from decklens.operators.usage import report_scope

CARD_CELL = ["period", "source", "category"]


def _in_both_windows(daily: DataFrame, as_of) -> DataFrame:
    """Daily rows once per trailing period that they fall in; ``now`` tells the period
    ending at ``as_of`` from the one before it."""
    end = F.lit(periods.to_date(as_of))
    longest = max(PERIOD_DAYS[p] for p in TRAILING_PERIODS)
    spans = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(PERIOD_DAYS[p]).alias("days")) for p in TRAILING_PERIODS])
    recent = daily.filter((F.col("day") <= end) & (F.col("day") > F.date_sub(end, 2 * longest)))
    return (recent.select("*", F.inline(spans)).filter(F.col("day") > F.date_sub(end, 2 * F.col("days")))
            .withColumn("now", F.col("day") > F.date_sub(end, F.col("days"))))


def card_trends(daily: DataFrame, deck_counts: DataFrame, as_of) -> DataFrame:
    """Play rate and rank of every published card in each trailing period and in the one before it."""
    def split(column: str) -> list:
        return [F.coalesce(F.sum(F.when(F.col("now") == now, F.col(column))), F.lit(0)).cast("bigint").alias(f"{column}_{name}")
                for now, name in ((True, "now"), (False, "before"))]

    cards = _in_both_windows(report_scope(daily), as_of).groupBy(*CARD_CELL, "card_id").agg(*split("frequency"), *split("numbers"))
    decks = _in_both_windows(deck_counts, as_of).groupBy("period", "source").agg(*split("deck_count"))
    out = cards.join(F.broadcast(decks), ["period", "source"])  # periods x play modes
    for name in ("now", "before"):
        played = F.col(f"frequency_{name}") > 0
        order = Window.partitionBy(*CARD_CELL).orderBy(F.desc(f"frequency_{name}"), F.desc(f"numbers_{name}"), "card_id")
        out = (out.withColumn(f"rank_{name}", F.when(played, F.row_number().over(order)))
               .withColumn(f"rate_{name}", F.when(played, F.col(f"frequency_{name}") / F.col(f"deck_count_{name}")).otherwise(0.0)))
    return out.select(F.lit(periods.to_date(as_of)).alias("as_of"), *CARD_CELL, "card_id", "frequency_now", "frequency_before",
                      "rate_now", "rate_before", "rank_now", "rank_before",
                      (F.col("rank_before") - F.col("rank_now")).alias("rank_change"))


def deck_archetypes(decks: DataFrame, members: DataFrame) -> DataFrame:
    """``deck_id, day, source, position``: the archetype with the most copies in main and extra
    list, the first one on a tie, and -1 for decks without any member card."""
    lists = decks.select("deck_id", "day", "source", "main", "ex", F.lit(None).cast("array<bigint>").alias("side"))
    positions = F.broadcast(members.groupBy("card_id").agg(F.collect_set("position").alias("positions")))  # the catalog
    copies = deck_card_copies(lists).join(positions, "card_id")
    per_entry = (copies.select("deck_id", "copies", F.explode("positions").alias("position"))
                 .groupBy("deck_id", "position").agg(F.sum("copies").alias("copies")))
    best = per_entry.groupBy("deck_id").agg(F.min(F.struct((-F.col("copies")).alias("fewer"), "position"))["position"].alias("position"))
    return lists.select("deck_id", "day", "source").join(best, "deck_id", "left").fillna(-1, ["position"])


def archetype_deck_share(decks: DataFrame, members: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """Decks of each archetype and their share of all decks, per period and play mode."""
    end = periods.to_date(as_of)
    longest = F.date_sub(F.lit(end), periods.MAX_WINDOW_DAYS)
    recent = decks.filter((F.col("day") <= F.lit(end)) & (F.col("day") > longest))
    daily = deck_archetypes(recent, members).groupBy("day", "source", "position").agg(F.count(F.lit(1)).alias("deck_count"))
    counts = periods.period_deck_counts(daily, as_of, key=("source", "position"))
    everything = F.sum("deck_count").over(Window.partitionBy("period", "source"))
    return (counts.withColumn("share", F.col("deck_count") / everything)
            .join(F.broadcast(entries.select("position", "code", "name")), "position", "left")
            .select("as_of", "period", "source", "position", "code", "name", "deck_count", "share"))
