"""The days on which a card's popularity moved to a new level.

A card's daily play rates are divided into stretches of constant rate, as many as pay for themselves. The division is
exact. It works on one number per card and day, so its cost does not depend on how many decks there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.operators.decks import ZONES
from decklens.session import broadcast_if_small, cut_lineage

STRETCHES = ("card_id bigint, stretch int, first_day date, last_day date, deck_count bigint, card_decks bigint, "
             "play_rate double")
#: Cards whose series are divided together.
CARDS_AT_ONCE = 128


def decks_with_card(decks: DataFrame, lookup: DataFrame) -> DataFrame:
    """``day, card_id, decks``: decks of each day that hold the card in any list; a null card counts all decks.

    Decks are told apart only for cards with several ids, of which a deck may list more than one.
    """
    no_ids = F.array().cast("array<bigint>")
    listed = F.array_distinct(F.filter(F.concat(*[F.coalesce(F.col(z), no_ids) for z in ZONES]), lambda c: c.isNotNull()))
    entries = decks.select("deck_id", "day", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), listed)).alias("listed_id"))
    several = lookup.groupBy("canonical_id").agg((F.count(F.lit(1)) > 1).alias("several"))
    cards = lookup.join(several, "canonical_id").select(F.col("card_id").alias("listed_id"), "canonical_id", "several")
    known = entries.join(broadcast_if_small(cards), "listed_id", "left").filter("listed_id IS NULL OR canonical_id IS NOT NULL")
    return (known.groupBy("day", F.col("canonical_id").alias("card_id"), F.when(F.col("several"), F.col("deck_id")).alias("deck"))
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("day", "card_id").agg(F.sum(F.when(F.col("deck").isNull(), F.col("n")).otherwise(1)).alias("decks")))


def divide(played: np.ndarray, decks: np.ndarray) -> list[list[int]]:
    """Where the stretches of each card begin, closed by the number of days.

    ``played`` has a row per card and a column per day, ``decks`` the decks of each day. A stretch costs twice its
    negative log-likelihood under its own play rate, and a cut three times the logarithm of the number of days. Of equally
    cheap divisions, the one with the fewest cuts is taken, then the one with the earliest.
    """
    cards, days = played.shape
    cut_cost = 3 * np.log(days)
    tie = 1e-9 + 1e-14 * decks.sum()  # far above rounding errors, far below any real difference
    n_before = np.concatenate([[0], np.cumsum(decks)]).astype(float)
    k_before = np.concatenate([np.zeros((cards, 1)), np.cumsum(played, axis=1)], axis=1)
    cost, cuts = np.zeros((cards, days + 1)), np.zeros((cards, days + 1), np.int64)
    after = np.zeros((cards, days), np.int64)
    row = np.arange(cards)
    for first in range(days - 1, -1, -1):
        n = n_before[first + 1:] - n_before[first]
        k = k_before[:, first + 1:] - k_before[:, first, None]
        is_cut = np.arange(first + 1, days + 1) < days
        total = cost[:, first + 1:] + cut_cost * is_cut
        for part in (k, n - k):
            total -= 2 * part * np.log(np.maximum(part, 1) / n)
        n_cuts = np.where(total <= total.min(axis=1, keepdims=True) + tie, cuts[:, first + 1:] + is_cut, days)
        best = n_cuts.argmin(axis=1)
        cost[:, first], cuts[:, first], after[:, first] = total[row, best], n_cuts[row, best], first + 1 + best
    bounds = []
    for card in range(cards):
        own = [0]
        while own[-1] < days:
            own.append(int(after[card, own[-1]]))
        bounds.append(own)
    return bounds


def usage_turning_points(decks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each card's stretches of constant popularity; a card that never changed has one.

    Days without decks are no part of the series. Cards that no deck holds, and ids missing from the catalog, give no row.
    """
    counts = cut_lineage(decks_with_card(decks, lookup))
    series = sorted((r.day, r.decks) for r in counts.filter("card_id IS NULL").collect())  # one row per day
    days = [day for day, _ in series]
    totals = np.array([n for _, n in series], np.int64)
    place = {day: i for i, day in enumerate(days)}

    def stretches(frames):
        for frame in frames:
            for at in range(0, len(frame), CARDS_AT_ONCE):
                some = frame.iloc[at:at + CARDS_AT_ONCE]
                played = np.zeros((len(some), len(days)), np.int64)
                for i, (on, n) in enumerate(zip(some["days"], some["decks"])):
                    played[i, [place[day] for day in on]] = n
                rows = []
                for card, own, bounds in zip(some["card_id"], played, divide(played, totals)):
                    for nth, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
                        n, k = int(totals[a:b].sum()), int(own[a:b].sum())
                        rows.append((card, nth, days[a], days[b - 1], n, k, k / n))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in STRETCHES.split(", ")])

    # The table is small but dividing takes time, so the number of tasks is stated rather than left to its size.
    tasks = int(decks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cards = (counts.filter("card_id IS NOT NULL").repartition(tasks, "card_id").groupBy("card_id")
             .agg(F.collect_list(F.struct("day", "decks")).alias("s")).select("card_id", F.col("s.day").alias("days"), F.col("s.decks").alias("decks")))
    return cards.mapInPandas(stretches, STRETCHES)
