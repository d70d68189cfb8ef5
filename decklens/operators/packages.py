"""Packages: cards that players put into decks as a unit.

The most played card of a package is its anchor. The other cards each share at least half of the anchor's decks, so
they are few, and every deck is cut down to them. Equal remains are summed up, which leaves one small table of patterns
to search for each anchor.

The search looks for the largest sets only, since one list that many decks copy has more subsets than could be counted.
A branch holds cards that are in (``head``) and cards that may follow (``tail``). One pass over the patterns counts the
head with each card of the tail, and with all of them. If enough decks hold them all, the branch is done at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.operators.builds import card_sets, decks_per_card, pair_decks
from decklens.session import broadcast_if_small, cut_lineage


def _anchors(sets: DataFrame, min_decks: int) -> DataFrame:
    """``anchor, anchor_decks, needed, partners``: the cards that may stand in a package whose most played card is the anchor."""
    played = cut_lineage(decks_per_card(sets).filter(F.col("card_decks") >= min_decks))
    one, other = (broadcast_if_small(played.select(F.col("card_id").alias(c), F.col("card_decks").alias(f"{c}_decks"))) for c in ("one", "other"))
    first = F.struct("one_decks", "one") > F.struct("other_decks", "other")
    pairs = (pair_decks(sets).filter(F.col("decks_together") >= min_decks).join(one, "one").join(other, "other")
             .select("decks_together", F.when(first, F.col("one")).otherwise(F.col("other")).alias("anchor"),
                     F.when(first, F.col("other")).otherwise(F.col("one")).alias("partner"), F.greatest("one_decks", "other_decks").alias("anchor_decks")))
    return (pairs.filter(2 * F.col("decks_together") >= F.col("anchor_decks")).groupBy("anchor", "anchor_decks")
            .agg(F.array_sort(F.collect_list(F.struct("decks_together", "partner"))).alias("partners")).filter(F.size("partners") >= 2)
            .select("anchor", "anchor_decks", F.greatest(F.ceil(F.col("anchor_decks") / 2), F.lit(min_decks)).alias("needed"),
                    F.col("partners.partner").alias("partners")))


def _counted(patterns: DataFrame, branches: DataFrame) -> DataFrame:
    """``branches`` with ``counts``: (decks, at) for each place ``at`` of the tail, for the whole tail (its size) and for none of it (-1)."""
    held = F.filter(F.transform("tail", lambda card, at: F.when(F.array_contains("cards", card), at)), lambda at: at.isNotNull())
    places = F.concat(F.array(F.lit(-1)), "held", F.when(F.size("held") == F.size("tail"), F.array(F.size("tail"))).otherwise(F.array().cast("array<int>")))
    counts = (patterns.join(broadcast_if_small(branches.select("anchor", "branch", "head", "tail")), "anchor")
              .filter(F.size(F.array_except("head", "cards")) == 0).withColumn("held", held)
              .select("branch", "decks", F.explode(places).alias("at")).groupBy("branch", "at").agg(F.sum("decks").alias("decks"))
              .groupBy("branch").agg(F.array_sort(F.collect_list(F.struct("decks", "at"))).alias("counts")))
    return branches.join(counts, "branch")


def _branched(counted: DataFrame) -> DataFrame:
    """The branches that follow from counted ones. Those with an empty tail are found sets."""
    def branch(head: Column, tail: Column, decks: Column) -> Column:
        return F.struct(head.alias("head"), tail.alias("tail"), decks.alias("decks"))

    none = F.array().cast("array<bigint>")
    decks_at = lambda at: F.coalesce(F.get(F.filter("counts", lambda c: c["at"] == at), F.lit(0))["decks"], F.lit(0))
    cards = lambda counts: F.transform(counts, lambda c: F.get("tail", c["at"]))
    in_tail = lambda c: (c["at"] >= 0) & (c["at"] < F.size("tail")) & (c["decks"] >= F.col("needed"))
    ready = (counted.withColumns({"of_head": decks_at(F.lit(-1)), "of_all": decks_at(F.size("tail"))})
             # Cards that all decks with the head hold join it at once; each other one opens a branch with those after it.
             .withColumns({"sure": F.concat("head", cards(F.filter("counts", lambda c: in_tail(c) & (c["decks"] == F.col("of_head"))))),
                           "open": F.filter("counts", lambda c: in_tail(c) & (c["decks"] < F.col("of_head")))})
             .withColumn("open_cards", cards(F.col("open"))))
    each = F.transform("open", lambda c, i: branch(F.concat("sure", F.array(F.get("tail", c["at"]))), F.slice("open_cards", i + 2, F.size("open")), c["decks"]))
    following = (F.when(F.col("of_all") >= F.col("needed"), F.array(branch(F.concat("head", "tail"), none, F.col("of_all"))))
                 .when(F.size("open") == 0, F.array(branch(F.col("sure"), none, F.col("of_head")))).otherwise(each))
    return ready.select("anchor", "anchor_decks", "needed", F.inline(following))


def _largest(found: DataFrame) -> DataFrame:
    """``found`` without the sets that a larger one contains. A set is compared with those that hold its rarest card."""
    holders = found.select(F.explode("cards").alias("card"), F.col("cards").alias("larger"))
    rarest = (found.select("cards", F.explode("cards").alias("card")).join(holders.groupBy("card").count(), "card")
              .groupBy("cards").agg(F.min_by("card", F.struct("count", "card")).alias("card")))
    contained = (rarest.join(holders, "card").filter((F.size("larger") > F.size("cards")) & (F.size(F.array_except("cards", "larger")) == 0))
                 .select("cards").distinct())
    return found.join(contained, "cards", "left_anti")


def card_packages(decks: DataFrame, lookup: DataFrame, min_decks: int = 10) -> DataFrame:
    """The largest sets of three or more cards that are played as a unit: ``cards, card_count, deck_count, cohesion``.

    At least ``min_decks`` decks hold the whole set, and so do at least half of the decks with any one of its cards.
    Cohesion is that share for the most played card. Side decks, copies and unknown cards don't count.
    """
    sets = card_sets(decks, lookup)
    anchors = cut_lineage(_anchors(sets, min_decks))
    patterns = (sets.select("decks", "cards", F.explode("cards").alias("anchor")).join(broadcast_if_small(anchors.select("anchor", "partners")), "anchor")
                .select("anchor", "decks", F.array_intersect("partners", "cards").alias("cards")).filter(F.size("cards") >= 2))
    patterns = cut_lineage(patterns.groupBy("anchor", "cards").agg(F.sum("decks").alias("decks")))
    none = F.array().cast("array<bigint>")
    branches = anchors.select("anchor", "anchor_decks", "needed", none.alias("head"), F.col("partners").alias("tail"), F.lit(0).cast("bigint").alias("decks"))
    found = branches.limit(0)
    while not branches.isEmpty():
        numbered = cut_lineage(branches.withColumn("branch", F.monotonically_increasing_id()))
        following = cut_lineage(_branched(_counted(patterns, numbered)))
        found = found.unionByName(following.filter(F.size("tail") == 0))
        branches = following.filter(F.size("tail") > 0)
    sized = (found.filter((F.size("head") >= 2) & (F.col("decks") >= F.col("needed")))
             .select(F.array_sort(F.concat(F.array("anchor"), "head")).alias("cards"), F.col("decks").alias("deck_count"),
                     (F.col("decks") / F.col("anchor_decks")).alias("cohesion")).distinct())
    return _largest(cut_lineage(sized)).select("cards", F.size("cards").alias("card_count"), "deck_count", "cohesion")
