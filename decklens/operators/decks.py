"""Per-deck operators: extra-deck split, per-zone copies, classification, usage vectors.

Decks arrive as ``deck_id`` plus three ``array<bigint>`` lists (``main``, ``ex``,
``side``). Copies are counted inside each deck's row (distinct ids of a list and their
occurrences), the counts are exploded and the small card lookup (type and canonical id)
is joined once. Nothing regroups by deck, so the only shuffle on the way to daily usage
is the final, map-side pre-aggregated sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.functions import cardbits as cb
from decklens.functions.text import bound

ZONES = ["main", "ex", "side"]


def _zone_entries(zone: str) -> Column:
    lst = F.coalesce(F.col(zone), F.array().cast("array<bigint>"))
    return F.transform(lst, lambda x: F.struct(F.lit(zone).alias("zone"), x.alias("card_id")))


def explode_zones(decks: DataFrame, zones=ZONES, keep=()) -> DataFrame:
    """One row per card entry: ``deck_id, *keep, zone, card_id`` (empty zones give none)."""
    entries = F.concat(*[_zone_entries(z) for z in zones])
    return (decks.select("deck_id", *keep, F.explode(entries).alias("e"))
            .select("deck_id", *keep, "e.zone", "e.card_id"))


def split_extra_deck(decks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Move extra-deck cards (fusion, synchro, xyz) from ``main`` to ``ex`` when ``ex`` is
    empty, keeping list order; ids missing from the catalog stay in ``main``.

    The ids of all extra-deck cards go along with the plan as one hash set that each deck's
    lists are tested against, so no deck is taken apart or shuffled. The set is a part of
    the catalog, which does not grow with the number of decks.
    """
    ids = [r[0] for r in lookup.filter(cb.is_extra_deck("card_type")).select("card_id").distinct().collect()]
    is_extra = lambda card: F.coalesce(card.isin(ids), F.lit(False))
    no_ids = F.array().cast("array<bigint>")
    moves = (F.size(F.coalesce("ex", no_ids)) == 0) & (F.size(F.coalesce("main", no_ids)) > 0)
    return decks.withColumns({"main": F.when(moves, F.filter("main", lambda card: ~is_extra(card))).otherwise(F.col("main")),
                              "ex": F.when(moves, F.filter("main", is_extra)).otherwise(F.col("ex"))})


def zone_card_copies(decks: DataFrame, keep=()) -> DataFrame:
    """Copies of each card per deck and zone: ``deck_id, *keep, zone, card_id, copies``.
    Counted inside each row, so no shuffle."""
    counts = F.concat(*[_zone_counts(z) for z in ZONES])
    return (decks.select("deck_id", *keep, F.explode(counts).alias("e"))
            .select("deck_id", *keep, "e.zone", "e.card_id", "e.copies"))


def split_zone_copies(decks: DataFrame, lookup: DataFrame, keep=()) -> DataFrame:
    """``zone_card_copies`` after the extra-deck split, from decks not split yet: the cards
    that the split would move only change their zone, so no deck is taken apart."""
    ex_empty = F.size(F.coalesce("ex", F.array().cast("array<bigint>"))) == 0
    copies = zone_card_copies(decks.withColumn("ex_empty", ex_empty), keep=[*keep, "ex_empty"])
    flags = lookup.select("card_id", cb.is_extra_deck("card_type").alias("is_x"))
    moved = (F.col("zone") == "main") & F.col("ex_empty") & F.col("is_x")
    return copies.join(flags, "card_id", "left").select(
        "deck_id", *keep, F.when(moved, "ex").otherwise(F.col("zone")).alias("zone"), "card_id", "copies")


def main_category(card_type: Column) -> Column:
    """Category of a main-list card: monster, spell, trap, else unknown (extra-deck cards
    are not handled here)."""
    t = F.coalesce(card_type, F.lit(0).cast("bigint"))
    return (F.when(cb.has_type(t, "monster"), F.lit("monster"))
            .when(cb.has_type(t, "spell"), F.lit("spell"))
            .when(cb.has_type(t, "trap"), F.lit("trap"))
            .otherwise(F.lit("unknown")))


def category_of(zone: Column, card_type: Column, move_extra: Column) -> Column:
    """Usage category of one entry. ``side`` and ``ex`` keep their zone; in ``main`` an
    extra-deck card counts as ``ex`` when ``move_extra`` (the deck's ex list was empty)
    and is dropped (null) otherwise."""
    return (F.when(zone == "side", F.lit("side"))
            .when(zone == "ex", F.lit("ex"))
            .when(cb.is_extra_deck(card_type), F.when(move_extra, F.lit("ex")))
            .otherwise(main_category(card_type)))


def classify_cards(zone_copies: DataFrame, lookup: DataFrame, keep=()) -> DataFrame:
    """Category of every card of every (already split) deck; extra-deck cards left in
    ``main`` are dropped. ``card_id`` stays the played id."""
    joined = zone_copies.join(lookup.select("card_id", "card_type"), "card_id", "left")
    cat = category_of(F.col("zone"), F.col("card_type"), F.lit(False))
    return (joined.select("deck_id", *keep, cat.alias("category"), "card_id", "copies")
            .filter(F.col("category").isNotNull()))


def usage_measures(copies: Column, clamp: bool = False) -> list[Column]:
    """The five measures of one deck's copies of a card. Above 3 copies no bucket is set,
    unless ``clamp``, where 3 or more count as ``put_three``."""
    three = (copies >= 3) if clamp else (copies == 3)
    return [F.lit(1).cast("bigint").alias("frequency"), copies.cast("bigint").alias("numbers"),
            (copies == 1).cast("bigint").alias("put_one"), (copies == 2).cast("bigint").alias("put_two"),
            three.cast("bigint").alias("put_three")]


def usage_vector(classified: DataFrame) -> DataFrame:
    """``deck_id, category, card_id`` and the five measures per classified row."""
    return classified.select("deck_id", "category", "card_id", *usage_measures(F.col("copies")))


def card_counts(lst) -> Column:
    """``array<struct<card_id, copies>>``: each distinct id of a list with its number of
    occurrences, computed inside the row. The list is sorted, and each id's copies are the
    distance from its first place to that of the next id."""
    arr = F.coalesce(lst if isinstance(lst, Column) else F.col(lst), F.array().cast("array<bigint>"))

    def runs(ids: Column) -> Column:
        places = F.filter(F.transform(ids, lambda x, i: F.when((i == 0) | (x != F.get(ids, i - 1)), i)),
                          lambda i: i.isNotNull())
        return bound(places, lambda starts: F.transform(starts, lambda start, k: F.struct(
            F.get(ids, start).alias("card_id"),
            (F.coalesce(F.get(starts, k + 1), F.size(ids)) - start).cast("bigint").alias("copies"))))

    return bound(F.array_sort(arr), runs)


def _zone_counts(zone: str) -> Column:
    return F.transform(card_counts(zone), lambda c: F.struct(
        F.lit(zone).alias("zone"), c["card_id"].alias("card_id"), c["copies"].alias("copies")))


def classified_copies(decks: DataFrame, lookup: DataFrame, keys=("day", "source"),
                      split_extra: bool = True) -> DataFrame:
    """Per deck, category and played card: ``copies``, ``first`` and the ``canonical_id``.

    One pass over unsplit decks: each list is sorted and exploded, and an entry that differs
    from the one before it stands for its card with up to four ``copies``, found by looking
    at the next three entries. Each further copy is a row of its own that is not ``first``.
    The entries are joined to the lookup once, and the extra-deck split is folded into the
    classification (``split_extra``). No step regroups by deck, so nothing here shuffles.
    """
    keys = list(keys)
    no_ids = F.array().cast("array<bigint>")
    ex_empty = (F.size(F.coalesce("ex", no_ids)) == 0) if split_extra else F.lit(False)
    lists = F.array(*[F.struct(F.lit(z).alias("zone"), F.sort_array(F.coalesce(F.col(z), no_ids)).alias("ids")) for z in ZONES])

    def same(distance: int) -> Column:
        return F.coalesce(F.get("ids", F.col("at") + distance) == F.col("card_id"), F.lit(False))

    run = F.when(~same(1), 1).when(~same(2), 2).when(~same(3), 3).otherwise(4)
    entries = (decks.select("deck_id", *keys, ex_empty.alias("move_extra"), F.inline(lists))
               .select("deck_id", *keys, "move_extra", "zone", "ids", F.posexplode("ids").alias("at", "card_id"))
               .select("deck_id", *keys, "move_extra", "zone", "card_id", (~same(-1)).alias("first"),
                       F.when(~same(-1), run).when(same(-4), 1).cast("bigint").alias("copies"))
               .filter(F.col("card_id").isNotNull() & F.col("copies").isNotNull()))
    joined = entries.join(lookup, "card_id", "left")
    cat = category_of(F.col("zone"), F.col("card_type"), F.col("move_extra"))
    canon = F.coalesce(F.col("canonical_id"), F.col("card_id"))
    return (joined.select("deck_id", *keys, cat.alias("category"), "card_id", canon.alias("canonical_id"),
                          "first", "copies")
            .filter(F.col("category").isNotNull()))


def deck_card_copies(decks: DataFrame, keep=()) -> DataFrame:
    """Copies of each card per deck over ``main``, ``ex`` and ``side`` together."""
    whole = F.concat(*[F.coalesce(F.col(z), F.array().cast("array<bigint>")) for z in ZONES])
    return (decks.select("deck_id", *keep, F.explode(card_counts(whole)).alias("c"))
            .select("deck_id", *keep, "c.card_id", "c.copies"))
