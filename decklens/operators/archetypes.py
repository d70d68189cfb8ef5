"""Archetypes ("card sets"): membership by setcode, rosters, search and leaderboards.

A card's ``setcode`` packs four 16-bit archetype slots. A card belongs to an archetype
code ``c <= 0xFFF`` when some slot matches it on the low 12 bits (so sub-archetypes
count), and to a larger code only on an exact slot match. Each card therefore carries a
small key set (each slot and each slot's low 12 bits), and membership is an equi-join of
those keys with the archetype codes.

Name search is literal with ASCII case folding. Instead of testing every term against
every name, names are indexed by their runs of up to three characters with the places where
these stand, so the index grows in proportion to the names. Of a term only its rarest run
looks up candidates, and the names found are compared at the place that it points to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.config import PRIMARY_RESOURCE
from decklens.functions.text import ascii_lower
from decklens.operators.ranking import rank_within
from decklens.session import broadcast_if_small

SLOT_BITS = 16
SLOTS = 4
LOW_BITS_MASK = 0xFFF

#: Characters in the longest runs of the name index.
RUN_LENGTH = 3


def primary_entries(archetypes: DataFrame) -> DataFrame:
    """Entries of the primary string resource."""
    return (archetypes.filter(F.col("resource") == PRIMARY_RESOURCE)
            .select("position", "code", "name", "origin_name"))


def setcode_keys(setcode) -> F.Column:
    """Distinct match keys of a setcode: each 16-bit slot (unsigned) and its low 12 bits."""
    c = F.col(setcode) if isinstance(setcode, str) else setcode
    slots = [F.shiftrightunsigned(c, SLOT_BITS * k).bitwiseAND(0xFFFF) for k in range(SLOTS)]
    lows = [s.bitwiseAND(LOW_BITS_MASK) for s in slots]
    return F.array_distinct(F.array(*slots, *lows))


def archetype_members(entries: DataFrame, datas: DataFrame) -> DataFrame:
    """``position, code, card_id`` per entry and member card."""
    keys = (datas.filter(F.col("setcode").isNotNull())
            .select(F.col("id").alias("card_id"), F.explode(setcode_keys("setcode")).alias("code")))
    codes = broadcast_if_small(entries.select("position", "code"))
    return keys.join(codes, "code").select("position", "code", "card_id")


def archetype_rosters(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Each entry with its sorted distinct member ids and their count; empty lists kept."""
    lists = (members.groupBy("position")
             .agg(F.array_sort(F.collect_set("card_id")).alias("member_ids")))
    ids = F.coalesce(F.col("member_ids"), F.array().cast("array<bigint>"))
    return (entries.join(lists, "position", "left")
            .select("position", "code", "name", "origin_name", ids.alias("member_ids"),
                    F.size(ids).cast("bigint").alias("member_count")))


def name_runs(cards: DataFrame) -> DataFrame:
    """``run, card_id, place``: every run of one to ``RUN_LENGTH`` characters of the lower-cased
    name, with the 1-based place where it starts."""
    size = F.length("name")
    runs = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda place: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(RUN_LENGTH), size - place + 1)),
        lambda k: F.struct(F.substring("name", place, k).alias("run"), place.alias("place")))))
    return cards.filter(size > 0).select("card_id", F.explode(runs).alias("r")).select("r.run", "card_id", "r.place")


def text_matches(texts: DataFrame, cards: DataFrame) -> DataFrame:
    """``text, card_id`` for the distinct, not empty ``texts`` and the cards whose names contain
    them; both are lower-cased already."""
    index = name_runs(cards)
    size = F.least(F.lit(RUN_LENGTH), F.length("text"))
    own_runs = F.transform(F.sequence(F.lit(1), F.length("text") - size + 1),
                           lambda at: F.struct(F.substring("text", at, size).alias("run"), at.alias("at")))
    of_text = texts.select("text", F.explode(own_runs).alias("r")).select("text", "r.run", "r.at")
    places = index.join(of_text.select("run").distinct(), "run", "left_semi").groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    # A run that no name has comes first, and then finds nothing.
    rarest = (of_text.join(places, "run", "left").groupBy("text")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "run", "at")).alias("r")).select("text", "r.run", "r.at"))
    found = index.join(rarest, "run").select("text", "card_id", (F.col("place") - F.col("at") + 1).alias("start"))
    named = found.filter("start > 0").join(cards, "card_id")
    return named.filter(F.substring("name", F.col("start"), F.length("text")) == F.col("text")).select("text", "card_id").distinct()


def lowered_names(cards: DataFrame) -> DataFrame:
    return cards.filter(F.col("name").isNotNull()).select("card_id", ascii_lower("name").alias("name"))


def contains_matches(terms: DataFrame, cards: DataFrame) -> DataFrame:
    """``term_id, card_id`` for every card whose name contains the term (literal, ASCII
    letters case-insensitive). ``card_id`` must be unique."""
    asked, cards = terms.select("term_id", ascii_lower("term").alias("text")), lowered_names(cards)
    matches = text_matches(asked.filter("text <> ''").select("text").distinct(), cards)
    everything = asked.filter("text = ''").select("term_id").crossJoin(cards.select("card_id"))  # each pair is a match
    return asked.join(matches, "text").select("term_id", "card_id").unionByName(everything)


def contains_summary(terms: DataFrame, cards: DataFrame) -> DataFrame:
    """``term_id, first_card, matches``: the smallest id and the number of the cards whose names
    contain each term. Terms without a match are left out. Matches are summed up once per
    distinct term, and an empty term takes the totals of the catalog."""
    asked, cards = terms.select("term_id", ascii_lower("term").alias("text")), lowered_names(cards)
    summary = [F.min("card_id").alias("first_card"), F.count(F.lit(1)).alias("matches")]
    matches = text_matches(asked.filter("text <> ''").select("text").distinct(), cards).groupBy("text").agg(*summary)
    everything = cards.agg(*summary).filter("matches > 0").withColumn("text", F.lit(""))
    return asked.join(matches.unionByName(everything, allowMissingColumns=True), "text").select("term_id", "first_card", "matches")


def resolve_card_names(terms: DataFrame, dimension: DataFrame) -> DataFrame:
    """Resolve card terms to one original card (alias 0): exact name first, else substring;
    the smallest matching id and the number of matches of that kind."""
    candidates = dimension.filter(F.col("alias") == 0).select("card_id", "name")
    exact = (terms.join(candidates.withColumnRenamed("name", "term"), "term")
             .groupBy("term_id").agg(F.min("card_id").alias("e_id"), F.count(F.lit(1)).alias("e_n")))
    contains = contains_summary(terms, candidates).withColumnsRenamed({"first_card": "c_id", "matches": "c_n"})
    joined = terms.join(exact, "term_id", "left").join(contains, "term_id", "left")
    has_exact = F.col("e_id").isNotNull()
    has_contains = F.col("c_id").isNotNull()
    return joined.select(
        "term_id", "term",
        F.when(has_exact, F.col("e_id")).otherwise(F.col("c_id")).alias("card_id"),
        F.when(has_exact, F.lit("exact")).when(has_contains, F.lit("contains")).alias("match_kind"),
        F.when(has_exact, F.col("e_n")).when(has_contains, F.col("c_n"))
        .otherwise(F.lit(0)).cast("bigint").alias("match_count"))


def archetype_by_pattern(terms: DataFrame, dimension: DataFrame) -> DataFrame:
    """Ad-hoc archetypes: ``term_id, card_id`` for every card whose name contains the term,
    alternate artworks included."""
    return contains_matches(terms, dimension.select("card_id", "name"))


def resolve_archetypes(terms: DataFrame, entries: DataFrame, rosters: DataFrame, dimension: DataFrame) -> DataFrame:
    """Resolve archetype terms: the first entry (in file order) whose name, original name
    or decimal code equals the term; else the cards whose names contain it; else nothing."""
    keys = entries.select("position", "code", F.explode(F.array(
        F.col("name"), F.col("origin_name"), F.col("code").cast("string"))).alias("term"))
    first = (terms.join(keys.filter(F.col("term").isNotNull()), "term")
             .groupBy("term_id").agg(F.min_by("code", "position").alias("code"), F.min("position").alias("position")))
    counts = rosters.select("position", F.col("member_count").alias("entry_count"))
    pattern_counts = contains_summary(terms, dimension).select("term_id", F.col("matches").alias("pattern_count"))
    joined = (terms.join(first, "term_id", "left").join(counts, "position", "left")
              .join(pattern_counts, "term_id", "left"))
    is_entry = F.col("position").isNotNull()
    is_pattern = ~is_entry & F.col("pattern_count").isNotNull()
    return joined.select(
        "term_id", "term",
        F.when(is_entry, F.lit("entry")).when(is_pattern, F.lit("pattern")).alias("match_kind"),
        F.col("position").cast("int").alias("position"), "code",
        F.when(is_entry, F.col("entry_count")).when(is_pattern, F.col("pattern_count"))
        .otherwise(F.lit(0)).cast("bigint").alias("member_count"))


def card_archetype_codes(members: DataFrame) -> DataFrame:
    """``card_id, archetype_codes``: sorted distinct codes of the entries holding a card."""
    return members.groupBy("card_id").agg(F.array_sort(F.collect_set("code")).alias("archetype_codes"))


def filter_by_archetype(top: DataFrame, members: DataFrame) -> DataFrame:
    """Leaderboard rows flagged with their card's archetype codes (empty list when none)."""
    codes = card_archetype_codes(members)
    return (top.join(codes, "card_id", "left")
            .select(*top.columns, F.coalesce("archetype_codes", F.array().cast("array<bigint>"))
                    .alias("archetype_codes")))


def archetype_leaderboard(cells: DataFrame, members: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played member cards of every archetype per cell (from the full,
    uncut cell usage)."""
    joined = cells.join(members.select("position", "code", "card_id"), "card_id")
    ranked = rank_within(joined, ["position", "period", "source", "category"], n)
    return ranked.select("position", "code", "period", "source", "category", "rank", "card_id",
                         "frequency", "numbers")
