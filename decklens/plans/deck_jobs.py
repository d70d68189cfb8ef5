"""Jobs from raw deck submissions to validated decks and their per-deck measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions.decktext import render_deck_text
from decklens.functions.dims import normalize_category, normalize_period, normalize_source, period_days
from decklens.operators import builds, decks as deck_ops, packages
from decklens.plans.inputs import Inputs
from decklens.session import dataset_store
from decklens.sinks.store import read_stored, table_path, write_table
from decklens.sources import submissions as subs

DECK_COLUMNS = ["deck_id", "day", "source", "main", "ex", "side"]


def admit_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or rejected (``too_large``) per distinct submission, by channel size limit."""
    return subs.admit_submissions(Inputs(spark, data_dir).submissions)


def ingest_deck_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main, extra and side lists of every file/text submission, by the deck-file rules."""
    return subs.deck_text_lists(Inputs(spark, data_dir).submissions)


def ingest_deck_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists of every JSON submission whose body is a JSON object."""
    return subs.deck_json_lists(Inputs(spark, data_dir).submissions)


def resolve_event_day(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Event day of every distinct submission (stated time, else arrival date) in the time zone ``tz``."""
    return subs.submission_days(Inputs(spark, data_dir).submissions, tz)


def normalize_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play mode, category and period of every lookup request, on the fixed enums."""
    req = Inputs(spark, data_dir).table("usage_requests")
    period = normalize_period("period_raw")
    return req.select("request_id", normalize_source("source_raw").alias("source"),
                      normalize_category("category_raw").alias("category"), period.alias("period"),
                      period_days(period).alias("period_days"))


def split_extra_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed decks with extra-deck cards moved out of ``main`` when ``ex`` is empty."""
    inp = Inputs(spark, data_dir)
    raw = subs.deck_text_lists(inp.submissions).unionByName(subs.deck_json_lists(inp.submissions))
    return deck_ops.split_extra_deck(raw, inp.lookup).select("deck_id", "main", "ex", "side")


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, dated, mode-labelled decks. Writes the decks table and a quarantine of
    rejected submissions (``submission_id, reason``); both are replaced on a rerun, so a
    repeated run or input counts every submission once."""
    inp = Inputs(spark, data_dir)
    root = dataset_store(spark, data_dir)
    parsed = subs.parse_submissions(subs.distinct_submissions(inp.submissions))
    parsed_path = table_path(root, "submissions_parsed")
    write_table(parsed, parsed_path)
    stored = read_stored(spark, parsed_path)
    accepted = stored.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    decks = deck_ops.split_extra_deck(accepted, inp.lookup).select(*DECK_COLUMNS)
    write_table(decks, table_path(root, "decks"))
    rejects = (stored.filter(F.col("reject_reason").isNotNull())
               .select(F.col("deck_id").alias("submission_id"), F.col("reject_reason").alias("reason")))
    write_table(rejects, table_path(root, "quarantine"))
    return read_stored(spark, table_path(root, "decks")).select(*DECK_COLUMNS)


def zone_card_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies per deck, zone and card."""
    inp = Inputs(spark, data_dir)
    return deck_ops.split_zone_copies(inp.parsed, inp.lookup)


def classify_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage category of every card of every deck."""
    inp = Inputs(spark, data_dir)
    return deck_ops.classify_cards(deck_ops.split_zone_copies(inp.parsed, inp.lookup), inp.lookup)


def usage_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five usage measures per deck, category and card."""
    inp = Inputs(spark, data_dir)
    return deck_ops.usage_vector(deck_ops.classify_cards(deck_ops.split_zone_copies(inp.parsed, inp.lookup), inp.lookup))


def deck_card_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies per deck and card over all three lists together."""
    return deck_ops.deck_card_copies(Inputs(spark, data_dir).parsed)


def export_deck_text(spark: SparkSession, data_dir: str, write_files: bool = False) -> DataFrame:
    """Every deck rendered as deck-file text; optionally one ``.ydk`` file per deck."""
    inp = Inputs(spark, data_dir)
    out = inp.decks.select("deck_id", render_deck_text("main", "ex", "side").alias("text"))
    if write_files:
        from decklens.sinks.export import write_deck_files
        write_deck_files(out, table_path(dataset_store(spark, data_dir), "deck_files"))
    return out


def export_entities_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decks, replays, cards and archetypes as JSON documents: ``entity, entity_id,
    document``; also written to the store."""
    from decklens.operators import archetypes as arch
    from decklens.operators import catalog
    from decklens.sinks.export import entity_documents
    from decklens.sources import uploads
    from decklens.sources.strings import scan_archetypes

    inp = Inputs(spark, data_dir)
    decks = entity_documents("deck", inp.decks.select(*DECK_COLUMNS), "deck_id")
    replays = entity_documents("replay", uploads.scan_replays(inp.table("upload_files")), "replay_id")
    cards = entity_documents("card", catalog.build_card_catalog(inp.datas, inp.texts), "card_id")
    entries = arch.primary_entries(scan_archetypes(inp.table("string_resource_lines")))
    rosters = arch.archetype_rosters(entries, arch.archetype_members(entries, inp.datas))
    sets = entity_documents("archetype", rosters, "position")
    docs = decks.unionByName(replays).unionByName(cards).unionByName(sets)
    path = table_path(dataset_store(spark, data_dir), "entities_json")
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("entity").json(path))
    # Return the written documents rather than the plan, so they are not computed twice.
    stored = spark.read.schema("entity_id string, document string, entity string").json(path)
    return stored.select("entity", "entity_id", "document")


def cards_played_together(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` cards that most typically share a deck with each card, as deck-building suggestions."""
    inp = Inputs(spark, data_dir)
    return builds.cards_played_together(inp.parsed, inp.lookup, n)


def deck_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deck with its family of near-identical lists, so that slight changes count as one build."""
    inp = Inputs(spark, data_dir)
    return builds.deck_families(inp.parsed, inp.lookup)


def card_packages(spark: SparkSession, data_dir: str, min_decks: int = 10) -> DataFrame:
    """Three or more cards that players put into decks as a unit, in at least ``min_decks`` decks."""
    inp = Inputs(spark, data_dir)
    return packages.card_packages(inp.parsed, inp.lookup, min_decks)
