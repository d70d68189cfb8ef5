"""Jobs over archetypes and name search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.config import DEFAULT_TOP_N
from decklens.operators import archetypes as arch
from decklens.operators import ranking, trends
from decklens.plans.inputs import DEFAULT_AS_OF, Inputs
from decklens.session import dataset_store
from decklens.sinks.store import read_stored, table_path, write_table
from decklens.sources.strings import scan_archetypes as scan_lines


def _entries(inp: Inputs) -> DataFrame:
    return arch.primary_entries(scan_lines(inp.table("string_resource_lines")))


def _terms(inp: Inputs, target: str) -> DataFrame:
    return inp.table("search_terms").filter(F.col("target") == target).select("term_id", "term")


def scan_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archetype entries of every string resource, in file order."""
    return scan_lines(Inputs(spark, data_dir).table("string_resource_lines"))


def archetype_members(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return arch.archetype_members(_entries(inp), inp.datas)


def archetype_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    entries = _entries(inp)
    return arch.archetype_rosters(entries, arch.archetype_members(entries, inp.datas))


def build_archetype_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the archetype table (rosters) and the archetype-card bridge; returns the
    stored rosters."""
    inp = Inputs(spark, data_dir)
    root = dataset_store(spark, data_dir)
    entries = _entries(inp)
    members = arch.archetype_members(entries, inp.datas)
    write_table(members, table_path(root, "archetype_cards"))
    stored_members = read_stored(spark, table_path(root, "archetype_cards"))
    write_table(arch.archetype_rosters(entries, stored_members), table_path(root, "archetypes"))
    return (read_stored(spark, table_path(root, "archetypes"))
            .select("position", "code", "name", "origin_name", "member_ids", "member_count"))


def resolve_card_names(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return arch.resolve_card_names(_terms(inp, "card"), inp.dimension)


def archetype_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return arch.archetype_by_pattern(_terms(inp, "archetype"), inp.dimension)


def _resolved_archetypes(inp: Inputs) -> DataFrame:
    entries = _entries(inp)
    terms = _terms(inp, "archetype")
    rosters = arch.archetype_rosters(entries, arch.archetype_members(entries, inp.datas))
    return arch.resolve_archetypes(terms, entries, rosters, inp.dimension)


def resolve_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resolved_archetypes(Inputs(spark, data_dir))


def resolve_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored search term resolved: card terms to a card, archetype terms to an
    archetype code or a name pattern."""
    inp = Inputs(spark, data_dir)
    cards = arch.resolve_card_names(_terms(inp, "card"), inp.dimension).select(
        "term_id", F.lit("card").alias("target"), F.col("card_id").alias("match_id"), "match_kind", "match_count")
    sets = _resolved_archetypes(inp).select(
        "term_id", F.lit("archetype").alias("target"), F.col("code").alias("match_id"), "match_kind",
        F.col("member_count").alias("match_count"))
    return cards.unionByName(sets)


def filter_by_archetype(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    inp = Inputs(spark, data_dir)
    top = ranking.top_cards(inp.daily, as_of, DEFAULT_TOP_N)
    return arch.filter_by_archetype(top, arch.archetype_members(_entries(inp), inp.datas))


def archetype_leaderboard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    inp = Inputs(spark, data_dir)
    cells = ranking.cell_usage(inp.daily, as_of)
    return arch.archetype_leaderboard(cells, arch.archetype_members(_entries(inp), inp.datas), n)


def archetype_deck_share(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each archetype's share of all decks per period and play mode."""
    inp = Inputs(spark, data_dir)
    entries = _entries(inp)
    return trends.archetype_deck_share(inp.parsed, arch.archetype_members(entries, inp.datas), entries, as_of)
