"""Jobs answering the stored lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.operators import lookups
from decklens.plans.inputs import Inputs
from decklens.plans.replay_jobs import store_all_decks
from decklens.session import cut_lineage


def card_usage_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lookups.card_usage_lookup(inp.table("usage_requests"), inp.daily)


def leaderboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lookups.leaderboard_slice(inp.table("usage_requests"), inp.daily)


def deck_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lookups.deck_count_lookup(inp.table("usage_requests"), inp.deck_counts)


def answer_usage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to requests of all kinds. The daily tables are stored once, so that the three
    kinds of answers do not parse the decks again."""
    inp = Inputs(spark, data_dir)
    return lookups.answer_usage_requests(inp.table("usage_requests"), cut_lineage(inp.daily), cut_lineage(inp.deck_counts))


def serve_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer per request from the stored daily tables of all decks, replays included; decks
    that are not stored yet are added first."""
    store = store_all_decks(spark, data_dir)
    requests = Inputs(spark, data_dir).table("usage_requests")
    return lookups.report_answers(requests, cut_lineage(store.card_usage()), cut_lineage(store.deck_counts()))
