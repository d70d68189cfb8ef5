"""Shared input wiring for the jobs: raw tables, parsed decks, the card lookup and the
daily tables derived from them."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from decklens.operators import catalog, decks as deck_ops, usage
from decklens.session import prepare
from decklens.sources import submissions as subs
from decklens.tables import read_table

DEFAULT_AS_OF = "2024-05-15"


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of an ISO date-time read as UTC."""
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp()) * 1_000_000 + value.microsecond


class Inputs:
    """Lazily built DataFrames over one folder of input tables.

    ``tz`` is the time zone whose days decks are counted under. ``bad_lines="drop"`` leaves out
    deck entries that name no card. ``fold_aliases="before"`` counts a card and its alternate
    artworks in one deck as copies of one card.
    """

    def __init__(self, spark: SparkSession, data_dir: str, tz: str = "UTC", bad_lines: str = "keep", fold_aliases: str = "after"):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self.tz, self.bad_lines, self.fold_aliases = tz, bad_lines, fold_aliases

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def submissions(self) -> DataFrame:
        return self.table("deck_submissions")

    @cached_property
    def datas(self) -> DataFrame:
        return self.table("card_datas")

    @cached_property
    def texts(self) -> DataFrame:
        return self.table("card_texts")

    @cached_property
    def lookup(self) -> DataFrame:
        return catalog.card_lookup(self.datas)

    @cached_property
    def parsed(self) -> DataFrame:
        """Accepted decks before the extra-deck split."""
        return subs.parsed_decks(self.submissions, self.tz, self.bad_lines)

    @cached_property
    def decks(self) -> DataFrame:
        """Accepted decks after the extra-deck split."""
        return deck_ops.split_extra_deck(self.parsed, self.lookup)

    @cached_property
    def daily(self) -> DataFrame:
        return usage.daily_card_usage(self.parsed, self.lookup, fold_aliases=self.fold_aliases)

    @cached_property
    def deck_counts(self) -> DataFrame:
        return usage.daily_deck_counts(self.parsed)

    @cached_property
    def dimension(self) -> DataFrame:
        return catalog.card_dimension(self.datas, self.texts)
