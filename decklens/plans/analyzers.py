"""Analyzers: named units that consume a batch of decks.

An analyzer has four steps: ``update`` turns a batch of decks into its partial result,
``flush`` adds that result to its stored tables, ``rollup`` recomputes its period tables
for a date from what is stored, and ``emit`` returns what it publishes. ``run_analyzers``
feeds one batch (materialised once in the shared checkpoint folder) to every registered
analyzer in turn. Users register their own with ``register``.
"""

from __future__ import annotations

import os
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.config import DEFAULT_TOP_N
from decklens.operators import periods, ranking, usage
from decklens.plans.inputs import DEFAULT_AS_OF, Inputs
from decklens.session import cut_lineage, dataset_store
from decklens.sinks.store import overwrite_partitions, read_if_exists, table_path


class Analyzer(Protocol):
    name: str

    def update(self, decks: DataFrame, lookup: DataFrame) -> DataFrame: ...

    def flush(self, partial: DataFrame, root: str, batch_id: str) -> None: ...

    def rollup(self, spark: SparkSession, root: str, as_of) -> DataFrame: ...

    def emit(self, rolled: DataFrame, as_of) -> DataFrame: ...


class _Stored:
    table = ""
    key: list = []
    measures: list = []

    def flush(self, partial: DataFrame, root: str, batch_id: str) -> None:
        # A row of nulls stands for the batch itself, so one without decks also replaces what it stored before.
        marker = partial.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in partial.schema.fields])
        overwrite_partitions(partial.unionByName(marker).withColumn("batch_id", F.lit(batch_id)), table_path(root, self.table),
                             ["batch_id"])

    def stored(self, spark: SparkSession, root: str) -> DataFrame:
        df = read_if_exists(spark, table_path(root, self.table)).filter(F.col("day").isNotNull())
        return df.groupBy(*self.key).agg(*usage.sum_measures(self.measures))


class CardUsageAnalyzer(_Stored):
    """Daily card usage, its rollups and the top-N leaderboards."""

    name = "card_usage"
    table = "card_usage_daily"
    key = usage.DAILY_KEY
    measures = usage.MEASURES

    def __init__(self, n: int = DEFAULT_TOP_N):
        self.n = n

    def update(self, decks: DataFrame, lookup: DataFrame) -> DataFrame:
        return usage.daily_card_usage(decks, lookup)

    def rollup(self, spark: SparkSession, root: str, as_of) -> DataFrame:
        return ranking.cell_usage(self.stored(spark, root), as_of)

    def emit(self, rolled: DataFrame, as_of) -> DataFrame:
        top = ranking.rank_within(rolled, ranking.CELL, self.n).select(*ranking.TOP_COLUMNS)
        return top.select(F.to_json(F.struct(*top.columns)).alias("record"))


class DeckCountAnalyzer(_Stored):
    """Daily deck counts and their period totals."""

    name = "deck_counts"
    table = "deck_counts_daily"
    key = ["day", "source"]
    measures = ["deck_count"]

    def update(self, decks: DataFrame, lookup: DataFrame) -> DataFrame:
        return usage.daily_deck_counts(decks)

    def rollup(self, spark: SparkSession, root: str, as_of) -> DataFrame:
        return periods.period_deck_counts(self.stored(spark, root), as_of)

    def emit(self, rolled: DataFrame, as_of) -> DataFrame:
        summary = ranking.deck_count_summary(rolled, as_of)
        return summary.select(F.to_json(F.struct(*summary.columns)).alias("record"))


REGISTRY: dict[str, Analyzer] = {}


def register(analyzer: Analyzer) -> None:
    REGISTRY[analyzer.name] = analyzer


register(CardUsageAnalyzer())
register(DeckCountAnalyzer())


def run_batch(spark: SparkSession, decks: DataFrame, lookup: DataFrame, root: str, batch_id: str, as_of,
              analyzers=None) -> DataFrame:
    """Feed one batch of decks to every analyzer; returns ``analyzer, record`` (JSON) of
    everything they emit."""
    batch = cut_lineage(decks)
    out = None
    for analyzer in (analyzers or list(REGISTRY.values())):
        folder = os.path.join(root, analyzer.name)
        analyzer.flush(analyzer.update(batch, lookup), folder, batch_id)
        emitted = analyzer.emit(analyzer.rollup(spark, folder, as_of), as_of)
        emitted = emitted.select(F.lit(analyzer.name).alias("analyzer"), "record")
        out = emitted if out is None else out.unionByName(emitted)
    return out


def run_analyzers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All submissions as one batch through every registered analyzer."""
    inp = Inputs(spark, data_dir)
    root = os.path.join(dataset_store(spark, data_dir), "analyzers")
    return run_batch(spark, inp.parsed, inp.lookup, root, "all", as_of)
