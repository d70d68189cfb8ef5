"""Analyzers over batches of decks made up here, one of the analyzers written by a user."""

import datetime as dt
import json

from pyspark.sql import functions as F

from decklens.operators.catalog import card_lookup
from decklens.plans import analyzers
from decklens.schemas import CARD_DATAS


class LargestDeck(analyzers._Stored):
    """The largest main deck of each day."""

    name, table, key, measures = "largest_deck", "largest", ["day"], ["cards"]

    def update(self, decks, lookup):
        return decks.groupBy("day").agg(F.max(F.size("main")).cast("bigint").alias("cards"))

    def rollup(self, spark, root, as_of):
        return self.stored(spark, root).filter(F.col("day") == F.lit(as_of).cast("date"))

    def emit(self, rolled, as_of):
        return rolled.select(F.to_json(F.struct("cards")).alias("record"))


def test_batches_without_decks_and_retries(spark, tmp_path):
    lookup = card_lookup(spark.createDataFrame([(5, 0, 0, 0, 1, *[0] * 6)], CARD_DATAS))
    some = spark.createDataFrame([(i, dt.date(2024, 5, 15), "athletic", [5] * i, [], []) for i in (1, 3)],
                                 "deck_id bigint, day date, source string, main array<bigint>, ex array<bigint>, side array<bigint>")
    used = [analyzers.CardUsageAnalyzer(), analyzers.DeckCountAnalyzer(), LargestDeck()]

    def run(decks, batch_id):
        rows = analyzers.run_batch(spark, decks, lookup, str(tmp_path), batch_id, "2024-05-15", used).collect()
        found = {}
        for r in rows:
            found.setdefault(r.analyzer, []).append(json.loads(r.record))
        day = [r["deck_count"] for r in found["deck_counts"] if r["period"] == "day" and r["source"] == "athletic"]
        return day, [r["numbers"] for r in found.get("card_usage", []) if r["period"] == "day"], [r["cards"] for r in found.get("largest_deck", [])]

    assert run(some.limit(0), "first") == ([0], [], [])
    assert run(some, "second") == run(some, "second") == ([2], [4], [3])
    assert run(some.limit(0), "second") == ([0], [], [])
