"""One store for all kinds of decks, the upload stream, card trends and archetype shares."""

import datetime as dt

from pyspark.sql import functions as F

from decklens.operators import decks as deck_ops
from decklens.operators import trends
from decklens.plans import archetype_jobs, usage_jobs
from decklens.plans.inputs import Inputs
from decklens.schemas import UPLOAD_FILES


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_zones_relabelled_as_the_split_moves_cards(spark, sf_dir):
    inp = Inputs(spark, sf_dir)
    assert _same(deck_ops.split_zone_copies(inp.parsed, inp.lookup), deck_ops.zone_card_copies(inp.decks))


def test_card_trends_by_hand(spark):
    day = dt.date(2024, 5, 15)
    daily = spark.createDataFrame(
        [(1, "monster", day, "athletic", 3, 5, 1, 2, 0), (2, "monster", day, "athletic", 1, 1, 1, 0, 0),
         (2, "monster", day - dt.timedelta(7), "athletic", 4, 4, 4, 0, 0),
         (3, "monster", day - dt.timedelta(60), "athletic", 9, 9, 9, 0, 0)],
        "card_id long, category string, day date, source string, frequency long, numbers long, put_one long, put_two long, put_three long")
    counts = spark.createDataFrame([(day, "athletic", 4), (day - dt.timedelta(7), "athletic", 8)],
                                   "day date, source string, deck_count long")
    rows = {(r.period, r.card_id): r[5:] for r in trends.card_trends(daily, counts, day).collect()}
    assert rows["week", 1] == (3, 0, 0.75, 0.0, 1, None, None)
    assert rows["week", 2] == (1, 4, 0.25, 0.5, 2, 1, -1)
    assert rows["month", 2] == (5, 0, 5 / 12, 0.0, 1, None, None)
    assert not any(card == 3 for _, card in rows)


def test_deck_archetype_takes_most_copies_then_first_position(spark):
    members = spark.createDataFrame([(0, 10), (1, 11), (2, 11), (2, 12)], "position int, card_id long")
    decks = spark.createDataFrame(
        [(1, [10, 11], [], [11, 11]), (2, [10, 11], [12], []), (3, [99], None, [10]), (4, None, None, None)],
        "deck_id long, main array<long>, ex array<long>, side array<long>").selectExpr("*", "current_date() day", "'x' source")
    assert {r.deck_id: r.position for r in trends.deck_archetypes(decks, members).collect()} == {1: 0, 2: 2, 3: -1, 4: -1}


def test_archetype_shares_cover_all_decks(spark, sf_dir):
    shares = archetype_jobs.archetype_deck_share(spark, sf_dir)
    totals = shares.groupBy("period", "source").agg(F.sum("deck_count").alias("deck_count"), F.sum("share").alias("share"))
    assert totals.filter("abs(share - 1) > 1e-9").count() == 0
    assert _same(totals.drop("share"), usage_jobs.period_deck_counts(spark, sf_dir).select("period", "source", "deck_count"))


def test_one_huge_deck_is_counted_exactly(spark):
    # Made up for the test: 50,000 entries of 40,000 cards, far too many to compare each with each.
    ids = F.transform(F.sequence(F.lit(0), F.lit(49_999)), lambda i: (i * 7 % 40_000).cast("bigint"))
    deck = spark.range(1).select(F.lit(1).alias("deck_id"), ids.alias("main"), F.array().cast("array<bigint>").alias("ex"),
                                 F.lit(None).cast("array<bigint>").alias("side"))
    counts = deck_ops.zone_card_copies(deck).groupBy("copies").count()
    assert {r.copies: r["count"] for r in counts.collect()} == {1: 30_000, 2: 10_000}
