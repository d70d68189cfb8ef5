"""Sums over windows from running totals against plain sums, on usage made up here."""

import datetime as dt
import random

from decklens.operators.periods import rollup_many
from tests.conftest import executed_nodes, metric

START = dt.date(2024, 1, 1)


def test_many_windows_equal_plain_sums(spark):
    rng = random.Random(2)
    day = lambda n: START + dt.timedelta(n)
    rows = [(rng.randrange(6), rng.choice("ab"), day(rng.randrange(60)), rng.randrange(-3, 9)) for _ in range(150)]
    windows = [(day(hi), f"p{length}", mode, day(hi - length), day(hi)) for length in (0, 1, 7, 50)
               for hi in rng.sample(range(-5, 90), 12) for mode in "ab" if rng.random() < 0.7]
    daily = spark.createDataFrame(rows, "card_id bigint, source string, day date, n bigint")
    asked = spark.createDataFrame(windows, "as_of date, period string, source string, lo date, hi date")
    expected = {}
    for as_of, period, mode, lo, hi in windows:
        for card, source, on, n in rows:
            if source == mode and lo < on <= hi:
                expected[as_of, period, mode, card] = expected.get((as_of, period, mode, card), 0) + n
    found = rollup_many(daily, asked, ["source"], ["card_id"], ["n"])
    assert {tuple(r)[:4]: r.n for r in found.collect()} == expected and expected

    everywhere = {}
    for as_of, period, lo, hi in {(w[0], w[1], w[3], w[4]) for w in windows}:
        for card, source, on, n in rows:
            if lo < on <= hi:
                everywhere[as_of, period, source] = everywhere.get((as_of, period, source), 0) + n
    found = rollup_many(daily, asked.drop("source").distinct(), key=["source"], measures=["n"])
    assert {tuple(r)[:3]: r.n for r in found.collect()} == everywhere
    assert rollup_many(daily, asked.limit(0), ["source"], ["card_id"], ["n"]).collect() == []


def test_cards_without_rows_in_a_window_are_not_summed_for_it(spark):
    """Twenty cards played on the first day only, one card played every day, and a window for each day."""
    day = lambda n: START + dt.timedelta(n)
    rows = [(card, day(0), 1) for card in range(1, 21)] + [(0, day(n), 1) for n in range(30)]
    daily = spark.createDataFrame(rows, "card_id bigint, day date, n bigint")
    windows = spark.createDataFrame([(day(n), "day", day(n - 1), day(n)) for n in range(30)], "as_of date, period string, lo date, hi date")
    found = rollup_many(daily, windows, key=["card_id"], measures=["n"])
    joined = next(node for node in executed_nodes(found) if "Join" in node.nodeName())
    assert found.count() == 50
    # Both ends of each window with rows, but for those that begin before the first row.
    assert metric(joined, "numOutputRows") == 50 + 29
