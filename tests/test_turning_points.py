"""Stretches of constant popularity against all possible divisions, on decks made up here."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from decklens.operators.catalog import card_lookup
from decklens.operators.turning_points import divide, usage_turning_points
from decklens.schemas import CARD_DATAS

START = dt.date(2024, 1, 1)


def cheapest(played, decks):
    """The bounds of the best of all divisions."""
    days = len(decks)

    def cost(a, b):
        n, k = sum(decks[a:b]), sum(played[a:b])
        return -2 * sum(x * math.log(x / n) for x in (k, n - k) if x)

    found = []
    for size in range(days):
        for cuts in itertools.combinations(range(1, days), size):
            bounds = [0, *cuts, days]
            found.append((round(sum(map(cost, bounds, bounds[1:])) + 3 * math.log(days) * size, 7), size, bounds))
    return min(found)[2]


def test_divisions_equal_brute_force():
    rng = random.Random(5)
    for _ in range(12):
        days = rng.randrange(1, 10)
        decks = [rng.randrange(1, 60) for _ in range(days)] if rng.random() < 0.6 else [40] * days
        played = [[int(n * rate) for n, rate in zip(decks, rng.choices([0, 0, 0.5, 1], k=days))] for _ in range(10)]
        assert divide(np.array(played), np.array(decks)) == [cheapest(p, decks) for p in played]


def test_planted_changes_are_found(spark):
    # Card 2 is an artwork of card 1, card 3 is in half of all decks, card 4 comes up on the 21st day, 99 is unknown.
    cards = card_lookup(spark.createDataFrame([(i, 0, 1 if i == 2 else 0, *[0] * 8) for i in range(1, 6)], CARD_DATAS))
    rows = []
    for day in range(40):
        for i in range(20):
            main = [1, 1, 99] + [3] * (i % 2) + [4] * (day >= 20 and i < 15)
            rows.append((len(rows), START + dt.timedelta(day + (day >= 30)), main, [None, 2], None))  # no decks on one day
    rows.append((len(rows), START, [], None, []))
    decks = spark.createDataFrame(rows, "deck_id bigint, day date, main array<bigint>, ex array<bigint>, side array<bigint>")
    found = {(r.card_id, r.stretch): tuple(r)[2:6] for r in usage_turning_points(decks, cards).collect()}
    day = lambda n: START + dt.timedelta(n)
    assert found == {(1, 1): (day(0), day(40), 801, 800), (3, 1): (day(0), day(40), 801, 400),
                     (4, 1): (day(0), day(19), 401, 0), (4, 2): (day(20), day(40), 400, 300)}
    assert usage_turning_points(decks.limit(0), cards).collect() == []
