"""Deck families and card partners against brute force, on decks made up here."""

import itertools
import random

import pytest

from decklens.operators import decks as deck_ops
from decklens.operators.catalog import card_lookup
from decklens.schemas import CARD_DATAS

FUSION = 1 << 6


@pytest.fixture
def lookup(spark):
    """Cards 1 to 299; 200 to 209 are artworks of 190 to 199, and 280 on are fusion cards."""
    rows = [(i, 0, i - 10 if 200 <= i < 210 else 0, 0, FUSION if i >= 280 else 1, *[0] * 6) for i in range(1, 300)]
    return card_lookup(spark.createDataFrame(rows, CARD_DATAS))


def deck_table(spark, lists):
    rows = [(i, main, ex, [1, 2, 3]) for i, (main, ex) in enumerate(lists)]
    return spark.createDataFrame(rows, "deck_id bigint, main array<bigint>, ex array<bigint>, side array<bigint>")


def canonical(card):
    return card - 10 if 200 <= card < 210 else card


def changed(rng, cards, times):
    cards = list(cards)
    for _ in range(times):
        cards[rng.randrange(len(cards))] = rng.randrange(1, 300)
    rng.shuffle(cards)
    return cards


def test_extra_deck_split_keeps_order_without_a_shuffle(spark, lookup):
    lists = [([290, 3, 999, 281, 1, 3], []), ([290, 3], [5]), ([], []), ([290], None), (None, None), ([None, 290, 2], [])]
    split = deck_ops.split_extra_deck(deck_table(spark, lists), lookup)
    found = {r.deck_id: (r.main, r.ex) for r in split.collect()}
    assert found == {0: ([3, 999, 1, 3], [290, 281]), 1: ([290, 3], [5]), 2: ([], []), 3: ([], [290]), 4: (None, None), 5: ([None, 2], [290])}
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
