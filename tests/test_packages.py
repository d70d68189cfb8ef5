"""Card packages against brute force, on decks made up here."""

import itertools
import random

import pytest

from decklens.operators.catalog import card_lookup
from decklens.operators.packages import card_packages
from decklens.schemas import CARD_DATAS


def brute_force(sets, min_decks):
    """All packages of small decks, by counting every subset of three or more of their cards."""
    held = {c: sum(c in s for s in sets) for s in sets for c in s}
    subsets = {frozenset(x) for s in set(sets) for k in range(3, len(s) + 1) for x in itertools.combinations(s, k)}
    found = {}
    for cards in subsets:
        decks = sum(cards <= s for s in sets)
        if decks >= min_decks and all(2 * decks >= held[c] for c in cards):
            found[cards] = (decks, decks / max(held[c] for c in cards))
    return {tuple(sorted(s)): v for s, v in found.items() if not any(s < t for t in found)}


def packages_of(spark, lists, min_decks):
    rows = [(i, main, ex, [1, 2, 3]) for i, (main, ex) in enumerate(lists)]
    decks = spark.createDataFrame(rows, "deck_id bigint, main array<bigint>, ex array<bigint>, side array<bigint>")
    # Cards 1 to 59, of which 50 is an artwork of 40.
    cards = spark.createDataFrame([(i, 0, 40 if i == 50 else 0, 0, 1, *[0] * 6) for i in range(1, 60)], CARD_DATAS)
    rows = card_packages(decks, card_lookup(cards), min_decks).collect()
    found = {tuple(r.cards): (r.deck_count, r.cohesion) for r in rows}
    assert len(found) == len(rows) and all(r.card_count == len(r.cards) for r in rows)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_packages_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    units = [rng.sample(range(1, 50), rng.randrange(3, 8)) for _ in range(9)]
    lists = []
    for _ in range(160):
        main = [c for unit in rng.sample(units, rng.randrange(1, 3)) for c in unit if rng.random() < 0.9]
        main = [50 if c == 40 and rng.random() < 0.5 else c for c in main] + rng.choices(range(1, 50), k=1)
        lists.append((main + main[:2] + [999], [rng.randrange(1, 50)] if rng.random() < 0.3 else None))
    lists += [([3, 13, 23, 33], [43])] * 12 + [([], []), (None, None), ([999, 998, 997], [])]
    sets = [frozenset(40 if c == 50 else c for c in (main or []) + (ex or []) if c < 60) for main, ex in lists]
    expected = brute_force(sets, 5)
    assert packages_of(spark, lists, 5) == expected and len(expected) > 2


def test_a_large_list_copied_often_is_one_package(spark):
    lists = [(list(range(1, 50)), [])] * 10 + [([1, 2], [])] * 10 + [([3, 4], [])] * 11
    assert packages_of(spark, lists, 10) == {(1, 2, *range(5, 50)): (10, 0.5)}
    assert packages_of(spark, lists[:9], 10) == {}
    assert packages_of(spark, [], 10) == {}
