"""Hand-derived cases of deck parsing, classification and daily usage."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from decklens.functions.decktext import parse_deck_text
from decklens.operators import usage
from decklens.plans import deck_jobs, usage_jobs
from tests.conftest import rows_of

T0 = dt.datetime(2024, 5, 15, 10, 0, tzinfo=dt.timezone.utc)


def card(card_id, alias, type_):
    return (card_id, 1, alias, 0, type_, 0, 0, 0, 0, 0, 0)


CATALOG = [card(100, 0, 33), card(101, 100, 33), card(140, 100, 33), card(200, 0, 65538), card(300, 0, 4),
           card(400, 0, 8225)]


def sub(sid, payload, channel="text", source="athletic", time_raw=None, received=T0):
    return (sid, channel, payload, source, time_raw, "srv", received)


def lines(*items):
    return "\n".join(items) + "\n"


ONE_DECK = lines("#main", "100", "100", "101", "140", "200", "200", "200", "200", "999", "junk",
                 "#extra", "400", "!side", "300", "300", "300", "100")


def test_parse_matches_line_rules(spark):
    # Unindented "#main"/"#extra" are comments; indented markers switch the zone.
    df = spark.createDataFrame([(ONE_DECK,), (" #extra\n1\n",), ("!side\n3\n#main\n4\n",),
                                ("﻿#created\r\n12abc\r\n\r\n+\n  \n１２\n1_000\n",)], "t string")
    got = [r["d"].asDict() for r in df.select(parse_deck_text("t").alias("d")).collect()]
    assert got[0] == {"main": [100, 100, 101, 140, 200, 200, 200, 200, 999, 0, 400], "ex": [],
                      "side": [300, 300, 300, 100]}
    assert got[1] == {"main": [], "ex": [1], "side": []}
    assert got[2] == {"main": [], "ex": [], "side": [3, 4]}
    assert got[3] == {"main": [0, 12, 0, 0, 0, 1000], "ex": [], "side": []}


def test_one_deck_end_to_end(spark, small_tables):
    # The deck's "#extra" line is unindented, so 400 stays in main and is moved by type.
    folder = small_tables([sub(1, ONE_DECK)], CATALOG)
    got = rows_of(usage_jobs.daily_card_usage(spark, folder), "card_id", "category", "frequency", "numbers",
                  "put_one", "put_two", "put_three")
    assert got == sorted([
        (100, "monster", 2, 3, 1, 1, 0), (140, "monster", 1, 1, 1, 0, 0), (200, "spell", 1, 4, 0, 0, 0),
        (999, "unknown", 1, 1, 1, 0, 0), (0, "unknown", 1, 1, 1, 0, 0), (400, "ex", 1, 1, 1, 0, 0),
        (300, "side", 1, 3, 0, 0, 1), (100, "side", 1, 1, 1, 0, 0)])


def test_json_extra_card_left_in_main_is_dropped(spark, small_tables):
    folder = small_tables([sub(1, '{"main": [400], "ex": [400]}', channel="json", source=None),
                           sub(2, '{"main": ["12abc", 1.5, null, 100], "side": null, "name": "x"}', channel="json"),
                           sub(3, '{"main": [1, 2', channel="json"), sub(4, "[1, 2]", channel="json")], CATALOG)
    usage = rows_of(usage_jobs.daily_card_usage(spark, folder), "card_id", "category", "source", "numbers")
    assert (400, "ex", "unknown", 1) in usage
    assert (400, "monster", "unknown", 1) not in usage
    decks = {r["deck_id"]: r for r in deck_jobs.ingest_submissions(spark, folder).collect()}
    assert sorted(decks) == [1, 2]
    assert decks[2]["main"] == [12, 0, 0, 100]
    assert decks[1]["main"] == [400] and decks[1]["ex"] == [400]


def test_size_limits_and_repeats(spark, small_tables):
    file_ok = "1\n" * 1536  # 3,072 bytes
    rows = [sub(1, file_ok, channel="file"), sub(2, file_ok + "1", channel="file"),
            sub(3, "é" * 4097, channel="text"), sub(4, "100\n"), sub(4, "100\n")]
    folder = small_tables(rows, CATALOG)
    admitted = rows_of(deck_jobs.admit_submissions(spark, folder), "submission_id", "size", "accepted", "reason")
    assert admitted == [(1, 3072, True, None), (2, 3073, False, "too_large"), (3, 8194, False, "too_large"),
                        (4, 4, True, None)]
    counts = usage_jobs.daily_deck_counts(spark, folder).collect()
    assert [(r["source"], r["deck_count"]) for r in counts] == [("athletic", 2)]


@pytest.mark.parametrize("time_raw,expected", [
    (None, "2024-05-15"), ("", "2024-05-15"), ("Yesterday", "2024-05-14"), ("TOMORROW", "2024-05-16"),
    ("now", "2024-05-15"), ("1700000000", "2023-11-14"), ("2015-4-6", "2015-04-06"), ("2024-02-30", "2024-05-15"),
    ("2024/03/05", "2024-05-15"), ("31-12-2023", "2024-05-15"), ("soon", "2024-05-15"), (" ", "2024-05-15"),
])
def test_event_day(spark, small_tables, time_raw, expected):
    folder = small_tables([sub(1, "1\n", time_raw=time_raw)], CATALOG)
    got = deck_jobs.resolve_event_day(spark, folder).collect()[0]["day"]
    assert got == dt.date.fromisoformat(expected)


def test_sources_are_exact(spark, small_tables):
    raws = ["athletic", "entertain", "entertainment", "handWritten", "handwritten", "Athletic", " athletic", "", None]
    folder = small_tables([sub(i, "1\n", source=s) for i, s in enumerate(raws)], CATALOG)
    got = dict(rows_of(deck_jobs.ingest_submissions(spark, folder), "deck_id", "source"))
    assert [got[i] for i in range(len(raws))] == ["athletic", "entertainment", "entertainment", "handwritten",
                                                  "handwritten", "unknown", "unknown", "unknown", "unknown"]


def test_fused_usage_equals_step_by_step(spark, sf_dir):
    """The one-pass daily usage equals split -> zone copies -> classify -> vector -> fold -> sum."""
    from decklens.operators import decks as deck_ops, usage
    from decklens.plans.inputs import Inputs

    inp = Inputs(spark, sf_dir)
    vectors = deck_ops.usage_vector(deck_ops.classify_cards(deck_ops.zone_card_copies(inp.decks), inp.lookup))
    stepwise = usage.usage_from_vectors(vectors, inp.lookup, inp.decks.select("deck_id", "day", "source"))
    assert stepwise.exceptAll(inp.daily).count() == 0
    assert inp.daily.exceptAll(stepwise).count() == 0


def test_usage_laws(spark, sf_dir):
    daily = usage_jobs.daily_card_usage(spark, sf_dir)
    bad = daily.filter((F.col("numbers") < F.col("frequency")) |
                       (F.col("frequency") < F.col("put_one") + F.col("put_two") + F.col("put_three")))
    assert bad.count() == 0


def test_copies_are_counted_from_neighbouring_entries(spark):
    lookup = spark.createDataFrame([(c, 33, c) for c in range(1, 13)], "card_id bigint, card_type bigint, canonical_id bigint")
    main = [c for n in range(12) for c in range(n + 1, 13)]  # card 1 once, card 2 twice and so on
    decks = spark.createDataFrame([(1, T0.date(), "athletic", main, None, [5] * 9), (2, T0.date(), "athletic", [None, 3, 3], [], [])],
                                  "deck_id bigint, day date, source string, main array<bigint>, ex array<bigint>, side array<bigint>")
    daily = usage.daily_card_usage(decks, lookup)
    expected = [(c, "monster", 1, c, int(c == 1), int(c == 2), int(c == 3)) for c in range(1, 13) if c != 3]
    expected += [(3, "monster", 2, 5, 0, 1, 1), (5, "side", 1, 9, 0, 0, 0)]
    columns = ("card_id", "category", "frequency", "numbers", "put_one", "put_two", "put_three")
    assert rows_of(daily, *columns) == sorted(expected)
    assert rows_of(usage.daily_card_usage(decks, lookup, fold_aliases="before"), *columns) == sorted(expected)
    assert "lambda" not in daily._jdf.queryExecution().toString()  # no function is called for each entry of a list
