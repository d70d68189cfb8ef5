"""Catalog, archetype and report tables derived by hand from two decks and five cards made up here."""

import datetime as dt
import json
import os

import pytest

from decklens.plans import archetype_jobs, calendar_jobs, deck_jobs, store_jobs, usage_jobs
from decklens.schemas import CARD_DATAS, CARD_TEXTS, DECK_SUBMISSIONS, SEARCH_TERMS, STRING_RESOURCE_LINES, UPLOAD_FILES
from decklens.session import dataset_store
from tests.conftest import write_table

MONSTER, SPELL, TRAP, EFFECT, QUICKPLAY, XYZ, PENDULUM = 1, 2, 4, 1 << 5, 1 << 16, 1 << 23, 1 << 24
WARRIOR, DRAGON, LIGHT, DARK = 1, 1 << 13, 1 << 4, 1 << 5


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    at = lambda day: dt.datetime(2024, 5, day, 12, tzinfo=dt.timezone.utc)
    write_table(path, "deck_submissions", DECK_SUBMISSIONS, [
        (1, "text", "100\n100\n101\n200\n999\n", "athletic", None, "a", at(15)),
        (2, "text", "100\n200\n200\n300\n!side\n400\n", "entertain", None, "b", at(14))])
    write_table(path, "card_datas", CARD_DATAS, [
        (100, 1, 0, 0x1002, MONSTER | EFFECT, 1500, -2, 4, WARRIOR, DARK, 0),
        (101, 1, 100, 0x1002, MONSTER | EFFECT, 1500, -2, 4, WARRIOR, DARK, 0),
        (200, 1, 0, 0x2 << 16, SPELL | QUICKPLAY, 0, 0, 0, 0, 0, 0),
        (300, 1, 0, 0, MONSTER | XYZ | PENDULUM, 2500, 2000, 3 | 5 << 16 | 7 << 24, DRAGON, LIGHT, 0),
        (400, 1, 0, 0, TRAP, 0, 0, 0, 0, 0, 0)])
    write_table(path, "card_texts", CARD_TEXTS, [
        ("zh-CN", 100, "Alpha", "d1"), ("zh-CN", 101, "Alpha", "d1"), ("zh-CN", 200, "Beta Bolt", ""), ("zh-CN", 300, "Gamma", "d3\nmore"),
        ("en-US", 100, "Alpha EN", "e1"), ("en-US", 400, "Trap EN", "e4")])
    write_table(path, "string_resource_lines", STRING_RESOURCE_LINES, [
        ("strings.conf", 1, "!setname 0x2 Bet\tOrigin"), ("strings.conf", 2, "!setname 0x1002 Sub"), ("strings.conf", 3, "!setname 0x9 Empty")])
    write_table(path, "search_terms", SEARCH_TERMS, [
        (1, "card", "Alpha"), (2, "card", "bolt"), (3, "card", "zzz"), (4, "archetype", "Origin"), (5, "archetype", "4098"),
        (6, "archetype", "mma"), (7, "archetype", "zzz")])
    write_table(path, "upload_files", UPLOAD_FILES, [])
    return path


def keyed(df, key):
    """Rows by one column, or by a tuple of columns, with the other values as a tuple."""
    names = [key] if isinstance(key, str) else list(key)
    return {(r[key] if isinstance(key, str) else tuple(r[k] for k in key)): tuple(r[c] for c in df.columns if c not in names) for r in df.collect()}


def test_archetypes(spark, folder):
    rosters = {r.code: (r.name, r.member_ids, r.member_count) for r in archetype_jobs.archetype_rosters(spark, folder).collect()}
    assert rosters == {2: ("Bet", [100, 101, 200], 3), 0x1002: ("Sub", [100, 101], 2), 9: ("Empty", [], 0)}
    stored = archetype_jobs.build_archetype_catalog(spark, folder).collect()
    assert {r.code: (r.name, r.member_ids, r.member_count) for r in stored} == rosters
    bridge = spark.read.parquet(os.path.join(dataset_store(spark, folder), "archetype_cards"))
    assert sorted((r.code, r.card_id) for r in bridge.collect()) == [(2, 100), (2, 101), (2, 200), (0x1002, 100), (0x1002, 101)]
    assert keyed(archetype_jobs.resolve_search_terms(spark, folder), "term_id") == {
        1: ("card", 100, "exact", 1), 2: ("card", 200, "contains", 1), 3: ("card", None, None, 0), 4: ("archetype", 2, "entry", 3),
        5: ("archetype", 0x1002, "entry", 2), 6: ("archetype", None, "pattern", 1), 7: ("archetype", None, None, 0)}
    resolved = {r.term_id: (r.term, r.match_kind, r.code) for r in archetype_jobs.resolve_archetypes(spark, folder).collect()}
    assert resolved == {4: ("Origin", "entry", 2), 5: ("4098", "entry", 0x1002), 6: ("mma", "pattern", None), 7: ("zzz", None, None)}


def test_leaderboards_of_archetypes(spark, folder):
    flagged = archetype_jobs.filter_by_archetype(spark, folder)
    assert flagged.count() == usage_jobs.top_cards(spark, folder).count()
    assert {r.card_id: r.archetype_codes for r in flagged.collect()} == {100: [2, 0x1002], 200: [2], 300: [], 400: []}
    board = archetype_jobs.archetype_leaderboard(spark, folder).filter("period = 'week'")
    found = sorted((r.code, r.source, r.category, r["rank"], r.card_id, r.frequency, r.numbers) for r in board.collect())
    assert found == [(2, "athletic", "monster", 1, 100, 2, 3), (2, "athletic", "spell", 1, 200, 1, 1),
                     (2, "entertainment", "monster", 1, 100, 1, 1), (2, "entertainment", "spell", 1, 200, 1, 2),
                     (0x1002, "athletic", "monster", 1, 100, 2, 3), (0x1002, "entertainment", "monster", 1, 100, 1, 1)]


def test_summaries_hold_every_cell(spark, folder):
    counts = keyed(usage_jobs.deck_count_summary(spark, folder).drop("as_of"), ("period", "source"))
    assert counts == {(p, s): (0 if (p, s) == ("day", "entertainment") else 1,)
                      for p in ("day", "week", "halfmonth", "month", "season") for s in ("athletic", "entertainment")}
    cells = keyed(usage_jobs.leaderboard_summary(spark, folder).drop("as_of"), ("period", "source", "category"))
    assert len(cells) == 50 and sum(n for n, _ in cells.values()) == 2 + 4 * 6
    assert all(n == len(cards) for n, cards in cells.values())
    assert cells["day", "athletic", "monster"][1] == [(1, 100, 2, 3, 1, 1, 0, "Alpha")]
    assert cells["week", "entertainment", "side"][1] == [(1, 400, 1, 1, 1, 0, 0, None)]
    assert cells["day", "entertainment", "ex"] == (0, [])


def test_report_document(spark, folder):
    rows = store_jobs.export_report_json(spark, folder).collect()
    assert [r.as_of for r in rows] == [dt.date(2024, 5, 15)]
    document = json.loads(rows[0].document)
    card = {"rank": 1, "card_id": 100, "frequency": 2, "numbers": 3, "put_one": 1, "put_two": 1, "put_three": 0, "name": "Alpha"}
    assert set(document) == {"day", "week", "halfmonth", "month", "season", "time"} and document["time"] == 1715731200
    assert document["day"]["athletic"] == {"monster": [card], "spell": [{**card, "card_id": 200, "frequency": 1, "numbers": 1, "put_two": 0,
                                                                           "name": "Beta Bolt"}], "trap": [], "side": [], "ex": []}
    assert document["season"]["entertainment"]["side"][0]["name"] is None
    stored = spark.read.text(os.path.join(dataset_store(spark, folder), "report_json", "as_of=2024-05-15"))
    assert [json.loads(r.value) for r in stored.select("value").collect()] == [document]


def test_calendar_report_and_archive(spark, folder):
    expected = {1: (100, "/img/100.jpg", "Alpha", "效果怪兽", 2, 1, 1, 0), 2: (200, "/img/200.jpg", "Beta Bolt", "速攻魔法", 1, 1, 0, 0),
                3: (999, "/img/999.jpg", "神秘卡片[999]", "神秘类别", 1, 1, 0, 0)}
    table = calendar_jobs.ranked_report_table(spark, folder).filter("label = 'Day_2024_5_15'").drop("label")
    assert keyed(table, "rank") == expected
    for _ in range(2):  # a second close changes nothing
        archive = store_jobs.calendar_archive(spark, folder, as_of="2024-05-18")
        kept = sorted((r.label, r.card_id, r.frequency) for r in archive.collect())
        assert kept == [("Day_2024_5_14", 100, 1), ("Day_2024_5_14", 200, 1), ("Day_2024_5_14", 300, 1), ("Day_2024_5_14", 400, 1),
                        ("Day_2024_5_15", 100, 2), ("Day_2024_5_15", 200, 1), ("Day_2024_5_15", 999, 1),
                        ("Week_2024_19", 100, 3), ("Week_2024_19", 200, 2), ("Week_2024_19", 300, 1), ("Week_2024_19", 400, 1), ("Week_2024_19", 999, 1)]
    report = spark.read.parquet(os.path.join(dataset_store(spark, folder), "calendar_report", "as_of=2024-05-18"))
    assert sorted((r.label, r["rank"], r.card_id) for r in report.collect())[:2] == [("Week_2024_19", 1, 100), ("Week_2024_19", 2, 200)]


def test_entities_as_json(spark, folder):
    found = {(r.entity, r.entity_id): json.loads(r.document) for r in deck_jobs.export_entities_json(spark, folder).collect()}
    assert sum(kind == "deck" for kind, _ in found) == 2 and sum(kind == "card" for kind, _ in found) == 4
    assert sum(kind == "archetype" for kind, _ in found) == 3
    assert found["deck", "2"] == {"deck_id": 2, "day": "2024-05-14", "source": "entertainment", "main": [100, 200, 200], "ex": [300], "side": [400]}
    assert found["card", "300"]["names"] == {"en-US": "??", "zh-CN": "Gamma"} and found["card", "100"]["description"] == "d1"
