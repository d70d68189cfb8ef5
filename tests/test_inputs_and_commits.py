"""Exact reading of odd inputs, and stores that stay whole. All bodies here are made up."""

import datetime as dt
import lzma
import struct

import pytest
from pyspark.sql import functions as F

from decklens.functions.deckjson import is_json_object, parse_deck_json, parse_json_value
from decklens.functions.timeparse import day_from_text
from decklens.sinks.export import write_deck_files


def test_json_bodies_are_one_object(spark):
    bodies = ['{"main":[" 12", "7x", 5]}', '{"main":[1]} trailing', '{"main":[1]}, {}', "[1]", "", '{"main":', ' {"main":[3]}\n']
    parsed = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").withColumn("v", parse_json_value("body"))
    rows = parsed.select("i", is_json_object("v").alias("ok"), parse_deck_json("v").alias("deck")).orderBy("i").collect()
    assert [r.ok for r in rows] == [True, False, False, False, False, False, True]
    assert rows[0].deck.main == [12, 7, 5] and rows[6].deck.main == [3]


def test_json_lists_of_integers_and_mixed_ones(spark):
    bodies = ['{"main":[1,null,-2],"ex":[null],"side":[]}', '{"main":[1,2.0,true],"ex":[99999999999999999999,3],"side":[1,[2]]}']
    decks = [r.deck for r in spark.createDataFrame(list(enumerate(bodies)), "i int, body string").orderBy("i").select(
        parse_deck_json(parse_json_value("body")).alias("deck")).collect()]
    assert decks[0].asDict() == {"main": [1, 0, -2], "ex": [0], "side": []}
    assert decks[1].asDict() == {"main": [1, 0, 0], "ex": [0, 3], "side": [1, 0]}


def test_dates_end_with_the_text(spark):
    today = dt.date(2024, 5, 1)
    rows = spark.createDataFrame([("2024-3-5",), ("2024-3-5\n",), ("1700000000\n",)], "t string").select(
        day_from_text("t", F.lit(today)).alias("day")).collect()
    assert [r.day for r in rows] == [dt.date(2024, 3, 5), today, today]


def test_deck_files(spark, tmp_path):
    write_deck_files(spark.createDataFrame([(1, "#main\n5\n"), (2, "")], "deck_id long, text string"), str(tmp_path / "decks"))
    assert {p.name: p.read_text() for p in (tmp_path / "decks").iterdir()} == {"1.ydk": "#main\n5\n", "2.ydk": ""}
