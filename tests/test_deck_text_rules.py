"""The deck-text parse checked against a plain-Python statement of the line rules, over
every text payload of the test tables and some hand-made edge cases."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from decklens.functions.decktext import parse_deck_text, parse_deck_text_general

LEADING = re.compile(r"[+-]?[0-9]+(?:_[0-9]+)*")
ASCII_WS = " \t\n\x0b\x0c\r"
SWITCH = {"#main": "main", "#extra": "ex", "!side": "side"}


def python_parse(text):
    zones = {"main": [], "ex": [], "side": []}
    zone = "main"
    for line in text.split("\n"):
        if line in ("", "\r") or line.startswith("#"):
            continue
        token = line.strip(ASCII_WS)
        if token in SWITCH:
            zone = SWITCH[token]
            continue
        m = LEADING.match(token)
        value = int(m.group(0).replace("_", "")) if m else 0
        zones[zone].append(value if -2**63 <= value < 2**63 else 0)
    return zones


EDGE_CASES = [
    "#main\n1\n2\n#extra\n3\n!side\n4\n", " #extra\n1\n #main\n2\n", "!side\n3\n#main\n4\n",
    "﻿#c\r\n12abc\r\n\r\n+\n  \n１２\n1_000\n\r\n", "", "\n\n", "1\r2\n3",
    "  !side  \r\n5\n\t#main\n6\n#extra\n7", "99999999999999999999\n-3\n+4x\n.5\n", "!side",
    "a\n!sideX\n!side\n1\n!side\n2", "  #main\n  #extra\n1\n  !side\n2\n  #main\n3", "\x0112\n12\x01\n",
    "#c\n" * 20_000 + "7" + "\n" * 20_000 + "!side\n" * 20_000 + "8", "\x7f12\n-\n-1.5\n1e3\n,5\n/6\n:7\n 1_0\r\n \r",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_python_rules(spark, data_root, scale):
    table = pq.read_table(os.path.join(data_root, scale, "deck_submissions.parquet"),
                          columns=["channel", "payload"]).to_pylist()
    texts = sorted({r["payload"] for r in table if r["channel"] != "json"}) + EDGE_CASES
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = df.select("i", parse_deck_text("t").alias("d"), parse_deck_text_general("t").alias("g")).collect()
    for row in got:
        expected = python_parse(texts[row["i"]])
        assert row["d"].asDict() == expected, texts[row["i"]][:200]
        assert row["g"].asDict() == expected, texts[row["i"]][:200]


def test_parse_keeps_nulls_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(F.when(F.col("t").isNotNull(), parse_deck_text("t")).alias("d")).collect()[0]["d"] is None
