"""Card bit labels, level unpacking, calendar labels and rollup windows."""

import datetime as dt

from pyspark.sql import functions as F

from decklens.functions import calendar as cal
from decklens.functions import cardbits as cb
from decklens.operators import periods
from decklens.operators.archetypes import archetype_members
from decklens.sources.strings import scan_archetypes


def test_type_labels(spark):
    df = spark.createDataFrame([(33,), (8225,), (16777249,), (2,), (65538,), (0,), (None,)], "type bigint")
    got = df.select(cb.type_description("type").alias("d"), cb.full_type("type").alias("f")).collect()
    assert [r["d"] for r in got] == ["效果怪兽", "同调怪兽", "灵摆怪兽", "通常魔法", "速攻魔法", "通常卡片", "通常卡片"]
    assert got[1]["f"] == "怪兽|效果|同调"


def test_level_scales_and_bits(spark):
    df = spark.createDataFrame([(0x08010004, 1 << 13, 0, 1 << 26)], "level bigint, race bigint, attr bigint, t bigint")
    r = df.select(cb.level_value("level").alias("l"), cb.left_scale("level").alias("ls"),
                  cb.right_scale("level").alias("rs"), cb.race_label("race").alias("race"),
                  cb.attribute_label("attr").alias("attr"), cb.is_extra_deck("t").alias("x")).collect()[0]
    assert (r["l"], r["ls"], r["rs"]) == (4, 1, 8)
    assert r["race"] == "龙族" and r["attr"] == "神秘属性" and r["x"] is False


def test_calendar_labels_across_new_year(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 6),), (dt.date(2024, 3, 31),)], "day date")
    got = df.select(cal.day_label("day").alias("d"), cal.week_label("day").alias("w"), cal.month_label("day").alias("m"),
                    cal.season_label("day").alias("s"), cal.week_caption("day").alias("c"),
                    cal.week_end("day").alias("we"), cal.quarter_end("day").alias("qe")).collect()
    assert (got[0]["d"], got[0]["w"], got[0]["m"], got[0]["s"], got[0]["c"]) == (
        "Day_2023_12_31", "Week_2024_00", "Month_2023_12", "Season_2023_4", "2023-53")
    assert got[0]["we"] == dt.date(2024, 1, 6) and got[1]["w"] == "Week_2024_00"
    assert got[2]["qe"] == dt.date(2024, 3, 31)


def _daily(spark, days):
    rows = [(1, "monster", d, "athletic", 1, 2, 0, 1, 0) for d in days]
    return spark.createDataFrame(rows, "card_id bigint, category string, day date, source string, frequency bigint, "
                                       "numbers bigint, put_one bigint, put_two bigint, put_three bigint")


def test_window_edges(spark):
    days = [dt.date(2024, 5, 15) - dt.timedelta(days=k) for k in range(0, 50)] + [dt.date(2024, 4, 1)]
    daily = _daily(spark, days)
    got = {r["period"]: r["frequency"] for r in periods.periods_card_usage(
        daily, "2024-05-15", ["day", "week", "halfmonth", "month", "season"]).collect()}
    # First days: week 05-09, halfmonth 05-01, month 04-16, season 04-02 (04-01 excluded).
    assert got == {"day": 1, "week": 7, "halfmonth": 15, "month": 30, "season": 44}
    assert periods.season_card_usage(daily, "2024-04-01").count() == 0


def test_backfill_equals_each_daily_close(spark, sf_dir):
    from decklens.plans.inputs import Inputs

    daily = Inputs(spark, sf_dir).daily.cache()
    back = periods.backfill_card_usage(daily, "2024-03-30", "2024-04-02")
    one_by_one = None
    for k in range(4):
        as_of = dt.date(2024, 3, 30) + dt.timedelta(days=k)
        part = periods.periods_card_usage(daily, as_of, ["week", "halfmonth", "month", "season"])
        one_by_one = part if one_by_one is None else one_by_one.unionByName(part)
    assert back.exceptAll(one_by_one).count() == 0 and one_by_one.exceptAll(back).count() == 0
    assert back.filter((F.col("as_of") == dt.date(2024, 4, 1)) & (F.col("period") == "season")).count() == 0
    daily.unpersist()


def test_setcode_membership(spark):
    # One card with setcode 0x00013008 and one whose top slot is 0xA008 (negative as signed).
    lines = spark.createDataFrame(
        [("strings.conf", i + 1, f"!setname 0x{c:x} n{c}") for i, c in enumerate([0x8, 0x3008, 0x1, 0x1008, 0xA008])]
        + [("strings.conf", 9, "!setname 0xABC upper"), ("strings.conf", 10, "#!setname 0x5 hidden")],
        "resource string, line_no int, line string")
    entries = scan_archetypes(lines)
    assert entries.count() == 5
    datas = spark.createDataFrame([(1, 0x00013008), (2, -24568 * 281474976710656), (3, None)], "id bigint, setcode bigint")
    got = sorted((r["code"], r["card_id"]) for r in archetype_members(entries, datas).collect())
    assert got == [(0x1, 1), (0x8, 1), (0x8, 2), (0x3008, 1), (0xA008, 2)]


def test_archetype_line_rules(spark):
    lines = spark.createDataFrame([
        ("a", 1, "!setname 0x1d95 Aenel Mimar\tエヤク\r"), ("a", 2, "  !setname 0x12 Two words"),
        ("a", 3, "!setname 0x12 Again"), ("a", 4, "!system 1 x"), ("a", 5, "# !setname 0x7 c"),
    ], "resource string, line_no int, line string")
    got = [(r["position"], r["code"], r["name"], r["origin_name"]) for r in scan_archetypes(lines).orderBy("position").collect()]
    assert got == [(0, 0x1d95, "Aenel Mimar", "エヤク"), (1, 0x12, "Two words", ""), (2, 0x12, "Again", "")]
