"""Card bit sets and packed fields as column expressions.

``type``, ``race`` and ``attribute`` are bit sets; ``level`` packs the level or rank in
byte 0, the left pendulum scale in byte 2 and the right scale in byte 3 and above.
Display labels are Chinese, as the catalog's primary locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from decklens.config import EXTRA_DECK_TYPE_MASK
from decklens.functions.text import col_of

# Type flag names and their bit positions.
TYPE_BITS = {
    "monster": 0, "spell": 1, "trap": 2, "normal": 4, "effect": 5, "fusion": 6, "ritual": 7,
    "trapmonster": 8, "spirit": 9, "union": 10, "dual": 11, "tuner": 12, "synchro": 13,
    "token": 14, "quickplay": 16, "continuous": 17, "equip": 18, "field": 19, "counter": 20,
    "flip": 21, "toon": 22, "xyz": 23, "pendulum": 24,
}

# Races by bit 0-23: key and display text (the label adds 族).
RACES = [
    ("warrior", "战士"), ("spellcaster", "魔法使"), ("fairy", "天使"), ("fiend", "恶魔"),
    ("zombie", "不死"), ("machine", "机械"), ("aqua", "水"), ("pyro", "炎"), ("rock", "岩石"),
    ("windbeast", "鸟兽"), ("plant", "植物"), ("insect", "昆虫"), ("thunder", "雷"), ("dragon", "龙"),
    ("beast", "兽"), ("beastwarrior", "兽战士"), ("dinosaur", "恐龙"), ("fish", "鱼"),
    ("seaserpent", "海龙"), ("reptile", "爬行类"), ("psycho", "念动力"), ("devine", "幻兽神"),
    ("creatorgod", "创世神"), ("phantomdragon", "幻龙"),
]
RACE_SUFFIX = "族"
UNKNOWN_RACE = "神秘种族"

# Attributes by bit 0-6: key and display text.
ATTRIBUTES = [
    ("earth", "地"), ("water", "水"), ("fire", "火"), ("wind", "风"), ("light", "光"), ("dark", "暗"),
    ("devine", "神"),
]
UNKNOWN_ATTRIBUTE = "神秘属性"

# Main types in precedence order; a card with none of them is a plain card.
MAIN_TYPES = [("monster", "怪兽"), ("spell", "魔法"), ("trap", "陷阱")]
PLAIN_CARD = "卡片"

# Qualifiers in precedence order (the first set one is used; effect comes last).
QUALIFIERS = [
    ("normal", "通常"), ("fusion", "融合"), ("ritual", "仪式"), ("trapmonster", "陷阱怪兽"),
    ("synchro", "同调"), ("token", "衍生物"), ("quickplay", "速攻"), ("continuous", "永续"),
    ("equip", "装备"), ("field", "场地"), ("counter", "反击"), ("xyz", "XYZ"), ("pendulum", "灵摆"),
    ("effect", "效果"),
]
NORMAL_QUALIFIER = "通常"

# Sub-types listed in the full type, in this order.
SUB_TYPES = [
    ("effect", "效果"), ("synchro", "同调"), ("xyz", "XYZ"), ("fusion", "融合"), ("ritual", "仪式"),
    ("pendulum", "灵摆"), ("spirit", "灵魂"), ("union", "同盟"), ("dual", "二重"), ("tuner", "调整"),
    ("flip", "反转"), ("toon", "卡通"),
]

# Level stars for monsters, ranks for xyz monsters; an atk or def of -2 shows as infinity.
LEVEL_STAR = "★"
RANK_STAR = "☆"
UNKNOWN_STAT = -2
UNKNOWN_STAT_TEXT = "∞"


def has_bit(bits, bit: int) -> Column:
    """True when ``bit`` is set; false for a null bit set."""
    return F.coalesce(col_of(bits).bitwiseAND(F.lit(1 << bit)) != 0, F.lit(False))


def has_type(type_col, name: str) -> Column:
    return has_bit(type_col, TYPE_BITS[name])


def is_extra_deck(type_col) -> Column:
    """Fusion, synchro or xyz."""
    return F.coalesce(col_of(type_col).bitwiseAND(F.lit(EXTRA_DECK_TYPE_MASK)) != 0, F.lit(False))


def _first_set(bits, entries, value_index: int, default) -> Column:
    """Value of the first entry whose bit is set, in list order, else ``default``."""
    out = default
    for bit, entry in reversed(list(enumerate(entries))):
        out = F.when(has_bit(bits, bit), F.lit(entry[value_index])).otherwise(out)
    return out


def race_key(race) -> Column:
    return _first_set(race, RACES, 0, F.lit(None).cast("string"))


def race_label(race) -> Column:
    return _first_set(race, [(k, t + RACE_SUFFIX) for k, t in RACES], 1, F.lit(UNKNOWN_RACE))


def attribute_key(attribute) -> Column:
    return _first_set(attribute, ATTRIBUTES, 0, F.lit(None).cast("string"))


def attribute_label(attribute) -> Column:
    return _first_set(attribute, ATTRIBUTES, 1, F.lit(UNKNOWN_ATTRIBUTE))


def _first_type(type_col, entries, default) -> Column:
    t = F.coalesce(col_of(type_col), F.lit(0).cast("bigint"))
    out = default
    for name, text in reversed(entries):
        out = F.when(has_type(t, name), F.lit(text)).otherwise(out)
    return out


def main_type(type_col) -> Column:
    return _first_type(type_col, MAIN_TYPES, F.lit(PLAIN_CARD))


def qualifier(type_col) -> Column:
    return _first_type(type_col, QUALIFIERS, F.lit(""))


def sub_types(type_col) -> Column:
    t = F.coalesce(col_of(type_col), F.lit(0).cast("bigint"))
    parts = [F.when(has_type(t, name), F.lit(text)) for name, text in SUB_TYPES]
    return F.concat_ws("|", *parts)


def type_description(type_col) -> Column:
    q = qualifier(type_col)
    return F.concat(F.when(q == "", F.lit(NORMAL_QUALIFIER)).otherwise(q), main_type(type_col))


def full_type(type_col) -> Column:
    subs = sub_types(type_col)
    return F.when(subs == "", main_type(type_col)).otherwise(F.concat_ws("|", main_type(type_col), subs))


def level_value(level) -> Column:
    return col_of(level).bitwiseAND(F.lit(255))


def left_scale(level) -> Column:
    return F.shiftright(col_of(level), 16).bitwiseAND(F.lit(255))


def right_scale(level) -> Column:
    return F.shiftright(col_of(level), 24)


def stat_text(stat) -> Column:
    return F.when(col_of(stat) == UNKNOWN_STAT, F.lit(UNKNOWN_STAT_TEXT)).otherwise(col_of(stat).cast("string"))
