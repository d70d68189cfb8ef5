"""Deck-text (.ydk) parsing and rendering as column expressions.

A deck text holds one card id per line and one line per copy. Lines that are empty, a
lone CR, or start with ``#`` are skipped, so an unindented ``#main`` or ``#extra`` is
a comment; an indented one, once stripped, switches the zone, as does ``!side``. Every
other line adds the integer at its start (0 when there is none) to the current zone,
which starts as ``main``.

The parse runs inside the JVM on each row: native regex passes over the text for the
common layout, and linear higher-order array functions otherwise. No explode, no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.functions.text import bound, col_of, leading_int

ZONES = ["main", "ex", "side"]
_MARKERS = {"#main": 0, "#extra": 1, "!side": 2}

# First line of an exported deck text.
EXPORT_HEADER = "#created by deck export"


def _marker_zone(token: Column) -> Column:
    zone = F.lit(None).cast("int")
    for marker, code in reversed(list(_MARKERS.items())):
        zone = F.when(token == marker, F.lit(code)).otherwise(zone)
    return zone


# ASCII whitespace other than LF (lines are split at LF).
_WS = "[\\t\\x0B\\f\\r ]"
_WS_CHARS = " \t\n\x0b\x0c\r"
# Patterns run with (?md): multi-line, and only LF ends a line.
# A line that switches to main or extra: indented, so it is not a comment.
INDENTED_SWITCH = f"(?md)^{_WS}+#(?:main|extra){_WS}*$"
# A line that switches to side.
SIDE_LINE = f"(?md)^{_WS}*!side{_WS}*$"
# What lies between two card lines: the end of the first, and any whole lines without a card after it
# (empty, a lone CR, a comment or a side marker).
BETWEEN_CARDS = f"\\n(?:(?:#[^\\n]*|\\r|{_WS}*!side{_WS}*)?\\n)*+"


def _empty() -> Column:
    return F.array().cast("array<bigint>")


def _line_id(line: Column) -> Column:
    """Leading integer of a card line. Lines that start like a number take a cast, the rest a regex."""
    number = F.when((line >= "+") & (line < ":"), line.try_cast("bigint"))
    return F.coalesce(number, leading_int(F.btrim(line, F.lit(_WS_CHARS))))


def _card_ids(part: Column) -> Column:
    lines = F.split(F.concat(F.lit("\n"), part, F.lit("\n")), BETWEEN_CARDS, -1)
    return F.transform(F.array_remove(lines, ""), _line_id)


def _parse_without_switches(text: Column) -> Column:
    """Decks whose only zone switches are ``!side`` lines: main is everything before the
    first one, side everything after, and ex stays empty."""
    return bound(F.split(text, SIDE_LINE, 2), lambda parts: F.struct(
        _card_ids(F.get(parts, 0)).alias("main"), _empty().alias("ex"),
        F.coalesce(_card_ids(F.get(parts, 1)), _empty()).alias("side")))


def _token_id(token: Column) -> Column:
    """Leading integer of a stripped line; plain numbers take a cast, the rest a regex."""
    first = F.substring(token, 1, 1)
    return F.coalesce(F.when(first.isin(*"0123456789+-"), token.try_cast("bigint")), leading_int(token))


def _parse_any(text: Column) -> Column:
    """General parse, linear in the number of lines: kept lines become either their card
    id or a segment break carrying the zone code; the joined string is cut into segments
    and each zone takes the ids of its segments, in line order."""
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda line: ~((line == "") | (line == "\r") | line.startswith("#")))
    tokens = F.transform(kept, lambda line: F.btrim(line, F.lit(_WS_CHARS)))
    items = F.transform(tokens, lambda t: F.coalesce(
        F.concat(F.lit("\n"), _marker_zone(t).cast("string")), _token_id(t).cast("string")))
    segments = F.split(F.concat(F.lit("0"), F.array_join(items, ",")), "\n", -1)

    def zone_list(code: int) -> Column:
        chosen = F.filter(segments, lambda seg: F.substring(seg, 1, 1) == str(code))
        ids = F.flatten(F.transform(chosen, lambda seg: F.split(F.substring(seg, 2, 1 << 30), ",", -1)))
        return F.transform(F.filter(ids, lambda x: x != ""), lambda x: x.cast("bigint"))

    return F.struct(*[zone_list(code).alias(name) for code, name in enumerate(ZONES)])


def parse_deck_text(text) -> Column:
    """Parse a deck text into ``struct<main, ex, side: array<bigint>>`` in line order.

    Most decks switch zones only at ``!side`` lines; those are read with two regex passes
    over the text. Decks with an indented ``#main`` or ``#extra`` line take the general
    array-based parse. Both follow the same line rules.
    """
    t = col_of(text)
    return F.when(t.rlike(INDENTED_SWITCH), _parse_any(t)).otherwise(_parse_without_switches(t))


def parse_deck_text_general(text) -> Column:
    """The general parse alone (for checking the fast path against it)."""
    return _parse_any(col_of(text))


def with_parsed_deck_text(df: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}main``, ``{prefix}ex`` and ``{prefix}side`` parsed from column ``text``
    (null lists for a null text)."""
    tmp = f"__{prefix}deck"
    return (df.withColumn(tmp, F.when(F.col(text).isNotNull(), parse_deck_text(text)))
            .withColumns({f"{prefix}{name}": F.col(f"{tmp}.{name}") for name in ZONES})
            .drop(tmp))


def render_deck_text(main, ex, side, header: str = EXPORT_HEADER) -> Column:
    """Render a deck as .ydk text: header, ``#main``, ids, ``#extra``, ids, ``!side``, ids,
    each line ended by one LF."""
    def ids(c):
        return F.transform(F.coalesce(col_of(c), F.array().cast("array<bigint>")), lambda x: x.cast("string"))
    lines = F.concat(F.array(F.lit(header), F.lit("#main")), ids(main), F.array(F.lit("#extra")), ids(ex),
                     F.array(F.lit("!side")), ids(side))
    return F.concat(F.array_join(lines, "\n"), F.lit("\n"))
