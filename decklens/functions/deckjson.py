"""JSON deck parsing as column expressions over Spark's VARIANT type.

A body ``{"main": [...], "ex": [...], "side": [...]}`` becomes three card lists. A key
that is missing, null or not a list is an empty zone. An integer element is the card id,
a string element is read like a deck-text line (stripped, then leading sign and digits, else 0), and any
other element is 0. Other keys are ignored. A body that is not a JSON object is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from decklens.functions.text import col_of, leading_int, strip_ascii

ZONES = ["main", "ex", "side"]


def parse_json_value(body) -> Column:
    """The body as a VARIANT, or null when it does not parse.

    The parser ignores what follows the first value. Only a body that is one value and nothing
    more parses inside both a list and an object.
    """
    c = col_of(body)
    whole = (F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(c))


def is_json_object(variant) -> Column:
    return F.coalesce(F.schema_of_variant(col_of(variant)).startswith("OBJECT"), F.lit(False))


def _element_id(e: Column) -> Column:
    kind = F.schema_of_variant(e)
    return (F.when(kind == "BIGINT", F.variant_get(e, "$", "bigint"))
            .when(kind == "STRING", leading_int(strip_ascii(F.variant_get(e, "$", "string"))))
            .otherwise(F.lit(0).cast("bigint")))


def card_list(variant, key: str) -> Column:
    """The list under ``key`` as ``array<bigint>``; empty when missing, null or not a list."""
    v, path = col_of(variant), f"$.{key}"
    # Lists of integers alone, as most are, are read in one go.
    integers = F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "ARRAY<BIGINT>"
    ids = F.when(integers, F.transform(F.try_variant_get(v, path, "array<bigint>"), lambda x: F.coalesce(x, F.lit(0).cast("bigint"))))
    items = F.try_variant_get(v, path, "array<variant>")
    return F.coalesce(ids, F.transform(items, _element_id), F.array().cast("array<bigint>"))


def parse_deck_json(variant) -> Column:
    """``struct<main, ex, side>`` of a parsed JSON deck body."""
    return F.struct(*[card_list(variant, z).alias(z) for z in ZONES])
