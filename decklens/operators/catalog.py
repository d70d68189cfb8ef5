"""Card catalog: the card dimension and per-card derived columns.

The catalog (card numbers plus per-locale texts) is a dimension whose size depends on
the game, not on how many decks arrive. Joins against it are broadcast behind a row-count
check (``broadcast_if_small``) and fall back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.config import ALIAS_FOLD_DISTANCE, PRIMARY_LOCALE, UNKNOWN_CARD_NAME
from decklens.functions import cardbits as cb
from decklens.session import broadcast_if_small

MISSING_LOCALE_NAME = "??"

DIMENSION_COLUMNS = ["card_id", "ot", "alias", "setcode", "type", "atk", "def", "level", "race",
                     "attribute", "effect_category", "name", "description"]


def unique_texts(texts: DataFrame) -> DataFrame:
    """One text row per (locale, id); repeated rows are copies."""
    return texts.dropDuplicates(["locale", "id"])


def primary_texts(texts: DataFrame) -> DataFrame:
    return unique_texts(texts.filter(F.col("locale") == PRIMARY_LOCALE))


def card_dimension(datas: DataFrame, texts: DataFrame) -> DataFrame:
    """Card numbers inner-joined with their primary-locale text on id."""
    names = primary_texts(texts).select(F.col("id").alias("card_id"), "name", "description")
    numbers = datas.select(
        F.col("id").alias("card_id"), "ot", "alias", "setcode", "type", "atk", "def", "level", "race",
        "attribute", F.col("category").alias("effect_category"))
    return numbers.join(names, "card_id", "inner").select(*DIMENSION_COLUMNS)


def canonical_id(card_id, alias) -> F.Column:
    """The id usage is counted under: the alias when 0 < alias and |alias - id| < 40."""
    a = F.coalesce(alias, F.lit(0).cast("bigint"))
    fold = (a > 0) & (F.abs(a - card_id) < ALIAS_FOLD_DISTANCE)
    return F.when(fold, a).otherwise(card_id)


def canonical_card_ids(datas: DataFrame) -> DataFrame:
    """``card_id, canonical_id`` for every catalog card (one hop, never chained)."""
    return datas.select(F.col("id").alias("card_id"),
                        canonical_id(F.col("id"), F.col("alias")).alias("canonical_id"))


def card_lookup(datas: DataFrame) -> DataFrame:
    """Small per-card dimension used while counting decks: type and canonical id,
    marked for broadcast when its size allows."""
    dim = datas.select(F.col("id").alias("card_id"), F.col("type").alias("card_type"),
                       canonical_id(F.col("id"), F.col("alias")).alias("canonical_id"))
    return broadcast_if_small(dim)


def placeholder_name(card_id) -> F.Column:
    return F.concat(F.lit(UNKNOWN_CARD_NAME), card_id.cast("string"))


def attach_cards(card_ids: DataFrame, dimension: DataFrame) -> DataFrame:
    """Look up ``card_id`` rows in the card dimension; unknown ids get a placeholder card
    with every number 0."""
    dim = broadcast_if_small(dimension.select(
        "card_id", "name", "type", "atk", "def", "level", "race", "attribute", "alias",
        F.lit(True).alias("is_known")))
    joined = card_ids.select("card_id").join(dim, "card_id", "left")
    known = F.coalesce(F.col("is_known"), F.lit(False))
    zero = F.lit(0).cast("bigint")

    def num(c):
        return F.when(known, F.col(c)).otherwise(zero).alias(c)

    return joined.select(
        "card_id", known.alias("is_known"),
        F.when(known, F.col("name")).otherwise(placeholder_name(F.col("card_id"))).alias("name"),
        num("type"), num("atk"), num("def"), num("level"), num("race"), num("attribute"), num("alias"))


def localized_names(datas: DataFrame, texts: DataFrame) -> DataFrame:
    """Each dimension card's name in every locale of the texts, ``??`` where a locale
    lacks the card; ``primary_name`` is the primary-locale name."""
    uniq = unique_texts(texts)
    locales = uniq.select(F.array_sort(F.collect_set("locale"))).scalar()
    per_card = (uniq.groupBy("id")
                .agg(F.map_from_entries(F.collect_list(F.struct("locale", "name"))).alias("m"))
                .withColumnRenamed("id", "card_id"))
    dim = card_dimension(datas, texts).select("card_id", F.col("name").alias("primary_name"))
    loc = F.col("locales")
    names = F.map_from_arrays(
        loc,
        F.transform(loc, lambda x: F.when(F.map_contains_key("m", x), F.element_at("m", x))
                    .otherwise(F.lit(MISSING_LOCALE_NAME))))
    return (dim.join(per_card, "card_id", "inner")
            .withColumn("locales", locales)
            .select("card_id", "primary_name", names.alias("names")))


def card_type_flags(datas: DataFrame) -> DataFrame:
    """The named type predicates and ``is_ex`` of every catalog card."""
    flags = [cb.has_type("type", name).alias(f"is_{name}") for name in cb.TYPE_BITS]
    return datas.select(F.col("id").alias("card_id"), *flags, cb.is_extra_deck("type").alias("is_ex"))


def card_races(datas: DataFrame) -> DataFrame:
    return datas.select(F.col("id").alias("card_id"), cb.race_key("race").alias("race_key"),
                        cb.race_label("race").alias("race_label"))


def card_attributes(datas: DataFrame) -> DataFrame:
    return datas.select(F.col("id").alias("card_id"), cb.attribute_key("attribute").alias("attribute_key"),
                        cb.attribute_label("attribute").alias("attribute_label"))


def card_type_labels(datas: DataFrame) -> DataFrame:
    return datas.select(
        F.col("id").alias("card_id"), cb.main_type("type").alias("main_type"),
        cb.qualifier("type").alias("qualifier"), cb.sub_types("type").alias("sub_types"),
        cb.type_description("type").alias("description"), cb.full_type("type").alias("full_type"))


def card_level_scales(datas: DataFrame) -> DataFrame:
    return datas.select(
        F.col("id").alias("card_id"), cb.level_value("level").alias("level_value"),
        cb.left_scale("level").alias("left_scale"), cb.right_scale("level").alias("right_scale"))


def display_text() -> F.Column:
    """Multi-line summary of a dimension row (name, type line, stats, description)."""
    t = F.col("type")
    header = F.concat(F.coalesce(F.col("name"), F.lit("")), F.lit("["), F.col("card_id").cast("string"), F.lit("]"))
    description = F.coalesce(F.col("description"), F.lit(""))
    type_line = F.concat(F.lit("["), cb.full_type(t), F.lit("]"))
    star = F.when(cb.has_type(t, "xyz"), F.lit(cb.RANK_STAR)).otherwise(F.lit(cb.LEVEL_STAR))
    stats = F.concat(
        F.lit("["), star, cb.level_value("level").cast("string"), F.lit("] "),
        cb.stat_text("atk"), F.lit("/"), cb.stat_text("def"),
        F.when(cb.has_type(t, "pendulum"),
               F.concat(F.lit("\t"), cb.left_scale("level").cast("string"), F.lit("/"),
                        cb.right_scale("level").cast("string"))).otherwise(F.lit("")))
    monster_lines = F.concat_ws(
        "\n", header,
        F.concat(type_line, F.lit(" "), cb.race_label("race"), F.lit("/"), cb.attribute_label("attribute")),
        stats, description)
    other_lines = F.concat_ws("\n", header, type_line, description)
    return F.when(cb.has_type(t, "monster"), monster_lines).otherwise(other_lines)


def card_display_text(datas: DataFrame, texts: DataFrame) -> DataFrame:
    return card_dimension(datas, texts).select("card_id", display_text().alias("text"))


def build_card_catalog(datas: DataFrame, texts: DataFrame) -> DataFrame:
    """The enriched card dimension: numbers, primary text, locale names, canonical id,
    unpacked level and type, race and attribute labels."""
    dim = card_dimension(datas, texts)
    names = localized_names(datas, texts).select("card_id", "names")
    t = F.col("type")
    return dim.join(names, "card_id", "left").select(
        *DIMENSION_COLUMNS,
        canonical_id(F.col("card_id"), F.col("alias")).alias("canonical_id"),
        "names",
        cb.level_value("level").alias("level_value"), cb.left_scale("level").alias("left_scale"),
        cb.right_scale("level").alias("right_scale"), cb.is_extra_deck(t).alias("is_ex"),
        cb.type_description(t).alias("type_description"), cb.full_type(t).alias("full_type"),
        cb.race_label("race").alias("race_label"), cb.attribute_label("attribute").alias("attribute_label"))
