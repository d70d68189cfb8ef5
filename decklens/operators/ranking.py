"""Leaderboards: top-N cards per cell, enrichment and the published summaries.

Ranking is ``row_number`` over a window partitioned by the cell and ordered by
``frequency desc, numbers desc, card_id``; the ``rank <= n`` filter lets the planner cut
each cell early (``WindowGroupLimit``), before and after the shuffle. A cell holds at most
one row per catalog card, so no window partition grows with the number of decks.
Enrichment happens after the cut, on at most cells x n rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.config import DEFAULT_TOP_N, PERIOD_DAYS, PERIODS, REPORT_CATEGORIES, REPORT_SOURCES
from decklens.operators.catalog import placeholder_name
from decklens.operators.periods import periods_card_usage
from decklens.operators.usage import report_scope
from decklens.schemas import MEASURES
from decklens.session import broadcast_if_small

CELL = ["as_of", "period", "source", "category"]
TOP_COLUMNS = CELL + ["rank", "card_id"] + MEASURES
ENRICH_ATTRIBUTES = ["name", "type", "atk", "def", "level", "race", "attribute"]
ENRICH_COLUMN_ORDER = ["name", "type", "atk", "level", "race", "attribute", "def"]


def rank_order() -> list[Column]:
    return [F.col("frequency").desc(), F.col("numbers").desc(), F.col("card_id").asc()]


def rank_within(df: DataFrame, partition: list[str], n: int | None = None, order=None) -> DataFrame:
    """Add a 1-based unique ``rank`` per partition; keep ``rank <= n`` when ``n`` is set."""
    w = Window.partitionBy(*partition).orderBy(*(order or rank_order()))
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n) if n is not None else ranked


def cell_usage(daily: DataFrame, as_of, periods=PERIODS, include_season_start: bool = False) -> DataFrame:
    """Published-scope usage of every period cell ending at ``as_of``."""
    scoped = report_scope(daily)
    return periods_card_usage(scoped, as_of, periods, include_season_start)


def top_cards(daily: DataFrame, as_of, n: int = DEFAULT_TOP_N, include_season_start: bool = False) -> DataFrame:
    """The ``n`` most played cards per period, play mode and category on ``as_of``."""
    return top_of_cells(cell_usage(daily, as_of, include_season_start=include_season_start), n)


def top_of_cells(cells: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` most played cards of each published cell of period usage."""
    return rank_within(report_scope(cells), CELL, n).select(*TOP_COLUMNS)


def enrich_leaderboard(top: DataFrame, datas: DataFrame, texts: DataFrame,
                       attributes=ENRICH_ATTRIBUTES) -> DataFrame:
    """Append catalog attributes to leaderboard rows (after the cut). Unknown attribute
    names are ignored; a card missing from the catalog gets the placeholder name and 0
    for every number; a catalog card without primary text has a null name."""
    from decklens.operators.catalog import primary_texts

    wanted = [a for a in ENRICH_COLUMN_ORDER if a in set(attributes)]
    numbers = [a for a in wanted if a != "name"]
    dim = datas.select(F.col("id").alias("card_id"), *numbers, F.lit(True).alias("_known"))
    if "name" in wanted:
        names = primary_texts(texts).select(F.col("id").alias("card_id"), "name")
        dim = dim.join(names, "card_id", "left")
    dim = broadcast_if_small(dim)
    joined = top.join(dim, "card_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    out = []
    for a in wanted:
        if a == "name":
            out.append(F.when(known, F.col("name")).otherwise(placeholder_name(F.col("card_id"))).alias("name"))
        else:
            out.append(F.when(known, F.col(a)).otherwise(F.lit(0).cast("bigint")).alias(a))
    return joined.select(*top.columns, *out)


def cell_grid(spark: SparkSession, as_of, periods=PERIODS, sources=REPORT_SOURCES,
              categories=REPORT_CATEGORIES) -> DataFrame:
    """Every published cell for ``as_of`` (5 periods x 2 play modes x 5 categories)."""
    from decklens.operators.periods import to_date

    rows = [(to_date(as_of), p, s, c) for p in periods for s in sources for c in categories]
    return spark.createDataFrame(rows, "as_of date, period string, source string, category string")


CARD_STRUCT_FIELDS = ["rank", "card_id"] + MEASURES + ["name"]


def leaderboard_summary(enriched: DataFrame, as_of) -> DataFrame:
    """One row per published cell, every cell present, with its ranked cards as a list."""
    spark = enriched.sparkSession
    lists = (enriched.groupBy(*CELL)
             .agg(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in CARD_STRUCT_FIELDS]))).alias("cards")))
    grid = F.broadcast(cell_grid(spark, as_of))
    joined = grid.join(lists, CELL, "left")
    cards = F.coalesce(F.col("cards"), F.array().cast(lists.schema["cards"].dataType))
    return joined.select(*CELL, F.size(cards).cast("int").alias("n_cards"), cards.alias("cards"))


def deck_count_summary(period_counts: DataFrame, as_of) -> DataFrame:
    """Deck counts per period and published play mode, zero-filled (10 rows)."""
    from decklens.operators.periods import to_date

    spark = period_counts.sparkSession
    rows = [(to_date(as_of), p, s) for p in PERIODS for s in REPORT_SOURCES]
    grid = F.broadcast(spark.createDataFrame(rows, "as_of date, period string, source string"))
    counts = period_counts.select("as_of", "period", "source", "deck_count")
    return (grid.join(counts, ["as_of", "period", "source"], "left")
            .select("as_of", "period", "source",
                    F.coalesce("deck_count", F.lit(0).cast("bigint")).alias("deck_count")))


def period_days_col(period: Column) -> Column:
    out = F.lit(None).cast("int")
    for name, days in reversed(list(PERIOD_DAYS.items())):
        out = F.when(period == name, F.lit(days)).otherwise(out)
    return out
