"""Answers to stored lookup requests: one card's usage, leaderboard slices, deck counts.

Every request carries its own date, so the rollups are computed only for the distinct cells
(date, period, play mode and category) that the requests name, each as the difference of two
running totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.config import DEFAULT_TOP_N, PERIOD_DAYS, REPORT_CATEGORIES, REPORT_SOURCES
from decklens.functions.dims import normalize_category, normalize_period, normalize_source
from decklens.functions.timeparse import with_event_day
from decklens.operators.periods import quarter_start, rollup_many
from decklens.operators.ranking import CELL, rank_within
from decklens.operators.usage import report_scope
from decklens.schemas import MEASURES
from decklens.session import cut_lineage


def normalized_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Requests of one kind with ``as_of`` (stated time, else request time) and the
    normalized period, source and category."""
    period = normalize_period("period_raw")
    dated = with_event_day(requests.filter(F.col("kind") == kind), "time_raw", "requested_at", "as_of")
    return (dated
            .select("request_id", "card_raw", "source_raw", "category_raw", "as_of",
                    period.alias("period"),
                    normalize_source("source_raw").alias("source"),
                    normalize_category("category_raw").alias("category")))


def _lower_bound(as_of: Column, period: Column) -> Column:
    out = quarter_start(as_of)
    for name, days in PERIOD_DAYS.items():
        if days:
            out = F.when(period == name, F.date_sub(as_of, days)).otherwise(out)
    return out


def usage_of_cells(daily: DataFrame, reqs: DataFrame, cell: list[str], key: list[str], measures: list[str]) -> DataFrame:
    """Sums of ``daily`` by ``key`` for each distinct ``(as_of, period, *cell)`` that requests name.

    The cell's columns are part of the join key, so no other cell is summed.
    """
    windows = (reqs.select("as_of", "period", *cell).distinct()
               .withColumns({"lo": _lower_bound(F.col("as_of"), F.col("period")), "hi": F.col("as_of")}))
    return rollup_many(daily, windows, cell, key, measures)


def _card_id_of(raw) -> Column:
    digits = F.regexp_replace(raw, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def card_usage_lookup(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per card request with digits: the card's measures and uncut rank in its
    cell as of the request's date (0 and null rank when absent)."""
    reqs = (normalized_requests(requests, "card")
            .withColumn("card_id", _card_id_of(F.col("card_raw")))
            .filter(F.col("card_id").isNotNull()))
    ranked = rank_within(usage_of_cells(daily, reqs, ["source", "category"], ["card_id"], MEASURES), CELL)
    joined = reqs.join(ranked, CELL + ["card_id"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "request_id", "card_id", "as_of", "period", "source", "category", F.col("rank").cast("int").alias("rank"),
        *[F.coalesce(F.col(m), zero).alias(m) for m in MEASURES])


def _slice_selection() -> Column:
    """The (source, category) cells a slice request selects."""
    blank_source = F.col("source_raw").isNull() | (F.col("source_raw") == "")
    blank_category = F.col("category_raw").isNull() | (F.col("category_raw") == "")
    every = F.array(*[F.struct(F.lit(s).alias("source"), F.lit(c).alias("category"))
                      for s in REPORT_SOURCES for c in REPORT_CATEGORIES])
    per_source = F.array(*[F.struct(F.col("source").alias("source"), F.lit(c).alias("category"))
                           for c in REPORT_CATEGORIES])
    one = F.array(F.struct(F.col("source").alias("source"), F.col("category").alias("category")))
    published_source = F.col("source").isin(*REPORT_SOURCES)
    published_category = F.col("category").isin(*REPORT_CATEGORIES)
    none = F.array().cast("array<struct<source:string,category:string>>")
    return (F.when(blank_source, every)
            .when(~published_source, none)
            .when(blank_category, per_source)
            .when(published_category, one)
            .otherwise(none))


def _picked_rows(picks: DataFrame, daily: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The top-``n`` rows of each cell (as_of, period, source, category) in ``picks``."""
    top = rank_within(usage_of_cells(report_scope(daily), picks, ["source", "category"], ["card_id"], MEASURES), CELL, n)
    return picks.join(top.withColumn("rank", F.col("rank").cast("int")), CELL)


def leaderboard_slice(requests: DataFrame, daily: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top-``n`` rows of the cells a slice request selects, as of the request's date."""
    reqs = normalized_requests(requests, "slice")
    picks = (reqs.select("request_id", "as_of", "period",
                         F.explode(_slice_selection()).alias("cell"))
             .select("request_id", "as_of", "period", "cell.source", "cell.category"))
    return _picked_rows(picks, daily, n).select("request_id", "as_of", "period", "source", "category", "rank", "card_id", *MEASURES)


def deck_count_lookup(requests: DataFrame, deck_counts: DataFrame) -> DataFrame:
    """Deck count per count request for its period and date; source ``all`` when the
    request names none; 0 when nothing was counted."""
    reqs = normalized_requests(requests, "count")
    blank = F.col("source_raw").isNull() | (F.col("source_raw") == "")
    reqs = reqs.withColumn("source", F.when(blank, F.lit("all")).otherwise(F.col("source")))
    per_source = usage_of_cells(deck_counts, reqs, [], ["source"], ["deck_count"])
    totals = per_source.groupBy("as_of", "period").agg(F.sum("deck_count").cast("bigint").alias("deck_count"))
    counts = per_source.unionByName(totals.withColumn("source", F.lit("all")))
    return (reqs.join(counts, ["as_of", "period", "source"], "left")
            .select("request_id", "as_of", "period", "source",
                    F.coalesce("deck_count", F.lit(0).cast("bigint")).alias("deck_count")))


ANSWER_COLUMNS = ["request_id", "kind", "as_of", "period", "source", "category", "rank", "card_id"] + MEASURES + [
    "deck_count"]


def answer_usage_requests(requests: DataFrame, daily: DataFrame, deck_counts: DataFrame) -> DataFrame:
    """All three kinds of request answered in one long table (a slice answers with one row
    per selected leaderboard row)."""
    null_long = F.lit(None).cast("bigint")
    cards = card_usage_lookup(requests, daily).select(
        "request_id", F.lit("card").alias("kind"), "as_of", "period", "source", "category", "rank", "card_id",
        *MEASURES, null_long.alias("deck_count"))
    slices = leaderboard_slice(requests, daily).select(
        "request_id", F.lit("slice").alias("kind"), "as_of", "period", "source", "category", "rank", "card_id",
        *MEASURES, null_long.alias("deck_count"))
    counts = deck_count_lookup(requests, deck_counts).select(
        "request_id", F.lit("count").alias("kind"), "as_of", "period", "source",
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("int").alias("rank"), null_long.alias("card_id"),
        *[null_long.alias(m) for m in MEASURES], "deck_count")
    return cards.unionByName(slices).unionByName(counts).select(*ANSWER_COLUMNS)


LISTED = ["source", "category", "rank", "card_id"] + MEASURES


def report_answers(requests: DataFrame, daily: DataFrame, deck_counts: DataFrame) -> DataFrame:
    """One row per request of any kind: its ``deck_count``, or its ``cards`` as an ordered list
    (at most ten leaderboards long, and empty where nothing is found)."""
    listed = F.array_sort(F.collect_list(F.struct(*LISTED))).alias("cards")
    cards = card_usage_lookup(requests, daily).select("request_id", F.array(F.struct(*LISTED)).alias("cards"))
    # Many requests ask for the same leaderboards, so these are listed once for all of them.
    slices = normalized_requests(requests, "slice").select("request_id", "as_of", "period", _slice_selection().alias("cells"))
    same = ["as_of", "period", "cells"]
    selections = cut_lineage(slices.groupBy(*same).agg(F.min("request_id").alias("selection_id")))
    picks = selections.select("selection_id", "as_of", "period", F.inline("cells"))
    lists = _picked_rows(picks, daily).groupBy("selection_id").agg(listed)
    lists = cards.unionByName(slices.join(selections, same).join(lists, "selection_id").select("request_id", "cards"))
    asked = reduce(DataFrame.unionByName, [
        normalized_requests(requests, kind).select("request_id", F.lit(kind).alias("kind"), "as_of", "period")
        for kind in ("card", "count", "slice")])
    counts = deck_count_lookup(requests, deck_counts).select("request_id", "deck_count")
    return (asked.join(lists, "request_id", "left").join(counts, "request_id", "left")
            .select("request_id", "kind", "as_of", "period", "deck_count",
                    F.coalesce("cards", F.array().cast(lists.schema["cards"].dataType)).alias("cards")))
