"""Bring stored period snapshots up to date after decks arrived late for them.

A snapshot of a date counts the submissions that had arrived when it was taken. Players also
send decks dated days or weeks back, which makes the snapshots of all dates from then on
stale. Beside the snapshots lies a table of the moments up to which each date counts arrivals,
so a repair finds the stale dates from the decks alone and rewrites no others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.config import PERIODS
from decklens.functions.timeparse import utc_date
from decklens.operators import periods
from decklens.operators.decks import classified_copies
from decklens.operators.usage import daily_card_usage, daily_deck_counts, measure_sums
from decklens.plans.inputs import Inputs
from decklens.schemas import MEASURES
from decklens.session import broadcast_if_small, cut_lineage, dataset_store
from decklens.sinks.store import overwrite_partitions, read_if_exists, read_stored
from decklens.sources import submissions as subs

CARD_PERIODS = ["week", "halfmonth", "month", "season"]
CARDS, COUNTS, COUNTED = "card_usage_period", "deck_counts_period", "counted_until"


def _store(cards: DataFrame, counts: DataFrame, counted: DataFrame, root: str) -> None:
    """Replace the snapshots of the dates in ``counted`` (as_of, until), whose record comes last."""
    for rows, name in ((cards, CARDS), (counts, COUNTS)):
        overwrite_partitions(rows.repartition("as_of", "period"), os.path.join(root, name), ["as_of", "period"])
    overwrite_partitions(counted.repartition("as_of"), os.path.join(root, COUNTED), ["as_of"])


def take_snapshots(decks: DataFrame, lookup: DataFrame, dates: DataFrame, root: str) -> None:
    """Store the snapshots of ``dates`` (as_of) as they were at the end of each date (UTC), from
    ``decks`` with their time of arrival ``received_at``."""
    arrived = decks.withColumn("arrival", utc_date("received_at"))
    usage = (classified_copies(arrived, lookup, keys=("day", "source", "arrival"))
             .groupBy(F.col("canonical_id").alias("card_id"), "category", "day", "source", "arrival").agg(*measure_sums(first="first")))
    counts = arrived.groupBy("day", "source", "arrival").agg(F.count(F.lit(1)).alias("deck_count"))
    in_time = F.col("arrival") <= F.col("as_of")
    _store(periods.rollup(usage, periods.windows_for_dates(dates, CARD_PERIODS), only=in_time),
           periods.rollup(counts, periods.windows_for_dates(dates, PERIODS), key=["source"], measures=["deck_count"], only=in_time),
           dates.select("as_of", F.timestamp_seconds(F.unix_date(F.date_add("as_of", 1)) * 86400).alias("until")), root)


def repair_snapshots(decks: DataFrame, lookup: DataFrame, dates: DataFrame, root: str) -> DataFrame:
    """Rewrite the snapshots of those ``dates`` for which late decks have arrived.

    Returns ``as_of``, the number of ``late_decks`` and of ``changed_rows`` among the card usage
    per rewritten date. Decks never leave, so a changed row is one not stored with the same
    measures before.
    """
    spark = decks.sparkSession
    counted = spark.read.parquet(os.path.join(root, COUNTED)).join(dates, "as_of", "left_semi")
    # All windows of a date end with it, so together they cover the days of the longest one.
    first = F.least(F.date_sub("as_of", 29), F.date_add(periods.quarter_start(F.col("as_of")), 1))
    days = counted.select("as_of", "until", F.explode(F.sequence(first, F.col("as_of"))).alias("day"))
    late = cut_lineage(decks.select("day", "received_at").join(broadcast_if_small(days), "day")
                       .filter(F.col("received_at") >= F.col("until"))
                       .groupBy("as_of").agg(F.count(F.lit(1)).alias("late_decks")))
    stale = late.select("as_of")
    windows = periods.windows_for_dates(stale, CARD_PERIODS)
    lengths = windows.select("period", "period_days").distinct()  # one row per period
    cards = cut_lineage(periods.rollup_many(daily_card_usage(decks, lookup), windows).join(F.broadcast(lengths), "period"))
    counts = periods.rollup(daily_deck_counts(decks), periods.windows_for_dates(stale, PERIODS), key=["source"], measures=["deck_count"])
    row = ["as_of", "period", *periods.ROLLUP_KEY, *MEASURES]
    changed = (cards.join(spark.read.parquet(os.path.join(root, CARDS)).select(*row), row, "left_anti")
               .groupBy("as_of").agg(F.count(F.lit(1)).alias("changed_rows")))
    report = cut_lineage(late.join(changed, "as_of", "left").select("as_of", "late_decks", F.coalesce("changed_rows", F.lit(0)).alias("changed_rows")))
    # Whatever arrives after the newest deck seen here is late again.
    until = decks.agg((F.max("received_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("until"))
    _store(cards, counts, stale.join(F.broadcast(until)), root)
    return report


def repair_late_snapshots(spark: SparkSession, data_dir: str, first="2024-04-01", last="2024-04-30") -> DataFrame:
    """Find the dates from ``first`` to ``last`` whose snapshots late decks have made stale, and
    rewrite these. The first run takes the snapshots as of each date's end; a repeated one finds
    nothing to do unless more decks have come."""
    inp = Inputs(spark, data_dir)
    root = os.path.join(dataset_store(spark, data_dir), f"repaired_snapshots_{first}_{last}")
    dates = periods.date_range_frame(spark, first, last)
    parsed = subs.parse_submissions(subs.distinct_submissions(inp.submissions), keep=["received_at"])
    # Every step below goes over all decks, so they are parsed once and stored.
    parsed_path = os.path.join(root, "parsed_decks", uuid.uuid4().hex)
    parsed.filter("reject_reason IS NULL").drop("reject_reason").write.parquet(parsed_path)
    decks = read_stored(spark, parsed_path)
    if read_if_exists(spark, os.path.join(root, COUNTED)) is None:
        take_snapshots(decks, inp.lookup, dates, root)
    return repair_snapshots(decks, inp.lookup, dates, root)
