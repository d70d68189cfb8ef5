"""Jobs that keep stored tables: daily ingest, merges, snapshots, the daily close,
backfills, calendar archives and the report document."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.config import DEFAULT_TOP_N, PERIODS
from decklens.functions.timeparse import utc_date
from decklens.operators import calendar as cal_ops
from decklens.operators import periods, ranking, usage
from decklens.plans.inputs import DEFAULT_AS_OF, Inputs
from decklens.session import dataset_store
from decklens.sinks.daily import DailyStore
from decklens.sinks.export import report_document, write_text
from decklens.sinks.snapshot import archive_closed_periods as archive_periods
from decklens.sinks.snapshot import read_period_snapshot, write_period_snapshot as write_snapshot
from decklens.sinks.store import read_stored, table_path, write_table

SNAPSHOT_PERIODS = ["week", "halfmonth", "month", "season"]


def _fresh_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder no earlier run used, for jobs that start from an empty table."""
    return os.path.join(dataset_store(spark, data_dir), "runs", f"{name}-{uuid.uuid4().hex}")


def submissions_to_daily_usage(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Ingest every submission into the daily store (decks, quarantine, daily card usage and
    daily deck counts); returns the stored card-usage table. Each run adds the submissions not
    stored yet, unless it names an earlier batch, which it then replaces."""
    inp = Inputs(spark, data_dir)
    store = DailyStore(spark, os.path.join(dataset_store(spark, data_dir), "daily"))
    store.add_batch(inp.submissions, inp.lookup, batch_id or uuid.uuid4().hex)
    return store.card_usage()


def _monthly_batches(spark: SparkSession, data_dir: str, root: str) -> DailyStore:
    """Merge the submissions month by month (UTC arrival), oldest first, into a new store,
    then merge April again under the same batch id, as a retry would."""
    inp = Inputs(spark, data_dir)
    month = F.date_format(F.trunc(utc_date("received_at"), "month"), "yyyy-MM")
    tagged = inp.submissions.withColumn("batch_month", month)
    months = sorted(r[0] for r in tagged.select("batch_month").distinct().collect())
    store = DailyStore(spark, root)
    for m in months:
        store.add_batch(tagged.filter(F.col("batch_month") == m).drop("batch_month"), inp.lookup, f"month-{m}")
    retry = [m for m in months if m.endswith("-04")]
    for m in retry:
        store.add_batch(tagged.filter(F.col("batch_month") == m).drop("batch_month"), inp.lookup, f"month-{m}")
    return store


def merge_card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly batches merged into a new daily card-usage table, April retried."""
    root = _fresh_folder(spark, data_dir, "merge")
    return _monthly_batches(spark, data_dir, root).card_usage()


def merge_deck_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly batches merged into a new daily deck-count table, April retried."""
    root = _fresh_folder(spark, data_dir, "merge")
    return _monthly_batches(spark, data_dir, root).deck_counts().select("day", "source", "deck_count")


def compact_daily_store(spark: SparkSession, data_dir: str, through=DEFAULT_AS_OF) -> DataFrame:
    """Monthly batches merged into a new daily store, then the days up to ``through``
    rewritten as one compacted card-usage table in a new location, where the store reads them
    from then on; returns that table."""
    root = _fresh_folder(spark, data_dir, "compact")
    store = _monthly_batches(spark, data_dir, os.path.join(root, "daily"))
    target = os.path.join(root, "compacted")
    store.compact(target, through)
    return read_stored(spark, os.path.join(target, "card_usage_daily")).select(*usage.DAILY_COLUMNS)


def _card_rollups(daily: DataFrame, as_of) -> DataFrame:
    return periods.periods_card_usage(daily, as_of, SNAPSHOT_PERIODS)


def write_period_snapshot(spark: SparkSession, data_dir: str, dates=("2024-05-14", "2024-05-15", "2024-05-15")) -> DataFrame:
    """Store the rollups of each date in turn (a date written twice replaces itself);
    returns the stored snapshot table."""
    inp = Inputs(spark, data_dir)
    path = os.path.join(_fresh_folder(spark, data_dir, "snapshot"), "card_usage_period")
    for as_of in dates:
        write_snapshot(_card_rollups(inp.daily, as_of), path, as_of, SNAPSHOT_PERIODS)
    return read_period_snapshot(spark, path, periods.PERIOD_COLUMNS, "card_id")


def refresh_reports(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Daily close for ``as_of``: add new submissions, then from the committed daily tables store card and deck-count
    snapshots, then publish the enriched leaderboard, its summary and the deck-count
    summary. Safe to repeat. Returns the enriched leaderboard."""
    inp = Inputs(spark, data_dir)
    root = dataset_store(spark, data_dir)
    store = DailyStore(spark, os.path.join(root, "daily"))
    store.add_batch(inp.submissions, inp.lookup, f"close-{uuid.uuid4().hex}")  # those not stored yet
    daily = store.card_usage()
    counts = store.deck_counts()
    card_path = table_path(root, "card_usage_period")
    write_snapshot(_card_rollups(daily, as_of), card_path, as_of, SNAPSHOT_PERIODS)
    count_path = table_path(root, "deck_counts_period")
    write_snapshot(periods.period_deck_counts(counts, as_of), count_path, as_of, PERIODS)

    # The longer periods are ranked from the snapshot just stored, only the day itself from the daily table.
    stored = read_period_snapshot(spark, card_path, periods.PERIOD_COLUMNS, "card_id")
    longer = stored.filter(F.col("as_of") == F.lit(periods.to_date(as_of)))
    top = ranking.top_of_cells(longer.unionByName(periods.periods_card_usage(daily, as_of, ["day"])), n)
    enriched = ranking.enrich_leaderboard(top, inp.datas, inp.texts)
    leaderboard_path = table_path(root, f"leaderboard/as_of={as_of}")
    write_table(enriched, leaderboard_path)
    published = read_stored(spark, leaderboard_path)
    write_table(ranking.leaderboard_summary(published, as_of), table_path(root, f"leaderboard_summary/as_of={as_of}"))
    stored_counts = read_period_snapshot(spark, count_path, ["as_of", "period", "period_days", "source", "deck_count"],
                                         "source")
    write_table(ranking.deck_count_summary(stored_counts.filter(F.col("as_of") == F.lit(periods.to_date(as_of))), as_of),
                table_path(root, f"deck_count_summary/as_of={as_of}"))
    return published.select(*enriched.columns)


def backfill_period_snapshots(spark: SparkSession, data_dir: str, first="2024-04-01", last="2024-04-30") -> DataFrame:
    """Trailing and season rollups of every date ``first..last``, stored per date."""
    inp = Inputs(spark, data_dir)
    rows = periods.backfill_card_usage(inp.daily, first, last, SNAPSHOT_PERIODS)
    path = table_path(dataset_store(spark, data_dir), "card_usage_period_backfill")
    write_table(rows, path, partition_by=["as_of"])
    return read_stored(spark, path).select(*periods.PERIOD_COLUMNS)


def export_report_json(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The leaderboards of ``as_of`` as one JSON document, also written as a text file."""
    inp = Inputs(spark, data_dir)
    enriched = ranking.enrich_leaderboard(ranking.top_cards(inp.daily, as_of, n), inp.datas, inp.texts)
    doc = report_document(ranking.leaderboard_summary(enriched, as_of), as_of)
    path = table_path(dataset_store(spark, data_dir), f"report_json/as_of={as_of}")
    write_text(doc.select("document"), path)
    # The stored document is returned, so that it isn't computed twice.
    return spark.read.text(path).select(F.lit(periods.to_date(as_of)).alias("as_of"), F.col("value").alias("document"))


def _calendar(inp: Inputs) -> DataFrame:
    return cal_ops.calendar_card_usage(usage.whole_deck_usage(inp.parsed, inp.lookup))


def archive_closed_periods(spark: SparkSession, data_dir: str, dates=("2024-05-14", "2024-05-15")) -> DataFrame:
    """Archive finished calendar periods as of each date in turn; returns the archive."""
    inp = Inputs(spark, data_dir)
    path = os.path.join(_fresh_folder(spark, data_dir, "archive"), "card_usage_calendar")
    cal = _calendar(inp)
    for as_of in dates:
        archive_periods(cal, path, as_of)
    return read_stored(spark, path).select(*cal_ops.CALENDAR_COLUMNS)


def calendar_archive(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Old-style daily close: archive the calendar periods finished by ``as_of`` and publish
    the ranked tables of the labels closing on it. Returns the archive."""
    inp = Inputs(spark, data_dir)
    root = dataset_store(spark, data_dir)
    path = table_path(root, "card_usage_calendar")
    cal = _calendar(inp)
    archive_periods(cal, path, as_of)
    archive = read_stored(spark, path).select(*cal_ops.CALENDAR_COLUMNS)
    closing = archive.filter(F.col("period_end") == F.lit(periods.to_date(as_of)))
    top = ranking.rank_within(closing, ["label"], n).select("label", "rank", "card_id", *usage.MEASURES)
    report = cal_ops.ranked_report_table(top, inp.dimension)
    write_table(report, table_path(root, f"calendar_report/as_of={as_of}"))
    return archive.filter(F.col("period_end") <= F.lit(periods.to_date(as_of)))

