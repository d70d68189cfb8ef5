"""Stored tables: additive batches, idempotent retries, snapshots and archives."""

import os

from pyspark.sql import functions as F

from decklens.operators import periods
from decklens.plans import store_jobs, usage_jobs
from decklens.sinks.snapshot import read_period_snapshot, write_period_snapshot


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_jobs_equal_batch_tables(spark, sf_dir):
    assert _same(store_jobs.merge_card_usage(spark, sf_dir), usage_jobs.daily_card_usage(spark, sf_dir))


def test_compact_daily_store_job(spark, sf_dir):
    expected = usage_jobs.daily_card_usage(spark, sf_dir).filter(F.col("day") <= F.lit("2024-05-15").cast("date"))
    assert _same(store_jobs.compact_daily_store(spark, sf_dir), expected)


def test_snapshot_replaces_a_date_wholly(spark, tmp_path):
    path = str(tmp_path / "snap")
    rows = spark.createDataFrame(
        [("2024-05-15", "week", 7, 1, "monster", "athletic", 1, 1, 1, 0, 0),
         ("2024-05-15", "month", 30, 2, "spell", "athletic", 1, 1, 1, 0, 0),
         ("2024-05-14", "week", 7, 3, "trap", "athletic", 1, 1, 1, 0, 0)],
        "as_of string, period string, period_days int, card_id bigint, category string, source string, "
        "frequency bigint, numbers bigint, put_one bigint, put_two bigint, put_three bigint"
    ).withColumn("as_of", F.to_date("as_of"))
    periods_all = ["week", "halfmonth", "month", "season"]
    write_period_snapshot(rows.filter("as_of = '2024-05-14'"), path, "2024-05-14", periods_all)
    write_period_snapshot(rows.filter("as_of = '2024-05-15'"), path, "2024-05-15", periods_all)
    # Rewrite 05-15 with the month row gone: the old month partition must not survive.
    write_period_snapshot(rows.filter("as_of = '2024-05-15' and period = 'week'"), path, "2024-05-15", periods_all)
    stored = read_period_snapshot(spark, path, periods.PERIOD_COLUMNS, "card_id")
    assert sorted(r["card_id"] for r in stored.collect()) == [1, 3]


def test_write_period_snapshot_job(spark, sf_dir):
    stored = store_jobs.write_period_snapshot(spark, sf_dir)
    expected = None
    for as_of in ("2024-05-14", "2024-05-15"):
        part = usage_jobs.trailing_card_usage(spark, sf_dir, as_of).unionByName(
            usage_jobs.season_card_usage(spark, sf_dir, as_of))
        expected = part if expected is None else expected.unionByName(part)
    assert _same(stored, expected)


def test_refresh_is_repeatable(spark, sf_dir):
    # The returned frame reads the published table, which the second run replaces, so
    # compare collected rows.
    first = sorted(store_jobs.refresh_reports(spark, sf_dir).collect())
    again = sorted(store_jobs.refresh_reports(spark, sf_dir).collect())
    assert first == again
    assert len(first) == usage_jobs.top_cards(spark, sf_dir).count()


def test_archive_keeps_closed_periods(spark, sf_dir):
    archive = store_jobs.archive_closed_periods(spark, sf_dir)
    from decklens.plans import calendar_jobs
    closed = calendar_jobs.calendar_card_usage(spark, sf_dir).filter(F.col("period_end") <= F.lit("2024-05-15").cast("date"))
    assert _same(archive, closed)
    assert os.path.basename(sf_dir)
