"""Snapshots repaired after late decks, and answers from stored tables."""

import datetime as dt

from pyspark.sql import functions as F

from decklens.operators import lookups, periods
from decklens.plans import snapshot_repair
from decklens.plans.inputs import Inputs
from decklens.session import cut_lineage
from decklens.sources.submissions import distinct_submissions, parse_submissions


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshots_catch_up_with_late_decks(spark, sf_dir, tmp_path):
    inp, root, first, last = Inputs(spark, sf_dir), str(tmp_path), dt.date(2024, 4, 1), dt.date(2024, 4, 2)
    decks = cut_lineage(parse_submissions(distinct_submissions(inp.submissions), keep=["received_at"]).filter("reject_reason IS NULL"))
    stored = lambda: cut_lineage(spark.read.parquet(f"{root}/{snapshot_repair.CARDS}").select(*periods.PERIOD_COLUMNS))
    dates = periods.date_range_frame(spark, first, last)
    snapshot_repair.take_snapshots(decks, inp.lookup, dates, root)
    before = stored()
    in_time = Inputs(spark, sf_dir)
    in_time.submissions = inp.submissions.filter(F.col("received_at") < F.lit("2024-04-02 00:00:00").cast("timestamp"))
    assert _same(before.filter("as_of = '2024-04-01'"), periods.periods_card_usage(in_time.daily, first, snapshot_repair.CARD_PERIODS))

    report = {r.as_of: (r.late_decks, r.changed_rows) for r in snapshot_repair.repair_snapshots(decks, inp.lookup, dates, root).collect()}
    after = stored()
    assert _same(after, periods.backfill_card_usage(inp.daily, first, last))
    arrivals = [(r.day, r.received_at) for r in decks.select("day", F.col("received_at").cast("string").alias("received_at")).collect()]
    for day in (first, last):
        # Both dates lie in a quarter that began on April 1, so the month is their longest window.
        late = sum(day - dt.timedelta(30) < d <= day and str(day + dt.timedelta(1)) <= at for d, at in arrivals)
        changed = after.filter(F.col("as_of") == F.lit(day)).exceptAll(before).count()
        assert late > 0 and report[day] == (late, changed)
    assert snapshot_repair.repair_snapshots(decks, inp.lookup, dates, root).isEmpty()
    counts = spark.read.parquet(f"{root}/{snapshot_repair.COUNTS}").filter("as_of = '2024-04-02'")
    want = periods.period_deck_counts(inp.deck_counts, last)
    assert _same(counts.select(*want.columns), want)


def test_every_request_has_one_answer(spark):
    day = dt.date(2024, 5, 15)
    daily = spark.createDataFrame(
        [(1, "monster", day, "athletic", 3, 5, 1, 2, 0), (2, "monster", day, "athletic", 4, 4, 4, 0, 0),
         (2, "spell", day - dt.timedelta(7), "athletic", 9, 9, 9, 0, 0), (5, "trap", day, "unknown", 7, 7, 7, 0, 0)],
        "card_id long, category string, day date, source string, frequency long, numbers long, put_one long, put_two long, put_three long")
    counts = spark.createDataFrame([(day, "athletic", 4), (day, "unknown", 8)], "day date, source string, deck_count long")
    at = dt.datetime(2024, 5, 15, 12)
    asked = [(1, "card", "no. 1", "athletic", "monster"), (2, "card", "9", "athletic", "monster"), (3, "card", "none", "athletic", "monster"),
             (4, "slice", None, "athletic", None), (5, "slice", None, "handwritten", None), (6, "count", None, None, None),
             (7, "count", None, "entertain", None)]
    requests = spark.createDataFrame([(*r, "week", None, at) for r in asked],
                                     "request_id long, kind string, card_raw string, source_raw string, category_raw string, "
                                     "period_raw string, time_raw string, requested_at timestamp")
    rows = {r.request_id: r for r in lookups.report_answers(requests, daily, counts).collect()}
    cards = {i: [(c.category, c.rank, c.card_id, c.frequency) for c in r.cards] for i, r in rows.items()}
    first, second = ("monster", 1, 2, 4), ("monster", 2, 1, 3)
    assert cards == {1: [second], 2: [("monster", None, 9, 0)], 3: [], 4: [first, second], 5: [], 6: [], 7: []}
    assert [rows[i].deck_count for i in range(1, 8)] == [None] * 5 + [12, 0]


def test_a_repair_parses_the_decks_once(spark, sf_dir, monkeypatch):
    read = []
    monkeypatch.setattr(snapshot_repair, "take_snapshots", lambda decks, *rest: read.extend(decks.inputFiles()))
    monkeypatch.setattr(snapshot_repair, "repair_snapshots", lambda decks, *rest: read.extend(decks.inputFiles()))
    snapshot_repair.repair_late_snapshots(spark, sf_dir, "2024-03-01", "2024-03-02")
    assert read and not any("deck_submissions" in file for file in read)


def test_requests_for_the_same_leaderboards_share_one_list(spark, monkeypatch):
    day, listed, rows_of_cells = dt.date(2024, 5, 15), [], lookups._picked_rows
    monkeypatch.setattr(lookups, "_picked_rows", lambda picks, *rest: listed.append(picks.count()) or rows_of_cells(picks, *rest))
    daily = spark.createDataFrame([(1, "monster", day, "athletic", 3, 5, 1, 2, 0)],
                                  "card_id long, category string, day date, source string, frequency long, numbers long, put_one long, put_two long, put_three long")
    counts = spark.createDataFrame([(day, "athletic", 4)], "day date, source string, deck_count long")
    requests = spark.range(20).selectExpr("id AS request_id", "'slice' AS kind", "CAST(null AS string) AS card_raw", "'athletic' AS source_raw",
                                          "'monster' AS category_raw", "'week' AS period_raw", "CAST(null AS string) AS time_raw",
                                          "TIMESTAMP '2024-05-15 12:00:00' AS requested_at")
    answers = lookups.report_answers(requests, daily, counts).collect()
    assert listed == [1] and len(answers) == 20
    assert all([(c.rank, c.card_id) for c in r.cards] == [(1, 1)] for r in answers)
