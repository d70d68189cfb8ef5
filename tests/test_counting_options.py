"""Options that change how decks are counted, on decks made up here."""

import datetime as dt

import pytest

from decklens.plans import deck_jobs, usage_jobs
from tests.conftest import rows_of

CARDS = [(i, 1, alias, 0, 1, *[0] * 6) for i, alias in ((100, 0), (101, 100), (200, 0))]


def deck(number, payload, at, time_raw=None):
    return (number, "text", payload, "athletic", time_raw, "a", at.replace(tzinfo=dt.timezone.utc))


def test_days_of_another_time_zone(spark, small_tables):
    late = dt.datetime(2024, 3, 31, 17)  # one in the morning of April 1 in Shanghai
    folder = small_tables([deck(1, "100\n", late), deck(2, "100\n", late, "yesterday"), deck(3, "100\n", late, "1711900800"),
                           deck(4, "100\n", late, "2024-1-5"), deck(5, "100\n", late.replace(hour=15))], CARDS)
    days = lambda **tz: [str(day) for _, day in rows_of(deck_jobs.resolve_event_day(spark, folder, **tz), "submission_id", "day")]
    assert days() == ["2024-03-31", "2024-03-30", "2024-03-31", "2024-01-05", "2024-03-31"]
    assert days(tz="Asia/Shanghai") == ["2024-04-01", "2024-03-31", "2024-04-01", "2024-01-05", "2024-03-31"]
    counts = usage_jobs.daily_deck_counts(spark, folder, tz="Asia/Shanghai")
    assert [(str(day), n) for day, n in rows_of(counts, "day", "deck_count")] == [("2024-01-05", 1), ("2024-03-31", 2), ("2024-04-01", 2)]


def test_lines_without_a_card_and_artworks(spark, small_tables):
    folder = small_tables([deck(1, "100\n100\n101\njunk\n12abc\n", dt.datetime(2024, 5, 15))], CARDS)
    usage = lambda **options: rows_of(usage_jobs.daily_card_usage(spark, folder, **options), "card_id", "frequency", "numbers", "put_three")
    assert usage() == [(0, 1, 1, 0), (12, 1, 1, 0), (100, 2, 3, 0)]
    assert usage(bad_lines="drop") == [(12, 1, 1, 0), (100, 2, 3, 0)]
    assert usage(bad_lines="drop", fold_aliases="before") == [(12, 1, 1, 0), (100, 1, 3, 1)]
    with pytest.raises(ValueError):
        usage(bad_lines="skip")
    with pytest.raises(ValueError):
        usage(fold_aliases="never")


def test_first_day_of_the_season(spark, small_tables):
    folder = small_tables([deck(1, "100\n", dt.datetime(2024, 7, 1)), deck(2, "200\n", dt.datetime(2024, 7, 2)),
                           deck(3, "200\n", dt.datetime(2024, 6, 30))], CARDS)
    season = lambda **options: rows_of(usage_jobs.season_card_usage(spark, folder, "2024-09-30", **options), "card_id", "frequency")
    assert season() == [(200, 1)] and season(include_season_start=True) == [(100, 1), (200, 1)]
    top = usage_jobs.top_cards(spark, folder, "2024-09-30", include_season_start=True)
    assert rows_of(top, "period", "rank", "card_id") == [("season", 1, 100), ("season", 2, 200)]
