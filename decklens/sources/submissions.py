"""Deck submissions: admission by size, parsing, dating and labelling.

Rows sharing a ``submission_id`` are copies of one request (client retries), so every
job starts from one row per id. The dedup is a hash aggregate: copies collapse on the
map side before the shuffle, so even an id repeated a huge number of times moves only
once per map task. Everything after it is row-local until the usage sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.config import CHANNEL_BYTE_LIMITS
from decklens.functions.decktext import with_parsed_deck_text
from decklens.functions.deckjson import is_json_object, parse_deck_json, parse_json_value
from decklens.functions.dims import normalize_source
from decklens.functions.text import utf8_length
from decklens.functions.timeparse import with_event_day

SUBMISSION_COLUMNS = ["submission_id", "channel", "payload", "source_raw", "time_raw", "received_at"]


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per ``submission_id``.

    Copies of a submission are identical in every column, so a distinct over the projected
    columns keeps exactly one per id. It plans as a hash aggregate whose map-side half
    collapses copies before the shuffle.
    """
    return submissions.select(*SUBMISSION_COLUMNS).distinct()


def _size_limit():
    limit = F.lit(None).cast("bigint")
    for channel, max_bytes in reversed(list(CHANNEL_BYTE_LIMITS.items())):
        limit = F.when(F.col("channel") == channel, F.lit(max_bytes).cast("bigint")).otherwise(limit)
    return limit


def admission(submissions: DataFrame) -> DataFrame:
    """Adds ``size`` (UTF-8 bytes), ``accepted`` and ``reason`` (``too_large`` or null)."""
    limit = _size_limit()
    size = utf8_length("payload")
    accepted = limit.isNull() | (size <= limit)
    return (submissions
            .withColumn("size", size)
            .withColumn("accepted", accepted)
            .withColumn("reason", F.when(~accepted, F.lit("too_large"))))


def admit_submissions(submissions: DataFrame) -> DataFrame:
    """Accepted/rejected split by the channel's request size limit, one row per id."""
    return (admission(distinct_submissions(submissions))
            .select("submission_id", "channel", "size", "accepted", "reason"))


def deck_text_lists(submissions: DataFrame) -> DataFrame:
    """Parse file/text payloads into ``deck_id, main, ex, side`` (no extra-deck split)."""
    texts = (distinct_submissions(submissions)
             .filter(F.col("channel").isin("file", "text"))
             .select(F.col("submission_id").alias("deck_id"), "payload"))
    return with_parsed_deck_text(texts, "payload").select("deck_id", "main", "ex", "side")


def deck_json_lists(submissions: DataFrame) -> DataFrame:
    """Parse JSON payloads into ``deck_id, main, ex, side``; invalid bodies give no row."""
    v = parse_json_value("payload")
    parsed = (distinct_submissions(submissions)
              .filter(F.col("channel") == "json")
              .select(F.col("submission_id").alias("deck_id"), v.alias("v"))
              .filter(is_json_object("v"))
              .select("deck_id", parse_deck_json("v").alias("d")))
    return parsed.select("deck_id", "d.main", "d.ex", "d.side")


def submission_days(submissions: DataFrame, tz: str = "UTC") -> DataFrame:
    """``submission_id, day``: stated event time, else the arrival date in the time zone ``tz``."""
    return with_event_day(distinct_submissions(submissions), "time_raw", "received_at", tz=tz).select("submission_id", "day")


def parse_submissions(unique_submissions: DataFrame, keep=(), tz: str = "UTC") -> DataFrame:
    """Validate and parse distinct submissions.

    Returns every submission with ``deck_id, day, source, main, ex, side`` and a
    ``reject_reason`` that is null for accepted decks, ``too_large`` for bodies over the
    channel limit and ``bad_json`` for JSON bodies that are not an object. The card lists
    are not yet split into main and extra deck.
    """
    admitted = admission(unique_submissions)
    is_json = F.col("channel") == "json"
    variant = F.when(is_json & F.col("accepted"), parse_json_value("payload"))
    keep = list(keep)
    staged = with_event_day(admitted, "time_raw", "received_at", tz=tz).select(
        F.col("submission_id").alias("deck_id"), *keep, "channel", "payload", "accepted", "reason", "day",
        normalize_source("source_raw").alias("source"),
        variant.alias("v"))
    reason = (F.when(~F.col("accepted"), F.col("reason"))
              .when(is_json & ~is_json_object("v"), F.lit("bad_json")))
    ok = F.col("reject_reason").isNull()
    checked = staged.select(
        "deck_id", *keep, "day", "source", reason.alias("reject_reason"),
        F.when(F.col("accepted") & ~is_json, F.col("payload")).alias("deck_text"),
        F.when(F.col("v").isNotNull(), F.col("v")).alias("v"))
    with_text = with_parsed_deck_text(checked, "deck_text", prefix="t_")
    json_deck = F.when(ok & F.col("v").isNotNull(), parse_deck_json("v"))
    with_json = with_text.withColumn("j", json_deck)
    lists = [F.when(ok, F.coalesce(F.col(f"j.{z}"), F.col(f"t_{z}"))).alias(z) for z in ("main", "ex", "side")]
    return with_json.select("deck_id", "day", "source", "reject_reason", *lists, *keep)


def parsed_decks(submissions: DataFrame, tz: str = "UTC", bad_lines: str = "keep") -> DataFrame:
    """Accepted decks, before the extra-deck split: ``deck_id, day, source, main, ex, side``.

    Days are those of the time zone ``tz``. Entries that name no card count as card 0, or are
    left out with ``bad_lines="drop"``.
    """
    if bad_lines not in ("keep", "drop"):
        raise ValueError(f"bad_lines must be 'keep' or 'drop', not {bad_lines!r}")
    parsed = parse_submissions(distinct_submissions(submissions), tz=tz)
    decks = parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    if bad_lines == "keep":
        return decks
    return decks.withColumns({zone: F.filter(zone, lambda card: card != 0) for zone in ("main", "ex", "side")})


def rejected_submissions(submissions: DataFrame) -> DataFrame:
    """``submission_id, reason`` of every rejected submission."""
    parsed = parse_submissions(distinct_submissions(submissions))
    return (parsed.filter(F.col("reject_reason").isNotNull())
            .select(F.col("deck_id").alias("submission_id"), F.col("reject_reason").alias("reason")))
