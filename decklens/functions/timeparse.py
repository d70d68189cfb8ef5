"""Event-day resolution, independent of the session time zone. Dates are UTC unless a time zone is named."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from decklens.functions.text import col_of

_MICROS_PER_DAY = 86_400_000_000
# Largest epoch second still inside year 9999.
_MAX_EPOCH_SECONDS = 253_402_300_799
_YMD = r"^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})\z"
_RELATIVE_DAYS = {"yesterday": -1, "today": 0, "now": 0, "tomorrow": 1}


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_date(ts, tz: str = "UTC") -> Column:
    """Calendar date of a timestamp in the time zone ``tz``."""
    return utc_date(ts) if tz == "UTC" else utc_date(F.from_utc_timestamp(col_of(ts), tz))


def ymd_date(raw) -> Column:
    """Date of a ``Y-M-D`` string with a 1-4 digit year and 1-2 digit month and day;
    null when the text has another shape or names no valid date."""
    c = col_of(raw)
    matched = c.rlike(_YMD)
    y, m, d = (F.regexp_extract(c, _YMD, k).cast("int") for k in (1, 2, 3))
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(matched & (y >= 1), F.try_to_date(text, "yyyy-MM-dd"))


def day_from_text(time_raw, today, tz: str = "UTC") -> Column:
    """Day an event is counted under, given the date ``today`` of its arrival in the time zone ``tz``.

    Null or empty text gives ``today``; ``yesterday``, ``today``, ``now`` and ``tomorrow``
    in any case are relative to it; ASCII digits are epoch seconds; ``Y-M-D`` is a
    calendar date; anything else falls back to ``today``. Pass ``today`` as a column
    computed beforehand so the expression is evaluated once per row.
    """
    t = col_of(time_raw)
    today = col_of(today)
    word = F.lower(t)
    relative = None
    for w, offset in _RELATIVE_DAYS.items():
        cond = word == w
        value = F.date_add(today, offset)
        relative = F.when(cond, value) if relative is None else relative.when(cond, value)
    seconds = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))
    from_epoch = F.when(seconds <= _MAX_EPOCH_SECONDS, local_date(F.timestamp_seconds(seconds), tz))
    resolved = (relative
                .when(from_epoch.isNotNull(), from_epoch)
                .otherwise(ymd_date(t)))
    return F.when(t.isNull() | (t == ""), today).otherwise(F.coalesce(resolved, today))


def event_day(time_raw, now) -> Column:
    """``day_from_text`` with ``today`` the UTC date of the timestamp ``now``."""
    return day_from_text(time_raw, utc_date(now))


def with_event_day(df, time_raw: str, now: str, name: str = "day", tz: str = "UTC"):
    """Add column ``name``: the event day of ``time_raw`` relative to timestamp ``now``."""
    staged = df.withColumn("__today", local_date(now, tz))
    return staged.withColumn(name, day_from_text(time_raw, "__today", tz)).drop("__today")


def utc_datetime_text(ts) -> Column:
    """``yyyy-MM-dd HH-mm-ss`` of a timestamp in UTC, whatever the session time zone."""
    secs = F.unix_seconds(col_of(ts))
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    tod = F.pmod(secs, F.lit(86400))

    def two(n):
        return F.lpad(n.cast("string"), 2, "0")

    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), two(F.floor(tod / 3600)), F.lit("-"),
                    two(F.floor(F.pmod(tod, F.lit(3600)) / 60)), F.lit("-"), two(F.pmod(tod, F.lit(60))))
