"""Snapshots that replace a date's rows wholly, and archives of closed calendar periods.

Dynamic partition overwrite replaces only the partitions present in the new data, so a
period that became empty would keep its old rows. Each snapshot therefore writes one
marker row (null key) per ``(as_of, period)`` it covers; readers drop the markers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.config import PERIOD_DAYS
from decklens.sinks.store import overwrite_partitions, read_if_exists


def write_period_snapshot(rows: DataFrame, path: str, as_of, periods) -> None:
    """Replace every stored row of ``as_of`` for ``periods`` with ``rows``; other dates and
    periods stay. Marker rows carry nulls in every other column."""
    spark = rows.sparkSession
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    markers = spark.createDataFrame([(as_of, p, PERIOD_DAYS[p]) for p in periods],
                                    "as_of date, period string, period_days int")
    others = [f for f in rows.schema.fields if f.name not in ("as_of", "period", "period_days")]
    markers = markers.select("as_of", "period", "period_days",
                             *[F.lit(None).cast(f.dataType).alias(f.name) for f in others])
    overwrite_partitions(rows.unionByName(markers), path, ["as_of", "period"])


def read_period_snapshot(spark: SparkSession, path: str, columns, marker_column: str) -> DataFrame | None:
    """Stored snapshot rows without markers (``marker_column`` is never null in real rows)."""
    stored = read_if_exists(spark, path)
    if stored is None:
        return None
    return stored.filter(F.col(marker_column).isNotNull()).select(*columns)


def archive_closed_periods(calendar_usage: DataFrame, path: str, as_of) -> None:
    """Freeze the calendar totals of every period ended by ``as_of``, replacing the stored
    rows of each label written and keeping other labels. A label has one row per card at most,
    so each goes into one file."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    closed = calendar_usage.filter(F.col("period_end") <= F.lit(as_of))
    overwrite_partitions(closed.repartition("grain", "label"), path, ["grain", "label"])
