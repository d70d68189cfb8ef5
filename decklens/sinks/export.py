"""Exports: deck files, report documents and entity JSON."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.config import PERIODS

JSON_OPTIONS = {"ignoreNullFields": "false"}


def write_text(df: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text files (one line per row)."""
    df.coalesce(1).write.mode("overwrite").text(path)


def write_deck_files(decks_text: DataFrame, path: str) -> None:
    """One file ``<deck_id>.ydk`` per deck in the folder or URI ``path``, which all executors
    must reach. Tasks write the files, so a task that runs again only writes its own anew."""
    def write(decks):
        from pyarrow import fs
        target, folder = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
        target.create_dir(folder, recursive=True)
        for deck in decks:
            with target.open_output_stream(f"{folder}/{deck.deck_id}.ydk") as file:
                file.write(deck.text.encode())

    decks_text.select("deck_id", "text").foreachPartition(write)


def report_document(summary: DataFrame, as_of) -> DataFrame:
    """``as_of, document``: the nested period -> play mode -> category -> ranked cards JSON
    built from a leaderboard summary, plus ``time`` (epoch seconds of as_of, UTC)."""
    as_of_date = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    epoch = int(dt.datetime(as_of_date.year, as_of_date.month, as_of_date.day,
                            tzinfo=dt.timezone.utc).timestamp())
    by_source = (summary.groupBy("as_of", "period", "source")
                 .agg(F.map_from_entries(F.collect_list(F.struct("category", "cards"))).alias("cats")))
    by_period = (by_source.groupBy("as_of", "period")
                 .agg(F.map_from_entries(F.collect_list(F.struct("source", "cats"))).alias("sources")))
    whole = by_period.groupBy("as_of").agg(F.map_from_entries(F.collect_list(F.struct("period", "sources"))).alias("p"))
    doc = F.to_json(F.struct(*[F.col("p")[p].alias(p) for p in PERIODS], F.lit(epoch).alias("time")), JSON_OPTIONS)
    return whole.select("as_of", doc.alias("document"))


def entity_documents(kind: str, df: DataFrame, id_col: str) -> DataFrame:
    """``entity, entity_id, document``: each row of ``df`` as a JSON object, nulls kept."""
    return df.select(F.lit(kind).alias("entity"), F.col(id_col).cast("string").alias("entity_id"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("document"))


