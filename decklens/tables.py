"""Readers of the raw input tables, by name, from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from decklens import schemas

INPUT_SCHEMAS = {
    "deck_submissions": schemas.DECK_SUBMISSIONS,
    "upload_files": schemas.UPLOAD_FILES,
    "replay_documents": schemas.REPLAY_DOCUMENTS,
    "card_datas": schemas.CARD_DATAS,
    "card_texts": schemas.CARD_TEXTS,
    "string_resource_lines": schemas.STRING_RESOURCE_LINES,
    "usage_requests": schemas.USAGE_REQUESTS,
    "search_terms": schemas.SEARCH_TERMS,
}


def table_path(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in data_dir else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
