"""Turn raw documents into packed training sequences.

Keeps documents in a known language, one of each group of near-duplicates, and none that repeat
benchmark items; replaces personal data; packs the token ids of what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.llm import decontamination, languages, near_duplicates, packing, privacy
from decklens.llm.common import cut_lineage, read, without


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language is found."""
    labelled = languages.language_spans(docs, languages.learn_languages(docs))
    return without(docs, labelled.filter("lang_pred = 'und'"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops all near-duplicates but the one with the smallest doc_id."""
    return without(docs, near_duplicates.near_duplicate_groups(docs).filter("NOT kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark items."""
    return without(docs, decontamination.contamination(docs, read(spark, sf_dir, "benchmark")).filter("contaminated"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts surrogates in the place of personal data."""
    return privacy.with_surrogates(docs, key="documents")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids into sequences of 2048."""
    return packing.pack(cut_lineage(packing.token_pieces(docs, 2048)), 2048)


STAGES = [
    ("languages", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is stored in the shared folder first."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
