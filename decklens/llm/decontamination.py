"""Find passages of benchmark items in training documents, with DataFrame functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.common import read

#: Windows that one broadcast may hold; more are taken in several blocks.
BLOCK_WINDOWS = 200_000


def words_of(text: str | Column) -> Column:
    """Words of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """The distinct windows of ``width`` consecutive words of all items (item_id, text).

    A shorter item is one window; an item without words has none. ``key`` is the rarest word of
    a window and ``lead`` the number of words in front of it: a text can only contain the window
    where it has this word, so no other word needs to be looked up. The longer of equally rare
    words is taken.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = (words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("window"))
               .groupBy("window").agg(F.collect_set("item_id").alias("items")))
    seen = words.select(F.explode("words").alias("word")).groupBy("word").count()
    ranked = Window.partitionBy("window").orderBy("count", F.desc(F.length("word")), "word")
    return (windows.select("*", F.posexplode("window").alias("lead", "word")).join(seen, "word")
            .withColumn("nth", F.row_number().over(ranked)).filter("nth = 1")
            .select("window", "items", F.col("word").alias("key"), "lead"))


def contamination(docs: DataFrame, items: DataFrame, width: int = 13, min_share: float = 0.05) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item, and the items they come from.

    A document is contaminated if at least ``min_share`` of its words, and one at all, are hit.
    ``doc_id`` must be unique. Documents that are null, empty or without words have no hits.
    """
    windows = item_windows(items, width)
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    # Every document ends in an empty word, which only this row matches: it brings documents without hits along.
    end = docs.sparkSession.sql("SELECT CAST(array() AS array<string>) window, CAST(array() AS array<string>) items, '' key, 0 lead")
    words = (docs.select("doc_id", words_of("text").alias("words"))
             .select("*", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("pos", "key")))
    same = (F.col("key") == "") | F.when(F.col("pos") >= F.col("lead"), F.slice(
        "words", F.col("pos") - F.col("lead") + 1, F.size("window")) == F.col("window"))
    hits = None
    for block in range(blocks):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        found = (words.join(F.broadcast(part.unionByName(end) if block == 0 else part), "key").filter(same)
                 .select("doc_id", F.when(F.col("key") == "", F.size("words")).alias("n_words"), "items",
                         F.when(F.col("key") != "", F.struct((F.col("pos") - F.col("lead")).alias("at"), F.size("window").alias("n"))).alias("hit")))
        hits = found if hits is None else hits.unionByName(found)
    per_doc = hits.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set("hit").alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hit_words = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["n"] - 1))))
    return per_doc.select(
        "doc_id", "n_words", F.size(hit_words).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items",
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= min_share * F.col("n_words")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats benchmark items."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
