"""Group near-duplicate texts by MinHash, confirmed on their full shingle sets."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.common import arrow_schema, cut_lineage, packed, per_row, read, rows_by_key
from decklens.llm.graph import connected_components
from decklens.session import broadcast_if_small

BANDS, BAND_ROWS = 32, 4
#: Shingles that one block of a group of candidates holds.
BLOCK_SHINGLES = 1_000_000
#: Members of a group that all of its blocks see, so that their links join up.
PIVOTS = 16



def odd_numbers(name: bytes, n: int) -> np.ndarray:
    """Fixed random odd 64-bit numbers."""
    return np.frombuffer(hashlib.shake_128(name).digest(8 * n), np.uint64) | np.uint64(1)


FACTORS = odd_numbers(b"hash functions", 2 * BANDS * BAND_ROWS).reshape(-1, 2)
PLACES = odd_numbers(b"places", 64)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted 64-bit hashes; a shorter text is one run, an empty one has none.

    Words end at ASCII white space, and A-Z count as a-z.
    """
    from xxhash import xxh3_64_intdigest
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs += (hashes[i:len(words) - size + 1 + i] ^ np.uint64(size)) * PLACES[i]
    runs ^= runs >> np.uint64(29)
    return np.unique(runs * PLACES[-1])


def minima(runs: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set that is not empty."""
    best = np.full(len(FACTORS), np.uint64(2**64 - 1))
    for at in range(0, len(runs), 2048):
        np.minimum(best, (FACTORS[:, :1] * runs[None, at:at + 2048] + FACTORS[:, 1:]).min(axis=1), out=best)
    return best


def band_keys(signature: np.ndarray) -> list[int]:
    bands = signature.reshape(BANDS, BAND_ROWS) * PLACES[:BAND_ROWS]
    return ((bands.sum(axis=1, dtype=np.uint64) ^ PLACES[8:8 + BANDS]) * PLACES[7]).view(np.int64).tolist()


def links_within(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that join all sets which chains of similar sets connect; far fewer than all links.

    From each set reached, only sets not reached yet are compared: by their hash minima first,
    then, unless those are clearly too different, by the full sets.
    """
    signatures = np.stack([minima(s) for s in sets])
    size = np.array([len(s) for s in sets])
    margin = 5 * np.sqrt(similarity * (1 - similarity) / len(FACTORS))
    left, found = np.arange(len(sets)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            close = left[(signatures[left] == signatures[one]).mean(axis=1) >= similarity - margin]
            if not len(close):
                continue
            others = np.concatenate([sets[i] for i in close])
            at = np.minimum(np.searchsorted(sets[one], others), size[one] - 1)
            shared = np.add.reduceat(sets[one][at] == others, np.cumsum(size[close]) - size[close], dtype=np.int64)
            close = close[shared >= similarity * (size[close] + size[one] - shared)]
            found += [(one, i) for i in close]
            queue += close.tolist()
            left = np.setdiff1d(left, close, assume_unique=True)
    return found


def links_in_blocks(placed: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Confirmed links (a, b) among the texts in each block of ``placed`` (node, cluster, block)."""
    schema = arrow_schema("a long, b long")

    def run(batches):
        for _, members in rows_by_key(batches, 2):
            nodes, texts = zip(*members)
            rows = [(nodes[i], nodes[j]) for i, j in links_within([shingles(t) for t in texts], similarity)]
            if rows:
                yield packed(rows, schema)

    texts = docs.select(F.col("doc_id").alias("node"), "text").join(broadcast_if_small(placed, 500_000), "node")
    return (texts.select("cluster", "block", "node", "text").repartition("cluster", "block")
            .sortWithinPartitions("cluster", "block").mapInArrow(run, "a long, b long"))


def pairs_of_blocks(joined: DataFrame) -> DataFrame:
    """Blocks (node, cluster, block) in which all members outside a cluster's main component meet all other members.

    Both the main component and the rest are dealt to parts of bounded size. A block is a pair
    of parts, at least one of them from the rest, so it is bounded too.
    """
    main = (joined.groupBy("cluster", "component").count().groupBy("cluster")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    marked = joined.join(main, "cluster").withColumn("apart", F.col("component") != F.col("main"))
    parts = lambda apart: F.ceil(F.sum(F.when(F.col("apart") == apart, F.col("n_shingles"))) / BLOCK_SHINGLES)
    sizes = marked.groupBy("cluster").agg(parts(True).alias("rest"), parts(False).alias("mains")).filter("rest > 0")
    dealt = marked.join(sizes, "cluster").withColumn("part", F.when(F.col("apart"), F.pmod(F.xxhash64("node"), "rest")).otherwise(
        F.col("rest") + F.pmod(F.xxhash64("node"), "mains")))
    last = F.when(F.col("apart"), F.col("rest") + F.col("mains")).otherwise(F.col("rest")) - 1
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last))).filter("other <> part")
            .select("node", "cluster", (F.least("part", "other") * (F.col("rest") + F.col("mains")) + F.greatest("part", "other")).alias("block")))


def confirmed_links(clusters: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links that connect each cluster (node, cluster, n_shingles) just as all its links would.

    A large cluster is dealt to blocks which share a few pivots. Whatever these do not join to
    the cluster's main component then meets all other members in pairs of blocks, so no link is lost.
    """
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    sized = cut_lineage(clusters.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    large = sized.filter("blocks > 1")
    first = sized.select("node", "cluster", F.col("own").alias("block"))
    if large.isEmpty():
        return links_in_blocks(first, docs, similarity)
    pivots = large.withColumn("nth", F.row_number().over(Window.partitionBy("cluster").orderBy(F.xxhash64("node", F.lit(1))))).filter(f"nth <= {PIVOTS}")
    links = cut_lineage(links_in_blocks(first.unionByName(pivots.select("node", "cluster", everywhere)).distinct(), docs, similarity))
    joined = large.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    return links.unionByName(links_in_blocks(cut_lineage(pairs_of_blocks(joined)), docs, similarity))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """The group of each document: doc_id, n_shingles, component_id (its smallest doc_id), kept.

    Documents are linked if their sets of 5-word shingles have at least this Jaccard similarity;
    groups follow links of links. Equal sets are one from the start, so copies cost nothing.
    Documents without words are linked with nothing. ``doc_id`` must be unique.
    """
    def make():
        def sketch(doc_id, text):
            runs = shingles(text)
            digest = hashlib.blake2b(runs.tobytes(), digest_size=16).digest()
            yield doc_id, len(runs), digest, band_keys(minima(runs)) if len(runs) else []
        return sketch

    sketches = cut_lineage(per_row(docs, ["doc_id", "text"], "doc_id long, n_shingles long, content binary, bands array<long>", make))
    classes = cut_lineage(sketches.filter("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("copies")))
    keys = classes.select("node", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    candidates = keys.join(hubs, "band").filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")
    links = confirmed_links(clusters.join(classes.select("node", "n_shingles"), "node"), docs, similarity)
    groups = classes.join(connected_components(links), "node", "left").filter("copies > 1 OR component IS NOT NULL")
    return (sketches.select("doc_id", "n_shingles", "content")
            .join(groups.select("content", F.coalesce("component", "node").alias("component_id")), "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))
