"""Link near-equal embeddings: binary codes estimate inner products, exact ones settle close calls."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.common import arrow_schema, cut_lineage, packed, per_batch, read, rows_by_key
from decklens.llm.graph import connected_components

#: Standard deviations by which an estimate may miss before a pair is ruled out.
CONFIDENCE = 4.0
#: Vectors that one side of a block holds.
BLOCK_ROWS = 2048


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    raw = np.frombuffer(hashlib.shake_128(f"{seed}/{size}".encode()).digest(8 * size * size), np.uint32).reshape(2, size, size)
    u, v = (raw + 0.5) / 2**32
    q, r = np.linalg.qr(np.sqrt(-2 * np.log(u)) * np.cos(2 * np.pi * v))
    return q * np.sign(np.diag(r))


def units(vectors: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), np.float32).reshape(len(vectors), -1).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def bucket_plan(rows: int, cosine: float, miss: float = 1e-4, per_bucket: int = 200) -> tuple[int, int]:
    """Sign bits per bucket key and number of keys, so that linked vectors share a key but for a share of ``miss``."""
    bits = min(30, max(1, round(math.log2(max(2, rows) / per_bucket))))
    return bits, math.ceil(math.log(miss) / math.log(1 - (1 - math.acos(cosine) / math.pi) ** bits))


def bucket_keys(x: np.ndarray, bits: int, keys: int) -> np.ndarray:
    """The signs of further random rotations, ``bits`` at a time."""
    size = x.shape[1]
    signs = np.concatenate([x @ rotation(size, 1 + i) > 0 for i in range(-(-bits * keys // size))], axis=1)
    return signs[:, :bits * keys].reshape(len(x), keys, bits) @ (1 << np.arange(bits))


def links_within(x: np.ndarray, keys: np.ndarray, table: int, block: np.ndarray, copies: np.ndarray,
                 cosine: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many vectors each row links with, and links that join all rows which chains connect.

    The code of a row is the signs of its rotated vector. Divided by the stored factor (the
    inner product of code and vector) it gives an unbiased estimate of any inner product, with a
    known spread; only pairs whose upper bound reaches ``cosine`` are computed exactly. A pair
    counts in the first table where both share a key and, if there are two blocks, across them.
    """
    n, size = x.shape
    rotated = (x @ rotation(size, 0)).astype(np.float32)
    code = np.where(rotated > 0, 1, -1).astype(np.float32) / np.float32(math.sqrt(size))
    factor = (code * rotated).sum(axis=1, dtype=np.float64)
    bound = CONFIDENCE * np.sqrt((1 - np.minimum(factor, 1) ** 2) * (1 - cosine**2) / max(1, size - 1)) / factor
    least = ((cosine - bound) * factor).astype(np.float32) - np.float32(1e-4)
    across = len(np.unique(block)) > 1
    linked, near = np.zeros(n, np.int64), np.zeros((n, n), bool)
    for at in range(0, n, 64):
        a, b = np.nonzero(code[at:at + 64] @ rotated.T >= least[at:at + 64, None])
        a += at
        ahead = (a < b) & ((block[a] != block[b]) | (not across))
        a, b = a[ahead], b[ahead]
        for part in range(0, len(a), 1 << 15):
            i, j = a[part:part + (1 << 15)], b[part:part + (1 << 15)]
            ok = ((keys[i] == keys[j]).argmax(axis=1) == table)
            i, j = i[ok], j[ok]
            ok = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
            near[i[ok], j[ok]] = near[j[ok], i[ok]] = True
    linked = near @ copies if n else linked
    left, joined = linked > 0, []
    for start in range(n):
        queue = [start] if left[start] else []
        left[start] = False
        while queue:
            one = queue.pop()
            new = np.flatnonzero(near[one] & left)
            left[new] = False
            joined += [(one, i) for i in new.tolist()]
            queue += new.tolist()
    return linked, joined


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links among ``vectors`` (vec_id, embedding, label) of one label with at least this cosine.

    Gives vec_id, n_links, component_id (smallest vec_id that links lead to) and kept. Equal
    vectors are one row until the end. Vectors without label, null, zero or with components that
    are null or not finite link with nothing; so do those without vec_id and vectors of different
    length. Rows that repeat a vec_id count as one vector, and each gets its result.
    """
    finite = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))

    def pack():
        def each(batch):
            lists = batch.column("embedding")
            data, at = lists.values.to_numpy(zero_copy_only=False).astype(np.float32), lists.offsets.to_numpy()
            for vec_id, label, a, b in zip(batch.column("vec_id").to_pylist(), batch.column("label").to_pylist(), at[:-1], at[1:]):
                yield vec_id, f"{label}/{b - a}", (data[a:b] + np.float32(0)).tobytes()
        return each

    plain = cut_lineage(per_batch(usable.select("vec_id", "label", F.col("embedding").cast("array<float>")), "vec_id long, space string, vector binary", pack)
                        .dropDuplicates(["vec_id"]))
    distinct = cut_lineage(plain.groupBy("space", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    bits, keys = bucket_plan(distinct.count(), cosine)

    def deal():
        def each(batch):
            spaces = np.array(batch.column("space").to_pylist())
            for space in np.unique(spaces):
                part = batch.filter(pa.array(spaces == space))
                own = bucket_keys(units(part.column("vector").to_pylist()), bits, keys).astype(np.int32)
                yield from ((i, k.tolist()) for i, k in zip(part.column("node").to_pylist(), own))
        return each

    keyed = cut_lineage(per_batch(distinct.select("node", "space", "vector"), "node long, keys array<int>", deal, limit=1 << 20).join(distinct, "node"))
    dealt = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    sizes = (dealt.groupBy("table", "space", "key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").drop("n"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = (dealt.join(sizes, ["table", "space", "key"]).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("table", "space", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                   "own", "node", "copies", "vector", "keys"))
    schema = arrow_schema("node long, links long, other long")

    def run(batches):
        for (table, *_), members in rows_by_key(batches, 5):
            block, node, copies, vector, own_keys = zip(*members)
            linked, joined = links_within(units(vector), np.array(own_keys), table, np.array(block), np.array(copies), cosine)
            rows = [(node[i], int(linked[i]), None) for i in np.flatnonzero(linked)] + [(node[i], 0, node[j]) for i, j in joined]
            if rows:
                yield packed(rows, schema)

    order = ["table", "space", "key", "low", "high"]
    links = cut_lineage(met.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "node long, links long, other long"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.filter("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = (distinct.join(counts, "node", "left").join(components, "node", "left")
             .select("space", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    per_vector = plain.join(found, ["space", "vector"]).select("vec_id", "links", "component")
    return (vectors.select("vec_id").join(per_vector, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_vectors(read(spark, data_dir, "embeddings"))
