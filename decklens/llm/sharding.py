"""Deal documents to shards of near-equal size with a consistent-hash ring and bounded loads."""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.common import cut_lineage, place_in_group, read, small_table


#: Columns that dealing adds, the last four only for the time being.
ADDED = ("shard", "slot", "ring_cell", "ring_part", "slot_part", "slot_before")


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """The virtual nodes of all shards as sorted (position, shard); a shard's do not depend on the others."""
    place = lambda s, v: int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big")
    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def fill_shards(cells: list[tuple[int, int, int]], n_cells: int, shards: int, slack: float = 0.0002,
                virtual_nodes: int = 128) -> dict[tuple[int, int], int]:
    """Give every ring cell (cell, part, size) a shard.

    A cell goes to the first virtual node clockwise whose shard still has room for it, where a
    shard may hold ``1 + slack`` times the mean. Heavy cells choose first, so that light ones
    fill what is left. Where none has room, the emptiest shard takes the cell.
    """
    ring = ring_points(shards, virtual_nodes)
    places = [p for p, _ in ring]
    room = [(1 + slack) * sum(size for *_, size in cells) / shards] * shards
    chosen = {}
    for cell, part, size in sorted(cells, key=lambda c: (-c[2], c[0], c[1])):
        # The parts of a split cell start from places of their own all around the ring.
        at = (cell * (2**64 // n_cells) + part * 0x9E3779B97F4A7C15) % 2**64
        start, seen = bisect.bisect_left(places, at), set()
        for step in range(len(ring)):
            shard = ring[(start + step) % len(ring)][1]
            if size <= room[shard]:
                break
            seen.add(shard)
            if len(seen) == shards:
                shard = max(range(shards), key=lambda s: (room[s], -s))
                break
        room[shard] -= size
        chosen[cell, part] = shard
    return chosen


def deal_to_shards(rows: DataFrame, key: str, size: str, order: list[str], shards: int,
                   n_cells: int = 1 << 15, n_parts: int = 256) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Rows with equal ``key`` share a ring cell and so a shard. Only a cell heavier than half
    a shard's mean is split into ``n_parts`` parts, and there only a key that is as heavy itself
    is split by ``order``, which must tell rows apart: so one key may hold most rows. The driver
    sees the sizes of the ring's cells, a table that does not grow with the data, never a row. An empty table gives an empty table; a null key
    is a key like any other. Columns of ``rows`` that have one of the names in ``ADDED`` are
    replaced.
    """
    spark = rows.sparkSession
    on_ring = rows.drop(*ADDED).withColumn("ring_cell", F.pmod(F.xxhash64(key), F.lit(n_cells)).cast("int"))
    whole = [(r[0], r[1]) for r in on_ring.groupBy("ring_cell").agg(F.sum(size)).collect()]
    limit = sum(n for _, n in whole) / shards / 2
    heavy = [c for c, n in whole if n > limit]  # at most 2 x shards cells
    cells = [(c, 0, n) for c, n in whole if n <= limit]
    part = F.lit(0)
    if heavy:
        hashed = F.xxhash64(key)
        keys = on_ring.filter(F.col("ring_cell").isin(heavy)).groupBy(hashed.alias("hashed")).agg(F.sum(size).alias("n"))
        hot = [r[0] for r in keys.filter(F.col("n") > limit).collect()]  # at most 2 x shards keys
        part = F.pmod(F.when(hashed.isin(hot), F.xxhash64(*order)).otherwise(F.xxhash64(hashed)), F.lit(n_parts)).cast("int")
        split = on_ring.filter(F.col("ring_cell").isin(heavy)).groupBy("ring_cell", part.alias("part"))
        cells += [tuple(r) for r in split.agg(F.sum(size)).collect()]
    chosen = fill_shards(cells, n_cells, shards)
    table = small_table(spark, [(*cell, shard) for cell, shard in sorted(chosen.items())],
                        "ring_cell int, ring_part int, shard int")
    placed = (on_ring.withColumn("ring_part", F.when(F.col("ring_cell").isin(heavy), part).otherwise(0))
              .join(F.broadcast(table), ["ring_cell", "ring_part"]).drop("ring_cell", "ring_part"))
    return place_in_group(placed, "shard", order, "slot")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in ``shards`` shards whose bytes are near equal; equal texts stay together.

    A null text has no bytes. Each document adds one byte to its text, so empty ones count too.
    """
    text = F.coalesce("text", F.lit(""))
    sized = cut_lineage(read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash")))
    dealt = deal_to_shards(sized, "text_hash", "size", ["doc_id", "text_hash"], shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
