"""Remove byte strings that documents share, found with enhanced suffix arrays of anchored pieces.

Two equal strings of MIN_BYTES bytes pick the same anchor inside them: the smallest hash of
GRAM bytes. So texts are cut into pieces, one for each run of strings with one anchor, and only
pieces with equal anchors need to be compared, wherever they lie.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.common import arrow_schema, cut_lineage, packed, parts_of, per_batch, read, rows_by_key, rows_of

MIN_BYTES, GRAM = 200, 40
#: Bits of the filter that spares most anchors seen once; it never drops a repeated one.
FILTER_BITS = 27
#: Longer texts are cut into overlapping segments of this many strings.
SEGMENT = 1 << 20


@lru_cache(1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and the powers of an odd number and of its inverse modulo 2**64."""
    values = np.frombuffer(hashlib.shake_128(b"bytes").digest(2048), np.uint64)
    base, size = 0x9E3779B97F4A7C15, SEGMENT + MIN_BYTES
    factors = np.ones((2, size), np.uint64)
    factors[:, 1:] = np.array([[base], [pow(base, -1, 2**64)]], np.uint64)
    return values, *np.cumprod(factors, axis=1, dtype=np.uint64)


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hash of the anchor, its place, first string, last string) of each run of strings of MIN_BYTES in ``data``."""
    values, power, inverse = tables()
    n = len(data)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * power[:n])])
    gram = (sums[GRAM:] - sums[:-GRAM]) * inverse[:n - GRAM + 1]
    gram ^= gram >> np.uint64(31)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    # The place in the low bits makes the first of equal grams the smallest.
    order = (gram >> np.uint64(21) << np.uint64(21)) | np.arange(len(gram), dtype=np.uint64)
    width = MIN_BYTES - GRAM + 1
    rows = np.concatenate([order, np.full(-len(order) % width, np.uint64(2**64 - 1))]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = n - MIN_BYTES + 1
    place = (np.minimum(back[:strings], ahead[width - 1:width - 1 + strings]) & np.uint64(2**21 - 1)).astype(np.int64)
    cut = np.flatnonzero(np.diff(place))
    first = np.concatenate([[0], cut + 1])
    return gram[place[first]].view(np.int64), place[first], first, np.append(cut, strings - 1)


def segments(text: str | None):
    """(start, bytes, anchors) of the segments of a text that hold a string of MIN_BYTES."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for at in range(0, len(data) - MIN_BYTES + 1, SEGMENT):
        part = data[at:at + SEGMENT + MIN_BYTES - 1]
        yield at, part, anchors(part)


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        half = (low + high) // 2
        low, high = (half, high) if a[low:half] == b[low:half] else (low, half)
    return low


def neighbours(texts: list[bytes]) -> tuple[list[int], list[int]]:
    """A suffix array of ``texts`` and the common prefix of each with the one before it."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    return order, [0] + [common(texts[a], texts[b]) for a, b in zip(order, order[1:])]


def prefix_intervals(shared: list[int], least: int) -> list[tuple[int, int, int]]:
    """(length, first, end) of all intervals of a suffix array with a common prefix from ``least`` on, by one stack scan."""
    stack, found = [(0, 0)], []
    for i, length in enumerate([*shared[1:], 0], 1):
        first = i - 1
        while stack[-1][0] > length:
            depth, first = stack.pop()
            if depth >= least:
                found.append((depth, first, i))
        if stack[-1][0] < length:
            stack.append((length, first))
    return found


def maximal_repeats(pieces: list[tuple[bytes, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Groups of occurrences (piece, start, end) of strings of at least MIN_BYTES that pieces share.

    ``pieces`` are distinct (text, place of the anchor, copies). The texts from the anchor on form
    the suffix array. In each interval of it, the texts before the anchor, read backwards, tell how
    far a repeat reaches to the left: where these differ, it cannot be extended for all.
    """
    groups = [[(i, 0, len(text))] for i, (text, _, copies) in enumerate(pieces) if copies > 1]
    if len(pieces) == 1:
        return groups
    lead = max(at for _, at, _ in pieces)
    order, shared = neighbours([text[at:] for text, at, _ in pieces])
    for right, first, end in prefix_intervals(shared, max(GRAM, MIN_BYTES - lead)):
        members = order[first:end]
        before, same = neighbours([pieces[i][0][:pieces[i][1]][::-1] for i in members])
        least = MIN_BYTES - right
        runs = [(0, 0, len(members))] if least <= 0 else []
        for left, a, b in prefix_intervals(same, max(1, least)) + runs:
            groups.append([(members[j], pieces[members[j]][1] - left, pieces[members[j]][1] + right) for j in before[a:b]])
    return groups


def repeated_filter(docs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds every anchor found more than once."""
    schema = arrow_schema("anchor long, n long")

    def run(batches):
        for batch in batches:
            for part in parts_of(batch):
                own = [hashes for (text,) in rows_of(part) for _, _, (hashes, *_) in segments(text)]
                if own:
                    yield pa.RecordBatch.from_arrays([pa.array(a) for a in np.unique(np.concatenate(own), return_counts=True)], schema=schema)

    size = 1 << FILTER_BITS - 6
    out = arrow_schema("part int, bits binary")

    def fill(batches):
        parts = defaultdict(lambda: np.zeros(size, bool))
        for batch in batches:
            part, bit = (batch.column(i).to_numpy() for i in range(2))
            for p in np.unique(part):
                parts[int(p)][bit[part == p]] = True
        yield packed([(p, np.packbits(bits, bitorder="little").tobytes()) for p, bits in parts.items()], out)

    seen = docs.select("text").mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    bit = F.pmod(F.col("anchor"), F.lit(1 << FILTER_BITS))
    parts = seen.select(F.floor(bit / size).cast("int").alias("part"), (bit % size).alias("bit")).repartition("part")
    bitmap = np.zeros((64, size // 8), np.uint8)
    for part, bits in parts.mapInArrow(fill, "part int, bits binary").collect():  # 64 rows, whatever the input
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def shared_pieces(docs: DataFrame, bitmap, with_text: bool) -> DataFrame:
    """Pieces of the texts whose anchor may be repeated; equal ones of a document are one row with several starts."""
    def make():
        from xxhash import xxh3_64_intdigest

        def each(batch):
            for doc_id, text in rows_of(batch):
                for at, data, (hashes, places, first, last) in segments(text):
                    bit = hashes & ((1 << FILTER_BITS) - 1)
                    likely = np.flatnonzero(bitmap.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                    raw, found = data.tobytes(), defaultdict(list)
                    for h, p, a, b in zip(*(x[likely].tolist() for x in (hashes, places, first, last))):
                        found[h, p - a, raw[a:b + MIN_BYTES]].append(at + a)
                    for (anchor, lead, piece), starts in found.items():
                        content = xxh3_64_intdigest(piece, seed=lead) - 2**63
                        yield anchor, content, lead, piece if with_text else None, doc_id, starts
        return each

    return per_batch(docs.select("doc_id", "text"),
                     "anchor long, content long, lead int, piece binary, doc_id long, starts array<long>", make)


def repeats(docs: DataFrame) -> DataFrame:
    """Where (doc_id, starts, low, high) documents hold strings of at least MIN_BYTES bytes found more than once.

    They reach from start + low to start + high for each start. All repeats of a piece hold its
    anchor, so together they are one stretch; longer ones come as overlapping stretches.
    Texts of pieces are read anew where they are compared, and never stored.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs))
    distinct = shared_pieces(docs, bitmap, True).groupBy("anchor", "content").agg(
        F.first("piece").alias("piece"), F.first("lead").alias("lead"), F.sum(F.size("starts")).alias("copies"))
    schema = arrow_schema("anchor long, content long, low int, high int")

    def run(batches):
        rows = []
        for (anchor,), members in rows_by_key(batches, 1):
            if len(members) == 1 and members[0][3] == 1:
                continue
            reach = {}
            for group in maximal_repeats([m[1:] for m in members]):
                for i, low, high in group:
                    a, b = reach.get(i, (low, high))
                    reach[i] = min(a, low), max(b, high)
            rows += [(anchor, members[i][0], low, high) for i, (low, high) in reach.items()]
            if len(rows) > 10_000:
                yield packed(rows, schema)
                rows = []
        yield packed(rows, schema)

    found = (distinct.select("anchor", "content", "piece", "lead", "copies").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(run, "anchor long, content long, low int, high int"))
    places = shared_pieces(docs, bitmap, False).select("anchor", "content", "doc_id", "starts")
    return places.join(found, ["anchor", "content"]).select("doc_id", "starts", "low", "high")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that lie in a repeated string: the rest, and what was removed.

    Every occurrence goes, the first one too. Null and short texts lose nothing. What is left
    need not be valid UTF-8. ``doc_id`` must be unique.
    """
    spans = cut_lineage(repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("starts", "low", "high")).alias("spans")))

    def make():
        def cut(batch):
            for doc_id, text, spans in rows_of(batch):
                data = np.frombuffer((text or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for span in spans or ():
                    starts = np.array(span["starts"])
                    np.add.at(edges, starts + span["low"], 1)
                    np.add.at(edges, starts + span["high"], -1)
                gone = np.cumsum(edges[:-1]) > 0
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                yield doc_id, len(data), int(gone.sum()), runs, data[~gone].tobytes()
        return cut

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return per_batch(joined, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", make)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when all repeated strings go, and a digest of what stays."""
    left = without_repeats(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
