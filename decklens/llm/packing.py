"""Pack token sequences into as few training sequences as possible."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.common import cut_lineage, per_batch, place_in_group, read, small_table
from decklens.llm.tokens import WordTokens, default_ranks

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class Sizes:
    """Counts of pieces by length, with quick search for the next length below a bound."""

    def __init__(self, counts: dict[int, int]):
        self.count = defaultdict(int, {s: n for s, n in counts.items() if n})
        self.top = max(self.count, default=0)

    def take(self, size: int, n: int) -> None:
        self.count[size] -= n

    def at_most(self, size: int, spare: tuple = ()) -> int:
        """The largest length up to ``size`` still left after taking the lengths in ``spare``; 0 if none."""
        size = min(size, self.top)
        while size > 0 and self.count[size] - spare.count(size) <= 0:
            size -= 1
        return size

    def smallest(self, spare: tuple = ()) -> int:
        return next((s for s in range(1, self.top + 1) if self.count[s] - spare.count(s) > 0), 0)


def dominating_set(sizes: Sizes, capacity: int) -> tuple[int, ...] | None:
    """The set that no other can beat as company of the longest piece, or None if none is proven.

    With room r beside the longest piece: nothing fits, so it stays alone; a piece of exactly r
    can stand in for whatever else would fill r; where no two pieces fit together, the longest
    that fits can stand in for any other; and it also beats every pair that is no longer than it.
    """
    longest = sizes.at_most(capacity)
    room = capacity - longest
    best = sizes.at_most(room, (longest,))
    if not best:
        return (longest,)
    if best == room:
        return longest, best
    least = sizes.smallest((longest,))
    second = sizes.smallest((longest, least))
    if not second or least + second > room:
        return longest, best
    third = sizes.smallest((longest, least, second))
    if not third or least + second + third > room:  # at most two more pieces fit
        pair = max((a + b for a in range(least, room // 2 + 1) if sizes.count[a] - (a == longest) > 0
                    if (b := sizes.at_most(room - a, (longest, a))) >= a), default=0)
        if best >= pair:
            return longest, best
    return None


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences as (how many, lengths in each), for ``counts`` pieces of each length.

    First Martello-Toth dominance: sets that provably belong to some best packing are fixed, all
    equal ones at once (taking pieces away never undoes a proof), until none is proven. Then best fit, longest first, for the rest. The work
    depends on the number of lengths, not of pieces.
    """
    sizes, done = Sizes(counts), []
    while longest := sizes.at_most(capacity):
        fixed = dominating_set(sizes, capacity)
        if fixed is None:
            break
        n = min(sizes.count[s] // fixed.count(s) for s in fixed)
        for s in fixed:
            sizes.take(s, n)
        done.append((n, fixed))
    open_by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for size in range(capacity, 0, -1):
        left = sizes.count[size]
        while left > 0:
            room = next((r for r in range(size, capacity) if open_by_room.get(r)), None)
            n, held = open_by_room[room].pop() if room is not None else (max(1, left // (capacity // size)), ())
            if room is None:
                room = capacity
            elif n > left:
                open_by_room[room].append((n - left, held))
                n = left
            open_by_room[room - size].append((n, (*held, size)))
            left -= n
    return done + [group for groups in open_by_room.values() for group in groups]


def places_of(packed: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset): which piece of a length goes where."""
    used, sequence, out = defaultdict(int), 0, []
    for n, lengths in packed:
        offset = 0
        for size in lengths:
            out.append((size, used[size], used[size] + n, sequence, offset))
            used[size] += n
            offset += size
        sequence += n
    return out


def pack(pieces: DataFrame, capacity: int, payload: str = "ids") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, as ``token_pieces`` gives them with lengths up to ``capacity``.

    The column ``payload`` goes along with each piece: its ids, or less where the caller needs less.

    The driver sees one count per length. Each piece then finds its place by its rank among the
    pieces of its length. The ``ids`` of a sequence are those of its pieces, joined by ``offset``.
    An empty table gives an empty table, and further columns are left out.
    """
    pieces = pieces.select("doc_id", "piece", "start", "length", payload)
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = small_table(pieces.sparkSession, places_of(pack_lengths(counts, capacity)),
                         "length long, first long, past long, sequence long, offset long")
    ranked = place_in_group(pieces, "length", ["doc_id", "piece", "start"], "rank", parts=32)
    return (ranked.join(F.broadcast(places), "length")
            .filter((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")))
            .withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first"))
            .drop("first", "past", "sequence", "rank"))


def token_pieces(docs: DataFrame, capacity: int, ranks: str | None = None) -> DataFrame:
    """Cut each document's token ids, closed by id 0, into pieces of at most ``capacity``.

    Only longer documents are cut: full pieces, with the shorter one first. Null texts are empty
    and make one piece of length 1. ``ids`` holds 4 bytes for each id, the lowest first.
    """
    path = ranks or default_ranks()

    def make():
        tokens = WordTokens(path)

        def cut(batch):
            ids, ends = tokens.ids(batch.column("text"))
            first = 0
            for doc_id, last in zip(batch.column("doc_id").to_pylist(), ends.tolist()):
                own = ids[first:last].astype("<u4").tobytes() + bytes(4)
                first, n = last, len(own) // 4
                start, end, piece = 0, n % capacity or capacity, 0
                while start < n:
                    yield doc_id, piece, start, end - start, own[4 * start:4 * end]
                    start, end, piece = end, end + capacity, piece + 1
        return cut

    return per_batch(docs.select("doc_id", "text"), PIECES, make)


def pack_documents(spark: SparkSession, data_dir: str, capacity: int = 2048) -> DataFrame:
    """Where the token pieces of all documents lie in sequences of at most ``capacity`` tokens, with checksums of their ids."""
    pieces = token_pieces(read(spark, data_dir, "documents"), capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(cut_lineage(pieces), capacity, payload="ids_crc32").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
