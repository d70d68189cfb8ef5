"""Group spelling variants: words of a vocabulary that differ by one letter.

The vocabulary's minimal acceptor is composed with a transducer that makes exactly one edit, and with the acceptor
again; accepted pairs are the near words. A pair agrees before and after its edit, so the composition falls into
parts by the state that it starts from: the letters before the edited section, and those that must follow it.
"""

from __future__ import annotations

import zlib

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.common import arrow_schema, cut_lineage, packed, per_batch, read, rows_by_key
from decklens.llm.runs import ASCII_LETTERS, Runs

#: Sections of a word, one of which holds the edit. The others must be equal, which keeps the parts small.
SECTIONS = 3


def latin_letters(data):
    """Bytes of A-Z, a-z and U+00C0 to U+00FF: in UTF-8, C3 and the byte after it."""
    lead = data == 0xC3
    kept = ASCII_LETTERS[data] | lead
    kept[1:] |= lead[:-1]
    return kept


def word_counts(docs: DataFrame, min_letters: int, typo_one_in: int) -> DataFrame:
    """(word, n) over all texts. One in ``typo_one_in`` of the words of a document, chosen by a checksum, lacks one letter."""
    def make():
        def count(batch):
            words = Runs(batch.column("text"), latin_letters)
            long_enough = (pc.utf8_length(words.runs).to_numpy() >= min_letters) if len(words.runs) else None
            run, total = words.runs.to_pylist(), {}
            encoded = [w.encode() for w in run]
            seeds = [zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch.column("doc_id").to_pylist()]
            text, code, times = words.per_text()
            if len(code):
                chosen = long_enough[code]
                text, code, times = text[chosen], code[chosen], times[chosen]
            for t, c, n in zip(text.tolist(), code.tolist(), times.tolist()):
                h = zlib.crc32(encoded[c], seeds[t])
                word = run[c]
                if h % typo_one_in == 0:
                    at = h % len(word)
                    word = word[:at] + word[at + 1:]
                    if len(word) < min_letters:
                        continue
                total[word] = total.get(word, 0) + n
            yield from total.items()
        return count

    return per_batch(docs.select("doc_id", "text"), "word string, n long", make, limit=16 << 20).groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The minimal deterministic acceptor of a set of strings. States with the same endings are one.

    Nothing here recurses, since a run of letters can be as long as a text.
    """

    def __init__(self, strings: list[str]):
        self.states: dict[tuple, int] = {}
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        last, path = "", [[False, []]]  # the states along the last string, not numbered yet
        for string in sorted(set(strings)):
            same = next((i for i, (a, b) in enumerate(zip(last, string)) if a != b), min(len(last), len(string)))
            self.number(path, last, same)
            path += [[False, []] for _ in range(len(string) - same)]
            path[-1][0], last = True, string
        self.number(path, last, 0)
        self.start = self.state(*path[0])

    def state(self, final: bool, edges: list[tuple[str, int]]) -> int:
        key = final, tuple(edges)
        if key not in self.states:
            self.states[key] = len(self.edges)
            self.final.append(final)
            self.edges.append(dict(edges))
        return self.states[key]

    def number(self, path: list[list], string: str, depth: int) -> None:
        """Number the states below ``depth``: no further string passes them."""
        while len(path) > depth + 1:
            done = self.state(*path.pop())
            path[-1][1].append((string[len(path) - 1], done))

    def common_endings(self, one: int, other: int, length: int, but: str = ""):
        """Strings of this length that both states accept and that don't begin with ``but``."""
        stack = [(one, other, "", but)]
        while stack:
            one, other, before, but = stack.pop()
            alone = []
            while len(before) + len(alone) < length:
                further = [(c, to, self.edges[other][c]) for c, to in self.edges[one].items() if c != but and c in self.edges[other]]
                but = ""
                if len(further) != 1:
                    before += "".join(alone)
                    stack += [(to, too, before + c, "") for c, to, too in further]
                    break
                (letter, one, other), = further
                alone.append(letter)
            else:
                if self.final[one] and self.final[other]:
                    yield before + "".join(alone)

    def one_edit_pairs(self, length: int, at_end: bool):
        """Accepted pairs (u, v) with u of ``length`` and v one letter longer, or also of ``length`` and above u.

        The edit stands where the two first differ, so each pair comes once. ``at_end`` also takes v = u + letter.
        """
        stack = [(self.start, "")]
        while stack:
            state, before = stack.pop()
            edges, left = list(self.edges[state].items()), length - len(before)
            for i, (letter, to) in enumerate(edges):
                stack.append((to, before + letter))
                if left > 0:  # replaced: both take a letter, a different one
                    for higher, other in edges[i + 1:]:
                        for end in self.common_endings(to, other, left - 1):
                            yield before + letter + end, before + higher + end
                # inserted: only v takes the letter, and u goes on with another one or ends
                if left > 0 or left == 0 and at_end:
                    for end in self.common_endings(state, to, left, but=letter):
                        yield before + end, before + letter + end


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) in both directions for all words (word, n) that are one inserted, deleted or replaced letter apart."""
    # The shorter word of a pair sets the sections; each word may be the shorter one or one letter longer.
    size = F.length("word")
    placed = (words.withColumn("shorter", F.explode(F.array(size, size - 1))).filter("shorter > 0")
              .withColumn("section", F.explode(F.sequence(F.lit(0), F.lit(SECTIONS - 1))))
              .withColumn("begin", F.expr(f"shorter * section div {SECTIONS}")).withColumn("after", F.expr(f"shorter - shorter * (section + 1) div {SECTIONS}"))
              .select("shorter", "section", F.expr("left(word, begin)").alias("head"), F.expr("right(word, after)").alias("tail"),
                      F.expr("substring(word, begin + 1, length(word) - begin - after)").alias("middle"), "n"))
    key = ["shorter", "section", "head", "tail"]
    schema = "word string, near string, near_n long"
    target = arrow_schema(schema)

    def run(batches):
        out = []
        for (shorter, section, head, tail), members in rows_by_key(batches, len(key)):
            if len(members) > 1:
                n = dict(members)
                length = shorter - len(head) - len(tail)
                for u, v in Acceptor(list(n)).one_edit_pairs(length, at_end=section == SECTIONS - 1):
                    one, other = head + u + tail, head + v + tail
                    out += [(one, other, n[v]), (other, one, n[u])]
            if len(out) > 50_000:
                yield packed(out, target)
                out = []
        yield packed(out, target)

    return placed.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, schema)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each word of ``forms`` (word, form), where root is the last form that its forms lead to.

    Every step doubles the way walked, so a chain of 16 forms takes 4.
    """
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        walked = cut_lineage(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = walked.drop("moved")
        if walked.filter("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Near words and the usual form of each word of ``words`` (word, n): word, form, root, n, n_near, form_n.

    The form is the most frequent near word (the first in code-point order among equals) if it is at least ``ratio``
    times as frequent, else null; root follows forms to the last. ``word`` must be unique; an empty table gives an
    empty one, and further columns are left out.
    """
    words = cut_lineage(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("formed", F.expr(f"-best.less >= {ratio} * n"))
    found = cut_lineage(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("formed"), F.col("best.form")).alias("form"),
                                      F.when(F.col("formed"), -F.col("best.less")).alias("form_n")))
    return (found.join(roots(found.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def vocabulary_variants(spark: SparkSession, data_dir: str, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Spelling variants among the longer words of all documents, some of them misspelt on purpose.

    Null texts have no words, and repeated rows count each.
    """
    counts = word_counts(read(spark, data_dir, "documents"), min_letters, typo_one_in=31)
    return spelling_variants(counts.filter(F.col("n") >= min_count))
