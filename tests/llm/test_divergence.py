"""Distances between sources against a plain count in Python, on rows made up here."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from decklens.llm.divergence import source_divergence


def expected(rows, min_docs, top):
    by_lang = defaultdict(lambda: defaultdict(Counter))
    in_docs = defaultdict(Counter)
    for text, lang, source in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        by_lang[lang or ""][source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = set()
    for lang, sources in by_lang.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s in sources:
            pair = [(-sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            term = [(-f(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_equals_a_plain_count(spark, digest_bits):
    rng = random.Random(7)
    pool = ["house", "Garden", "été", "漢字", "x", "tie", "tied", "ｗｉｄｅ", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(" ".join(rng.choice(pool[i % 5:]) + rng.choice(["", "-1", "."]) for _ in range(rng.randrange(40))), rng.choice(["en", "en", "de"]), f"s{i % 4}")
            for i in range(160)]
    rows += [(None, "en", "silent"), ("", None, None), ("rare words only", "fr", "a"), ("none", "fr", "b"), ("house " * 3000, "en", None)]
    table = spark.createDataFrame(rows + rows[:5], "text string, lang string, source string")
    table = table.select("*", *[F.lit("x").alias(c) for c in ("term", "n", "docs", "digest", "nth", "size", "held", "rank", "value")])
    found = [tuple(r) for r in source_divergence(table, min_docs=5, top=4, digest_bits=digest_bits).collect()]
    want = expected(rows + rows[:5], 5, 4)
    assert len(found) == len(set(found)) and set(found) == want
    assert {len(list(g)) for _, g in itertools.groupby(sorted(r[:3] for r in want if r[2] == "term"))} >= {4}


def test_an_empty_table_gives_an_empty_one(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
