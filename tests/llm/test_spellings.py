"""Spelling variants against brute force, on words made up here."""

import itertools
import random
import re
import zlib
from collections import Counter

from decklens.llm.spellings import Acceptor, spelling_variants, word_counts


def one_edit(u, v):
    if len(u) > len(v):
        u, v = v, u
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    return len(v) == len(u) + 1 and any(v[:i] + v[i + 1:] == u for i in range(len(v)))


def test_the_acceptor_is_minimal_and_gives_each_pair_once():
    words = ["".join(w) for n in (3, 4) for w in itertools.product("ab", repeat=n)]
    acceptor = Acceptor(words)
    assert len(acceptor.edges) == 5  # one state for each number of letters still to come
    pairs = [p for p in acceptor.one_edit_pairs(3, at_end=True)]
    want = {(u, v) for u in words for v in words if len(u) == 3 and one_edit(u, v) and (len(u), u) < (len(v), v)}
    assert len(pairs) == len(set(pairs)) and set(pairs) == want


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choice("aabé") for _ in range(rng.randint(1, 9))): rng.choice([1, 2, 3, 30, 31, 400, 400, 5000]) for _ in range(500)}
    counts |= {"internationally": 3, "internationaly": 30, "internationall": 300, "internationa": 1}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    rows = spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")).collect()
    assert len(rows) == len(counts) and any(form[form[w]] for w in counts if form[w])
    assert {tuple(r) for r in rows} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_a_run_as_long_as_a_text(spark):
    long = "ab" * 10_000 + "a" * 10_000
    rows = spelling_variants(spark.createDataFrame([(long, 2), (long[:9000] + long[9001:], 50), (long[:-1] + "b", 3)], "word string, n long")).collect()
    assert sorted((r.n, r.n_near, r.form_n) for r in rows) == [(2, 2, 50), (3, 1, None), (50, 1, None)]


def test_words_are_counted_with_their_typos(spark, documents):
    texts = [None, "", "Straße×Öl ÀÉ÷Æ naïve漢字naïve", "A" * 5000, *(" ".join(f"Letter{chr(97 + i)}words, Größe{chr(97 + i % 7)}" for i in range(20)) for _ in range(30))]
    want = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate({c: c + 32 for c in range(65, 91)})
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            want[run] += len(run) >= 5
    found = {r.word: r.n for r in word_counts(documents(*texts), 5, 31).collect()}
    assert found == {w: n for w, n in want.items() if n} and len(found) > 40


def test_no_words_give_no_variants(spark, documents):
    assert spelling_variants(word_counts(documents(None, "a b"), 5, 31)).isEmpty()
    assert spelling_variants(word_counts(documents("x").limit(0), 5, 31)).isEmpty()
