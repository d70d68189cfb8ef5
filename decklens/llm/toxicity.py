"""Score texts for toxicity with a learnt lexicon that survives disguised spelling."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.common import bounded_sample, per_batch, per_row, read, rows_of

# Letters of other scripts that look Latin, and the Latin letters they stand for.
LOOKALIKES = ("авекмнорстухіјѕԁɡ" "αβεικνορτυχ", "abekmhopctyxijsdg" "abeiknoptux")
# Digits and signs written for letters.
STAND_INS = ("0134578@$", "oieastbas")
FOLD = str.maketrans(LOOKALIKES[0] + STAND_INS[0], LOOKALIKES[1] + STAND_INS[1])
WORD = re.compile(r"[^\W_]*[^\W\d_][^\W_]*")
DISGUISED = re.compile(r"[@$](?=[^\W\d_])")

#: Phrases in which a term is meant literally.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof", "sore loser rule")


def spellings(word: str) -> tuple[str, ...]:
    """What a lower-case word may stand for; a 1 is an i or an l."""
    if word.isascii() and word.isalpha():
        return (word,)
    return tuple({word.translate(FOLD), word.replace("1", "l").translate(FOLD)})


def folded_words(text: str) -> list[str]:
    """Lower-case words with lookalike letters, digits and signs turned back; pure numbers are no words."""
    text = text.lower()
    if "@" in text or "$" in text:
        text = DISGUISED.sub(lambda m: m[0].translate(FOLD), text)
    return [s for w in WORD.findall(text) for s in spellings(w)]


def learn_lexicon(labelled: DataFrame, min_docs: int = 5, max_terms: int = 5_000) -> dict[str, float]:
    """Terms with their weights from ``labelled`` (text, toxic).

    A term is a word (closed by a space) or the beginning of words, taken as long as it still
    covers the same toxic documents. Its weight is its log-odds for toxic documents.
    """
    def make():
        def count(batch):
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in rows_of(batch):
                words = set(folded_words(text or ""))
                seen[toxic]["\0"] += 1
                seen[toxic].update({w[:k] for w in words for k in range(4, min(len(w), 12) + 1)} | {w + " " for w in words})
            yield from ((t, n, seen[0][t]) for t, n in seen[1].items())
            yield from ((t, 0, n) for t, n in seen[0].items() if t not in seen[1])
        return count

    counts = per_batch(labelled.select("text", F.col("toxic").cast("int").alias("toxic")),
                       "term string, toxic long, clean long", make, limit=16 << 20)
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    tell = F.col("toxic") >= F.greatest(F.lit(min_docs), 20 * F.col("clean"))
    top = counts.filter(tell | (F.col("term") == "\0")).orderBy(F.desc("toxic"), "term").limit(20 * max_terms).collect()
    seen = {r.term: (r.toxic, r.clean) for r in top}
    toxic, clean = seen.pop("\0", (0, 0))
    weight = {t: math.log((n + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1)) for t, (n, c) in seen.items()}
    longer = Counter()
    for term, (n, _) in seen.items():
        longer[term[:-1]] = max(longer[term[:-1]], n)
    kept: dict[str, float] = {}
    for term in sorted(weight, key=lambda t: (len(t), t)):
        if (longer[term] < 0.9 * seen[term][0] and weight[term] > 2 and len(kept) < max_terms
                and not any(term[:k] in kept for k in range(4, len(term)))):
            kept[term] = weight[term]
    return kept


def lexicon_density(docs: DataFrame, lexicon: dict[str, float], exceptions: Sequence[str] = EXCEPTIONS) -> DataFrame:
    """Weight of the lexicon's terms per word of each text, with the terms found; 0 for null and empty texts."""
    def make():
        import ahocorasick
        machine = ahocorasick.Automaton()
        for term, weight in lexicon.items():
            machine.add_word(" " + term, (len(term), weight))
        for phrase in exceptions:
            machine.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
        if len(machine):
            machine.make_automaton()

        def weigh(doc_id, text):
            words = folded_words(text or "")
            folded = " " + " ".join(words) + " "
            hits = list(machine.iter(folded)) if lexicon else []
            literal = [(end - n, end) for end, (n, weight) in hits if not weight]
            found = [(folded[end - n + 1:end + 1].strip(), weight) for end, (n, weight) in hits
                     if weight and not any(a <= end - n and end <= b for a, b in literal)]
            yield doc_id, sum(w for _, w in found) / max(1, len(words)), [t for t, _ in found]
        return weigh

    return per_row(docs, ["doc_id", "text"], "doc_id long, density double, terms array<string>", make)


def best_cut(scored: list[tuple[float, int]]) -> float:
    """The density that parts toxic from clean rows with the fewest errors, in the middle of its gap."""
    scored = sorted(scored)
    errors = sum(1 - toxic for _, toxic in scored)  # all taken as toxic
    best, cut = errors, scored[0][0] / 2 if scored else 1.0
    for (density, toxic), (after, _) in zip(scored, [*scored[1:], (None, 0)]):
        errors += 1 if toxic else -1
        if errors < best and after != density:
            best, cut = errors, (density + after) / 2 if after is not None else 2 * density + 1
    return max(cut, 1e-9)


def held_out() -> Column:
    """A fifth of the documents, never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str, train_rows: int = 20_000) -> DataFrame:
    """The toxicity of every document from 0 to 1, where 0.5 and more counts as toxic.

    The lexicon and the cut come from about ``train_rows`` labelled documents outside the
    held-out fifth.
    """
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").filter("toxic IN (0, 1)")
    known = bounded_sample(labels.filter(~held_out()), "doc_id", train_rows)
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    lexicon = learn_lexicon(labelled)
    cut = best_cut([(r.density, r.toxic) for r in lexicon_density(labelled, lexicon).join(known, "doc_id").select("density", "toxic").collect()])
    scored = lexicon_density(docs, lexicon).withColumn("score", F.col("density") / (F.col("density") + cut))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")
