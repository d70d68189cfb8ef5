"""Label the languages of texts word by word, so that mixed texts fall into spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.common import bounded_sample, per_batch, read

GRAMS = 1 << 16
#: Script by the first byte of a character in UTF-8: Latin, Greek, Cyrillic, Hebrew, Arabic, Indic and Thai, kana, Han, Hangul.
SCRIPT_STARTS = [(0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xC3, 1), (0xCA, 0), (0xCD, 2), (0xD0, 4), (0xD5, 0), (0xD6, 8),
                 (0xD8, 16), (0xDC, 0), (0xE0, 32), (0xE1, 1), (0xE2, 0), (0xE3, 64), (0xE4, 128), (0xEA, 256), (0xEE, 0)]
SCRIPT_OF = np.zeros(256, np.int32)
for _start, _script in SCRIPT_STARTS:
    SCRIPT_OF[_start:] = _script


#: Whether each code point is a letter.
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Words:
    """The words of a batch of texts: distinct ones, with byte trigrams and scripts, and where they stand."""

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
        coded = lists.values.dictionary_encode()
        self.code = coded.indices.to_numpy()
        self.starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = coded.dictionary.to_pylist()
        characters = np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), np.uint32)
        begins = np.cumsum(np.fromiter((len(w) + 1 for w in words), np.int64, len(words)))
        begins = np.concatenate([[0], begins[:-1]]) if words else begins
        self.letters = np.add.reduceat(LETTERS[characters], begins, dtype=np.int32) if words else np.zeros(0, np.int32)
        del characters
        words = [w.encode() for w in words]
        data = np.frombuffer(b" " + b" ".join(words) + b"  ", np.uint8)
        length = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.at = np.cumsum(length) - length  # of the space in front of each word
        n = int(length.sum())
        script = SCRIPT_OF[data[1:n + 1]]
        self.scripts = np.bitwise_or.reduceat(script, self.at) if words else np.zeros(0, np.int32)
        key = data[:n].astype(np.uint32) << 16 | data[1:n + 1].astype(np.uint32) << 8 | data[2:n + 2]
        self.grams = (key * np.uint32(2654435761)) >> np.uint32(16)


def learn(labelled: DataFrame) -> dict:
    """Trigram log-probabilities and scripts of each language in ``labelled`` (lang, text)."""
    def make():
        def count(batch):
            for lang in batch.column("lang").unique().to_pylist():
                words = Words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                times = np.bincount(words.code, minlength=len(words.at))
                length = np.diff(np.append(words.at, len(words.grams)))
                seen = np.bincount(words.grams, np.repeat(times, length), GRAMS)
                yield from ((lang, int(g), int(seen[g])) for g in np.flatnonzero(seen))
                for script in np.unique(words.scripts):
                    yield lang, -1 - int(script), int(times[words.scripts == script].sum())
        return count

    counts = per_batch(labelled.select("lang", "text"), "lang string, gram int, n long", make, limit=16 << 20)
    rows = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect()  # languages x GRAMS at most
    langs = sorted({r.lang for r in rows})
    table, scripts = np.full((GRAMS, len(langs)), 0.1), np.zeros(len(langs), np.int64)
    words = {lang: sum(r.n for r in rows if r.lang == lang and r.gram < 0) for lang in langs}
    for lang, gram, n in rows:
        if gram >= 0:
            table[gram, langs.index(lang)] += n
        elif n >= 0.001 * words[lang]:
            scripts[langs.index(lang)] |= -1 - gram
    return {"langs": langs, "table": np.log(table / table.sum(axis=0)).astype(np.float32), "scripts": scripts}


def word_scores(words: Words, model: dict) -> np.ndarray:
    """Scores of the distinct words by language, 0 for the best. Words without letters tell nothing.

    A word only has the languages that use its scripts as candidates, or all where none does.
    """
    if not len(words.at):
        return np.zeros((0, len(model["langs"])), np.float32)
    scores = np.add.reduceat(model["table"][words.grams], words.at, axis=0)
    foreign = (words.scripts[:, None] & ~model["scripts"][None, :]) != 0
    scores[foreign & ~foreign.all(axis=1)[:, None]] -= 50
    scores -= scores.max(axis=1, keepdims=True)
    scores[words.letters == 0] = 0
    return np.maximum(scores, -12)  # no single word outweighs a sentence


def viterbi(scores: np.ndarray, code: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word when every change of language costs ``penalty``.

    All texts take each step together, the longest first, so the number of steps is that of the
    longest text's words.
    """
    length = np.diff(starts)
    order = np.argsort(-length, kind="stable")
    first, length = starts[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    best = np.zeros((len(length), scores.shape[1]), np.float32)
    stays = np.zeros((len(code), scores.shape[1]), bool)
    came = np.zeros(len(code), np.int16)
    for step, k in enumerate(active):
        at, now = first[:k] + step, best[:k]
        came[at] = now.argmax(axis=1)
        changed = now.max(axis=1, keepdims=True) - penalty
        stays[at] = now >= changed
        best[:k] = np.maximum(now, changed) + scores[code[at]]
    label, current = np.zeros(len(code), np.int16), best.argmax(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        k = active[step]
        at, now = first[:k] + step, current[:k]
        label[at] = now
        current[:k] = np.where(stays[at, now], now, came[at])
    return label


def language_spans(docs: DataFrame, model: dict, penalty: float = 15.0) -> DataFrame:
    """Main language of each text, its share of the letters as ``score``, and the spans behind it.

    ``spans`` lists ``lang:words`` in text order. A null text, or one without a letter, is
    ``und`` with score 0 and no spans.
    """
    langs = model["langs"]

    def make():
        def label(batch):
            words = Words(batch.column("text"))
            if not langs:
                yield from ((i, "und", 0.0, "") for i in batch.column("doc_id").to_pylist())
                return
            labels = viterbi(word_scores(words, model), words.code, words.starts, penalty)
            letters = words.letters[words.code] if len(words.code) else np.zeros(0, np.int32)
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), words.starts[:-1], words.starts[1:]):
                share = np.bincount(labels[a:b], letters[a:b], len(langs))
                total = share.sum()
                if not total:
                    yield doc_id, "und", 0.0, ""
                    continue
                cuts = np.concatenate([[a], np.flatnonzero(np.diff(labels[a:b])) + a + 1, [b]])
                spans = ",".join(f"{langs[labels[i]]}:{j - i}" for i, j in zip(cuts[:-1], cuts[1:]))
                top = int(share.argmax())
                yield doc_id, langs[top], float(share[top] / total), spans
        return label

    return per_batch(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double, spans string", make, limit=16 << 20)


def held_out() -> Column:
    """A quarter of the documents, never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def learn_languages(docs: DataFrame, train_rows: int = 20_000) -> dict:
    """A model from about ``train_rows`` labelled documents outside the held-out quarter."""
    return learn(bounded_sample(docs.filter(~held_out() & F.col("lang").isNotNull()), "doc_id", train_rows))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read(spark, data_dir, "documents")
    return language_spans(docs, learn_languages(docs)).withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "lang_pred", "score", "spans")
