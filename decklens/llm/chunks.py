"""Encode texts with a tokenizer of whole words, a chunk that documents share only once in a task; and decode ids.

Texts are cut where a rolling hash of their last bytes says so, so equal passages fall into equal chunks wherever they
stand. A cut may part a word. Between two white spaces the ids of a chunk are those of the whole text; the stretch
around each cut is encoded again, from the last white space before it to the first one after it, where both agree.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.common import per_batch, read
from decklens.llm.runs import bytes_of
from decklens.llm.tokens import ids_of_words

#: Bytes that decide on a cut, and how many places there are for each cut.
WINDOW, CUT_ONE_IN = 16, 1024
#: Bytes of ids that a task remembers of the chunks met lately.
REMEMBERED = 64 << 20
BYTE_VALUES = np.random.RandomState(1).randint(0, 2**32, 256, np.uint32)


def chunks_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts in order, and the text of each. An empty text is one empty chunk."""
    data, offsets = bytes_of(texts)
    rolled, width = BYTE_VALUES[data], 1
    while width < WINDOW and len(data) > WINDOW:
        factor = np.uint32(pow(2654435761, width, 2**32))
        rolled[width:] = rolled[width:] + rolled[:-width] * factor  # the hash of twice as many bytes
        width *= 2
    cuts = np.flatnonzero(rolled % np.uint32(CUT_ONE_IN) == 0) + 1
    cuts = cuts[np.diff(cuts, prepend=-WINDOW) >= WINDOW]  # equal bytes in a row cut once
    cuts = cuts[cuts < len(data)]
    cuts = cuts[data[cuts] & 0xC0 != 0x80]  # whole characters
    text = np.searchsorted(offsets, cuts, side="right") - 1
    inside = cuts - offsets[text] >= WINDOW
    starts = np.concatenate([offsets[:-1], cuts[inside]])
    text = np.concatenate([np.arange(len(texts)), text[inside]])
    order = np.lexsort((starts, text))
    bounds = np.append(starts[order], len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))), text[order]


class Words:
    """Token ids of words by a tokenizer file of the tokenizers library, with a bounded memory of words seen."""

    def __init__(self, path: str, remember: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel already
        from tokenizers import Tokenizer
        self.tokenizer, self.remember, self.seen = Tokenizer.from_file(path), remember, {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, words: list[str]) -> list[array]:
        new = list({w for w in words if w not in self.seen})
        found = {w: array("I", e.ids) for w, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))}
        each = [self.seen[w] if w in self.seen else found[w] for w in words]
        if len(self.seen) + len(found) > self.remember:
            self.seen.clear()
        self.seen.update((w, ids) for w, ids in found.items() if len(w) < 40)
        return each


def encoded_chunks(chunks: pa.Array, words: Words) -> list[tuple[str, bytes, str | None]]:
    """For each chunk its text up to the first white space, the ids up to the last one, and the text after it.

    A chunk without white space is all text.
    """
    lists = pc.ascii_split_whitespace(chunks)
    size, flat = lists.value_lengths().to_numpy(), lists.flatten()
    ends = np.cumsum(size)
    inner = np.ones(len(flat), bool)
    inner[ends - size] = inner[ends - 1] = False
    middle = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.maximum(size - 2, 0))]), pa.int32()), flat.filter(pa.array(inner)))
    ids, bounds = ids_of_words(middle, words.encode)
    heads, tails = flat.take(pa.array(ends - size)).to_pylist(), flat.take(pa.array(ends - 1)).to_pylist()
    return [(head, ids[a:b].astype("<u4").tobytes(), tail if n > 1 else None)
            for head, tail, n, a, b in zip(heads, tails, size.tolist(), bounds[:-1].tolist(), bounds[1:].tolist())]


class Chunks:
    """Encodes batches of texts and remembers the chunks met lately by their digests."""

    def __init__(self, path: str):
        self.words, self.seen, self.size = Words(path), {}, 0

    def encoded(self, chunks: pa.Array) -> list[tuple[str, bytes, str | None]]:
        from xxhash import xxh3_128_digest
        coded = chunks.dictionary_encode()
        keys = [xxh3_128_digest(c) for c in coded.dictionary.to_pylist()]
        new = [i for i, key in enumerate(keys) if key not in self.seen]
        found = dict(zip([keys[i] for i in new], encoded_chunks(coded.dictionary.take(pa.array(new, pa.int64())), self.words))) if new else {}
        each = [found.get(key) or self.seen[key] for key in keys]
        if self.size > REMEMBERED:
            self.seen, self.size = {}, 0
        self.seen.update(found)
        self.size += sum(len(ids) + 200 for _, ids, _ in found.values())
        return [each[i] for i in coded.indices.to_pylist()]

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, 4 bytes each and the lowest first."""
        chunks, text = chunks_of(texts)
        parts: list[list] = [[] for _ in range(len(texts))]  # ids, and between them numbers of stretches
        stretches: list[list[str]] = []
        last = -1
        for t, (head, ids, tail) in zip(text.tolist(), self.encoded(chunks)):
            if t != last:
                parts[t].append(len(stretches))
                stretches.append([])
                last = t
            stretches[-1].append(head)
            if tail is not None:
                parts[t] += [ids, len(stretches)]
                stretches.append([tail])
        repaired = self.words.encode(["".join(s) for s in stretches])
        return [b"".join([p if isinstance(p, bytes) else repaired[p].tobytes() for p in own]) for own in parts]


def token_ids(docs: DataFrame, path: str) -> DataFrame:
    """The ids of each text of ``docs`` (doc_id, text) as 4 bytes each, the lowest first: (doc_id, ids).

    They equal those of the tokenizer file ``path`` over the whole text, special tokens in it included. The tokenizer
    must drop white space and keep no token across it. Null and empty texts have no ids, repeated rows and rows
    without doc_id come out as often as they go in, and further columns are left out.
    """
    def make():
        chunks = Chunks(path)
        return lambda batch: zip(batch.column("doc_id").to_pylist(), chunks.ids(batch.column("text")))

    return per_batch(docs.select("doc_id", "text"), "doc_id long, ids binary", make)


def decoded_texts(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the tokenizer file ``path`` decodes them to, special tokens kept."""
    def make():
        tokenizer = Words(path).tokenizer
        assert tokenizer.decoder is None
        tokens = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])

        def decode(batch):
            ids = [np.frombuffer(i, "<u4") for i in batch.column("ids").to_pylist()]
            bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            texts = pc.binary_join(pa.ListArray.from_arrays(bounds, tokens.take(pa.array(np.concatenate(ids)))), " ")
            return zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), texts.to_pylist())
        return decode

    return per_batch(encoded.select("doc_id", "ids"), "doc_id long, ids binary, text string", make)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_and_decode(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Number and checksum of the token ids of every document, and the checksum of what they decode to."""
    path = path or default_tokenizer()
    texts = decoded_texts(token_ids(read(spark, data_dir, "documents"), path), path)
    return texts.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
