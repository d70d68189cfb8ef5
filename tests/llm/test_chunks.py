"""Chunk-wise encoding against the tokenizer over whole texts. All texts are made up here."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from decklens.llm import chunks


def sample_texts():
    rng = random.Random(5)
    letters = ["the", "House", "it's", "é", "é", "́", "漢字", "İ", "ς", "7", "x" * 90, "<|endoftext|>", "<|startoftext|>ed", "!?", "가"]
    spaces = [" ", " ", " ", "", "", "\n", " ", "  ", "\t", "\x1c", "　"]
    some = ["".join(rng.choice(letters) + rng.choice(spaces) for _ in range(rng.choice([1, 5, 300, 3000]))) for _ in range(60)]
    shared = "".join(rng.choice(letters) + " " for _ in range(2000))
    return [None, "", " ", "a", "a" * 20_000, "漢" * 5000, *some, *(f"{i} {shared} {'z' * i}" for i in range(30)), shared, shared]


def test_chunks_rebuild_the_texts_and_recur_in_shared_passages():
    texts = sample_texts()
    found, text = chunks.chunks_of(pa.array(texts).slice(1))
    joined = [""] * (len(texts) - 1)
    for chunk, t in zip(found.to_pylist(), text):
        joined[t] += chunk
    assert joined == texts[1:]
    assert len(found) > 300 and len(found.unique()) < 0.6 * len(found)


def test_a_shared_chunk_is_encoded_once(monkeypatch):
    encoded, encode = [], chunks.encoded_chunks
    monkeypatch.setattr(chunks, "encoded_chunks", lambda some, words: encoded.extend(some.to_pylist()) or encode(some, words))
    coder, texts = chunks.Chunks(chunks.default_tokenizer()), sample_texts()
    for i in range(0, len(texts), 20):
        coder.ids(pa.array(texts[i:i + 20], pa.string()))
    assert len(encoded) == len(set(encoded)) == len(set(chunks.chunks_of(pa.array(texts))[0].to_pylist()))


@pytest.mark.parametrize("remembered", [64 << 20, 5000])
def test_ids_and_texts_equal_the_tokenizer(spark, monkeypatch, remembered):
    monkeypatch.setattr(chunks, "REMEMBERED", remembered)
    texts, path = sample_texts(), chunks.default_tokenizer()
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, row string, chunk string")
    tokenizer = Tokenizer.from_file(path)
    encoded = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    want = sorted((str(i if i % 9 else None), e.ids, tokenizer.decode(e.ids, skip_special_tokens=False)) for i, e in enumerate(encoded))
    rows = chunks.decoded_texts(chunks.token_ids(docs, path), path).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in rows) == want


def test_no_texts(spark):
    path = chunks.default_tokenizer()
    assert chunks.decoded_texts(chunks.token_ids(spark.createDataFrame([], "doc_id long, text string"), path), path).isEmpty()
