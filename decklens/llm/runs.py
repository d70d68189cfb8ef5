"""Runs of letters in a batch of texts, found on bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES = np.arange(256, dtype=np.uint8)
ASCII_LETTERS = ((BYTES | 32) >= ord("a")) & ((BYTES | 32) <= ord("z")) & (BYTES < 128)
LOWER = np.where(ASCII_LETTERS, BYTES | 32, BYTES).astype(np.uint8)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each one begins and the last one ends."""
    texts = texts.fill_null("").cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Runs:
    """The distinct runs of kept bytes in ``texts``, A-Z lower-cased, with the run and the text of every occurrence.

    ``kept`` tells from the bytes of all texts which of them belong to a run; it must keep or drop whole characters.
    """

    def __init__(self, texts: pa.Array, kept):
        data, offsets = bytes_of(texts)
        spaced = np.where(kept(data), LOWER[data], np.uint8(32))
        masked = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(spaced))
        lists = pc.ascii_split_whitespace(masked)
        coded = lists.flatten().dictionary_encode()
        self.runs = coded.dictionary
        code = coded.indices.to_numpy()
        text = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
        real = pc.binary_length(self.runs).to_numpy()[code] > 0 if len(code) else np.zeros(0, bool)
        self.code, self.text = code[real].astype(np.int64), text[real]

    def per_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each distinct run of each text once: text, run, and how often it occurs there."""
        pairs, times = np.unique(self.text * np.int64(max(1, len(self.runs))) + self.code, return_counts=True)
        return pairs // max(1, len(self.runs)), pairs % max(1, len(self.runs)), times
