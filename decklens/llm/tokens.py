"""Byte-level BPE token ids, a word at a time with a bounded memory of words seen."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The published split pattern of this family of vocabularies, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


WHITE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A space inside a run of white space, or at its end where the text ends. There, tokens can cross the space.
INNER_SPACE = f"[{WHITE}] ([{WHITE}]|$)"


def vocabulary(path: str):
    """A tiktoken encoding from a file of ranks; the special token takes the next free id."""
    import tiktoken
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def ids_of_words(words: pa.ListArray, encode: Callable[[list[bytes]], list[array]]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words in a row, and where each list of words begins and the last one ends in them.

    ``encode`` sees every distinct word once.
    """
    codes = words.flatten().dictionary_encode()
    each = encode(codes.dictionary.to_pylist())
    length = np.fromiter(map(len, each), np.int64, len(each))
    flat = np.frombuffer(b"".join(each), np.uint32)
    code = codes.indices.to_numpy()
    n = length[code]
    ends = np.concatenate([[0], np.cumsum(n)])
    ids = flat[np.repeat((np.cumsum(length) - length)[code] - ends[:-1], n) + np.arange(ends[-1])]
    return ids, ends[np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])]


class WordTokens:
    """Token ids of whole texts.

    A token never crosses a single space in front of a word, so the ids of a text are those of
    its space-led words. Arrow finds the distinct words of a batch; only words not met lately
    are encoded. Texts with a space inside a run of white space are encoded in one piece.
    """

    def __init__(self, path: str, remember: int = 100_000):
        self.encoding, self.remember, self.seen = vocabulary(path), remember, {}

    def word(self, word: bytes) -> array:
        ids = self.seen.get(word)
        if ids is None:
            ids = array("I", self.encoding.encode(word.decode(), allowed_special="all"))
            if len(word) < 40:
                if len(self.seen) >= self.remember:
                    self.seen.clear()
                self.seen[word] = ids
        return ids

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch in a row, and where each text ends in them. Null texts have none."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, INNER_SPACE)
        texts = texts.cast(pa.binary())
        # The byte FF is in no UTF-8 text, so it can mark the places between words.
        words = pc.split_pattern(pc.if_else(whole, texts, pc.replace_substring(texts, b" ", b"\xff ")), b"\xff")
        ids, bounds = ids_of_words(words, lambda distinct: [self.word(w) for w in distinct])
        return ids, bounds[1:]


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
