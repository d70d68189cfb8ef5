"""Find credentials in texts: by known forms, and by how badly a tokenizer compresses a string."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from decklens.llm.common import per_row, read
from decklens.llm.tokens import default_ranks, vocabulary

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "random"]
#: One of these is in every text that ASSIGN can match.
NAMES = ("password", "passwd", "secret", "token", "api")

RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
# Strings that look random and are no secrets: digests by their usual lengths (MD5, SHA-1, SHA-2), UUIDs, plain numbers.
HARMLESS = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                      r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_+/=-]+)")

SPANS = "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strings whose form gives them away."""
    lower = text.lower()
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if any(n in lower for n in NAMES) else []
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def random_spans(text: str, encoding, known: list[tuple[int, int, int]], max_ratio: float) -> list[tuple[int, int, int]]:
    """Long strings of letters, digits or both with few characters per token that touch no known span.

    Both come in text order, so one pass over ``known``, which must be sorted, is enough.
    """
    found, at, reached = [], 0, 0
    for m in RUN.finditer(text):
        run = m[0]
        while at < len(known) and known[at][0] < m.end():
            reached = max(reached, known[at][2])
            at += 1
        if reached <= m.start() and not HARMLESS.fullmatch(run) and len(run) <= max_ratio * len(encoding.encode_ordinary(run)):
            found.append((m.start(), 3, m.end()))
    return found


def secret_spans(docs: DataFrame, ranks: str | None = None, max_ratio: float = 2.0) -> DataFrame:
    """Spans of likely secrets per document, as ``kind:start:end`` in code points, end exclusive.

    Text a vocabulary knows takes 3 to 5 characters a token, random strings under ``max_ratio``.
    Null and empty texts have no spans.
    """
    path = ranks or default_ranks()
    joined = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)

    def make():
        encoding = vocabulary(path)

        def scan(doc_id, text):
            base = known_spans(text or "")
            spans = sorted(base + random_spans(text or "", encoding, base, max_ratio))
            count = [sum(k == kind for _, k, _ in spans) for kind in range(4)]
            yield doc_id, *count, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)
        return scan

    return per_row(docs, ["doc_id", "text"], SPANS, make)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    return secret_spans(read(spark, data_dir, "documents"))
