"""Secrets in texts: one pass finds keywords, patterns run only where a keyword
stands, and tokens that carry a checksum are validated.

Kinds: ``assign`` (a password or token written as an assignment), ``access``
(cloud access key ids), ``hex`` (24 or more hexadecimal digits) and ``github``
(tokens whose last six characters are a CRC-32 of the rest). Positions count code
points; ends are exclusive.

Defined results for odd input: null and empty texts have no spans; repeated rows
give repeated results; an empty table gives an empty result; columns other than
the text are handed through untouched.
"""

from __future__ import annotations

import functools
import hashlib
import re
import zlib

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from gridlens.llm.texts import map_texts, spell

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github")

KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
}
_ANCHORED = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
}
# No keyword announces these; the look-behind keeps the scan linear.
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def valid_github_token(token: str) -> bool:
    """The last six characters spell the CRC-32 of the 30 before them in base 62."""
    value = 0
    for c in token[-6:]:
        value = value * 62 + _BASE62.index(c)
    return value == zlib.crc32(token[4:-6].encode())


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 6
    return len(match[0]) >= 20 if kind == "access" else valid_github_token(match[0])


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All confirmed spans, by start and then by kind."""
    spans = [("hex", *m.span()) for m in _HEX.finditer(text)]
    # Bytes are lowered in ASCII only and keep their places; hits are then
    # counted back into code points.
    data = text.encode("utf-8", "surrogatepass")
    hits = sorted((end + 1 - length, kind) for end, (length, kind)
                  in _keywords().iter(data.lower().decode("latin-1")))
    done, at, seen = dict.fromkeys(KINDS, 0), 0, 0
    for start, kind in hits:
        at += len(data[seen:start].decode("utf-8", "surrogatepass"))
        seen = start
        if at < done[kind]:  # inside an earlier match of its kind
            continue
        if match := _ANCHORED[kind].match(text, at):
            done[kind] = match.end()
            if _valid(kind, match):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """``row`` (a struct of ``columns``), counts per kind, ``base_sha256`` (digest
    of the spans of the three base kinds) and all ``spans``."""
    def run(value: str) -> tuple:
        spans = find_spans(value)
        base = [s for s in spans if s[0] in BASE_KINDS]
        counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
        return (*counts, hashlib.sha256(spell(base).encode()).hexdigest(), spell(spans))

    return map_texts(docs, columns, text, run,
                     "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_secrets(docs, ["doc_id"]).select("row.*", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
