"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby adjust their score.

Kinds: ``email``, ``ip`` (v4), ``card`` (16 to 19 digits, Luhn), ``phone``
(international, 8 to 15 digits) and ``iban`` (length of its country, mod 97). Positions count code
points; ends are exclusive. Patterns are anchored so that a text takes time in
proportion to its length, also where it consists of one endless run of digits.

Defined results for odd input: null and empty texts have no spans; repeated rows
give repeated results; an empty table gives an empty result; columns other than
the text are handed through untouched.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm.texts import map_texts, spell

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Without the look-behind, every digit of a long number would start a scan of the rest.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9]{4})")

#: Characters of an IBAN by country, without spaces.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

#: Words that make a kind more likely when they stand within CONTEXT characters before it.
CONTEXT = 40
CONTEXT_WORDS = {
    "email": ("mail", "email", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile"),
    "iban": ("iban", "account", "bank", "konto"),
}
#: Score of a span by its pattern alone; a checksum and a context word add to it.
PATTERN_SCORE = {"email": 0.7, "ip": 0.5, "card": 0.4, "phone": 0.5, "iban": 0.4}
CHECKSUM_BONUS, CONTEXT_BONUS = 0.4, 0.2


def luhn(digits: str) -> bool:
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def mod97(iban: str) -> bool:
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> list[tuple[int, int]]:
    """Every address has one ``@``: read outwards from each of them."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", end if domain else at + 1)
    return found


@functools.cache
def _iban_rest(country: str) -> re.Pattern:
    """What follows country and check digits; countries without a known length may have any."""
    groups, last = divmod(IBAN_LENGTHS.get(country, 0) - 4, 4)
    if groups < 0:
        return re.compile(r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
    end = f" ?[A-Z0-9]{{{last}}}" if last else ""
    return re.compile(f"(?: ?[A-Z0-9]{{4}}){{{groups}}}{end}(?![A-Za-z0-9])")


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for head in _IBAN_HEAD.finditer(text):
        rest = _iban_rest(head[0][:2]).match(text, head.end()) if head.start() >= end else None
        if rest and 15 <= len(plain := (head[0] + rest[0]).replace(" ", "")) <= 34 and mod97(plain):
            end = rest.end()
            yield head.start(), end


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All confirmed spans, by kind and then by start."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(n := p.lstrip("0")) < 4 and int(n or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans + [("iban", *s) for s in _ibans(text)]


@functools.cache
def _context(kind: str) -> re.Pattern:
    """The kind's context words as whole words, in any case and also in the plural."""
    return re.compile(rf"(?<![^\W\d_])(?:{'|'.join(CONTEXT_WORDS[kind])})s?(?![^\W\d_])", re.IGNORECASE)


def score_span(text: str, kind: str, start: int) -> float:
    """Likelihood between 0 and 1 from pattern, checksum and context."""
    near = _context(kind).search(text, max(0, start - CONTEXT), start) is not None
    return round(min(1.0, PATTERN_SCORE[kind] + CHECKSUM_BONUS * (kind in ("card", "iban")) + CONTEXT_BONUS * near), 2)


def find_personal_data(docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """``row`` (a struct of ``columns``), counts per kind, ``base_sha256`` (digest
    of the spans of the four base kinds), ``spans`` and their ``scores``."""
    def run(value: str) -> tuple:
        spans = find_spans(value)
        base = [s for s in spans if s[0] in BASE_KINDS]
        counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
        return (*counts, hashlib.sha256(spell(base).encode()).hexdigest(), spell(spans),
                [score_span(value, kind, start) for kind, start, _ in spans])

    return map_texts(docs, columns, text, run, "n_email long, n_ip long, n_card long, n_phone long, "
                     "base_sha256 string, spans string, scores array<double>")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every whole text of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_personal_data(docs, ["doc_id"]).select(
        "row.*", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "scores")
