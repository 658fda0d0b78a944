"""Find personal data in texts: patterns, checksums and nearby words.

Patterns propose spans, checks confirm them (ranges of an address, the Luhn
and mod-97 checksums, digit counts), and words nearby move a span's score.
E-mail and network addresses, cards and international phone numbers are kept
whatever the words around them. Account, social security and local phone
numbers are weaker evidence: they are kept from ``LEAST_SCORE`` on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")
LEAST_SCORE = 0.5
#: Characters before a span in which its context words count.
NEARBY = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match takes all digits it meets, so a later one never starts after a digit;
# saying so keeps the search linear in long runs of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
#: Characters of an account number by country.
_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile("[A-Za-z0-9]")

#: Score without context words, and the words that raise it by 0.3.
_EVIDENCE = {
    "email": (0.9, "mail contact write"),
    "ip": (0.6, "ip address host server login"),
    "card": (0.7, "card visa mastercard amex credit payment"),
    "phone": (0.7, "phone tel call mobile cell fax"),
    "iban": (0.8, "iban account bank"),
    "ssn": (0.3, "ssn social security"),
    "local_phone": (0.3, "phone tel call mobile cell fax"),
}
_NEAR = {kind: re.compile(r"\b(?:" + words.replace(" ", "|") + ")", re.I) for kind, (_, words) in _EVIDENCE.items()}
#: Words that say a number is something else; they lower the score by 0.2.
_OTHER = re.compile(r"\b(?:version|order|invoice|isbn|serial|build|page)\b", re.I)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, found from each @ outwards."""
    last, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1) if at > last and text[at - 1] in _LOCAL else None
        if domain:
            start = at
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            last = domain.end()
            yield start, last
        at = text.find("@", max(last, at + 1))


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                yield "phone", *m.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that their checksum confirms.

    Capitals and digits that follow a number look like more of it, so of the
    ends of words the one that gives its country's length is tried first, then
    the others from the last on.
    """
    last = 0
    for m in _IBAN.finditer(text):
        start, end = m.span(1)
        if start < last:
            continue
        ends = [k for k in range(end, start, -1) if (k == end or text[k] == " ") and not _WORD.match(text, k)]
        sizes = {k: k - start - text.count(" ", start, k) for k in ends}
        ends.sort(key=lambda k: sizes[k] != _LENGTHS.get(text[start : start + 2]))
        last = next((k for k in ends if sizes[k] >= 15 and mod97(text[start:k])), last)
        if last > start:
            yield start, last


def _weaker(text: str) -> Iterator[tuple[str, int, int]]:
    for at in _accounts(text):
        yield "iban", *at
    for kind, pattern in (("ssn", _SSN), ("local_phone", _LOCAL_PHONE)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def _scored(text: str, kind: str, start: int, end: int) -> Span:
    before = text[max(0, start - NEARBY) : start]
    score = _EVIDENCE[kind][0] + 0.3 * bool(_NEAR[kind].search(before)) - 0.2 * bool(_OTHER.search(before))
    return Span(kind, start, end, round(min(1.0, max(0.0, score)), 2))


def find(text: str | None) -> list[Span]:
    """The personal data of one text, by start and then in the order of ``KINDS``.

    Offsets count code points. A weaker kind never overlaps another span.
    """
    text = text or ""
    found = [_scored(text, "email", *at) for at in _emails(text)]
    if _DIGIT.search(text):
        found += [_scored(text, *at) for at in _numbers(text)]
        taken = sorted(s[1:3] for s in found)
        for span in (_scored(text, *at) for at in _weaker(text)):
            if span.score >= LEAST_SCORE and not any(a < span.end and span.start < b for a, b in taken):
                found.append(span)
                taken.append(span[1:3])
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find(t.as_py()) for t in batch.column("text")]
        sure = [[s for s in spans if s.kind in KINDS[:4]] for spans in found]
        columns = {"doc_id": batch.column("doc_id")}
        columns |= {f"n_{kind}": [sum(s.kind == kind for s in spans) for spans in sure] for kind in KINDS[:4]}
        columns["base_sha256"] = [hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in sure]
        columns["spans"] = [_listed(spans) for spans in found]
        columns["found"] = pa.array([[s._asdict() for s in spans] for spans in found], _FOUND)
        yield pa.RecordBatch.from_pydict(columns)


def personal_data(documents: DataFrame) -> DataFrame:
    """The personal data of each document.

    Returns one row per input row: doc_id; n_email, n_ip, n_card and n_phone;
    base_sha256, the hash of those spans written ``kind:start:end`` and joined
    by commas; spans, all spans written likewise; and found, all spans with
    their scores. Null, empty and clean texts have counts of 0 and no spans.
    Repeated rows and rows without a doc_id are returned as they come, and
    further columns are not read.
    """
    columns = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
    columns += "found array<struct<kind: string, start: int, end: int, score: double>>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, columns)


def personal_data_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`personal_data` of the whole ``documents`` table."""
    return personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
