"""Personal data in whole texts: proposed by patterns, confirmed by checksums, weighed by context.

Two tiers of spans come out. The strict kinds (``email``, ``ip``, ``card``,
``phone``) have full patterns and, for cards, the Luhn check; they always stand.
The scored kinds are weaker shapes: each starts from a score for its pattern,
gains from a passed checksum and from a telling word shortly before it, loses
from a word that explains it away, and stands at ``LEAST_SCORE`` or more. A
scored span that overlaps a strict one, or an earlier scored one, is dropped.

Offsets count code points; ends are exclusive. Every pattern reads a text in
time proportional to its length, also on very long runs of digits or letters.
Null and empty texts have no spans. Rows are independent, so repeated rows and
any skew of sources need nothing special.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Order of kinds that start at the same place.
STRICT_KINDS = ["email", "ip", "card", "phone"]
SCORED_KINDS = ["iban", "card_short", "phone_local", "ssn", "email_spelled"]

CONTEXT_CHARS = 40
LEAST_SCORE = 0.6

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType(), False),
            T.StructField("start", T.IntegerType(), False),
            T.StructField("end", T.IntegerType(), False),
            T.StructField("score", T.DoubleType(), False),
        ]
    ),
    False,
)

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
CARD_SHORT = re.compile(r"(?<![0-9-])[0-9]{4}[\x20-]?[0-9]{3}[\x20-]?[0-9]{3}[\x20-]?[0-9]{3}(?![0-9-])")
PHONE_LOCAL = re.compile(r"(?<![0-9+-])(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9-])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
EMAIL_SPELLED = re.compile(
    r"\b[A-Za-z0-9._-]{1,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]{1,63}"
    r"(?:\x20?(?:[\[(]\x20?dot\x20?[\])]|\.)\x20?[A-Za-z0-9-]{1,63})+",
    re.IGNORECASE,
)

#: Words before a span that make its kind likelier, and words that make any kind less likely.
TELLING = {
    "iban": r"iban|account|bank|konto|cuenta|compte",
    "card_short": r"card|visa|credit|karte|tarjeta|carte",
    "phone_local": r"phone|tel|call|mobile|fax|whatsapp|telefon|tel[ée]fono|t[ée]l[ée]phone",
    "ssn": r"ssn|social security|tax id",
    "email_spelled": r"mail|contact|write|reach",
}
DOUBTFUL = re.compile(r"\b(?:isbn|issn|doi|version|order|invoice|page|build|serial)\b", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others by Luhn's rule."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def iban_checks(text: str) -> bool:
    """Whether an account number leaves 1 when divided by 97, letters counting from 10."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each ``@``: all local characters before it and the longest domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", at + 1)


def _strict(text: str) -> Iterator[tuple[str, int, int, float]]:
    for start, end in _emails(text):
        yield "email", start, end, 1.0
    for m in IP.finditer(text):
        parts = (p.lstrip("0") for p in m[0].split("."))
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            yield "ip", *m.span(), 1.0
    for m in CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span(), 1.0
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span(), 1.0


#: Kind, pattern, score of the pattern alone, validator, score that a passed check adds (a failed one drops the span).
PROPOSALS: list[tuple[str, re.Pattern, float, Callable[[str], bool] | None, float]] = [
    ("iban", IBAN, 0.3, iban_checks, 0.5),
    ("card_short", CARD_SHORT, 0.2, lambda s: luhn(_digits(s)), 0.2),
    ("phone_local", PHONE_LOCAL, 0.3, None, 0.0),
    ("ssn", SSN, 0.4, lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00", 0.1),
    ("email_spelled", EMAIL_SPELLED, 0.7, None, 0.0),
]
CONTEXT = {kind: re.compile(rf"\b(?:{words})", re.IGNORECASE) for kind, words in TELLING.items()}


def _scored(text: str) -> Iterator[tuple[str, int, int, float]]:
    for kind, pattern, score, check, gain in PROPOSALS:
        if kind == "email_spelled" and "[" not in text and "(" not in text:
            continue
        for m in pattern.finditer(text):
            if check and not check(m[0]):
                continue
            before = text[max(0, m.start() - CONTEXT_CHARS) : m.start()]
            total = score + gain + 0.4 * bool(CONTEXT[kind].search(before)) - 0.3 * bool(DOUBTFUL.search(before))
            if total >= LEAST_SCORE:
                yield kind, *m.span(), round(min(1.0, total), 2)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in one text, by start and then by kind as listed."""
    if not text:
        return []
    found = list(_strict(text))
    taken = sorted((start, end) for _, start, end, _ in found)
    added: list[tuple[str, int, int, float]] = []
    if re.search(r"[0-9]{3}|[\[(]\x20?at", text, re.IGNORECASE):
        reach = k = 0
        for span in sorted(_scored(text), key=lambda s: (s[1], -s[3])):
            while k < len(taken) and taken[k][0] < span[2]:
                reach, k = max(reach, taken[k][1]), k + 1
            if span[1] >= reach:
                added.append(span)
                reach = max(reach, span[2])
    rank = {kind: n for n, kind in enumerate(STRICT_KINDS + SCORED_KINDS)}
    return sorted(found + added, key=lambda s: (s[1], rank[s[0]]))


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with a column of (kind, start, end, score) structs; a column of that name is replaced."""
    from pyspark.sql.pandas.types import to_arrow_schema

    kept = docs.drop(spans)
    schema = T.StructType([*kept.schema, T.StructField(spans, SPANS, False)])
    kind = to_arrow_schema(T.StructType([T.StructField(spans, SPANS, False)])).field(0).type
    at, names = kept.columns.index(text), ("kind", "start", "end", "score")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, s)) for s in find_spans(t.as_py())] for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=schema.names)

    return kept.mapInArrow(scan, schema)
