"""Personal data in texts: patterns propose, checks confirm, context decides.

Regular expressions propose spans. Validators drop those that cannot be real:
Luhn for card numbers, mod 97 for account numbers, value and length limits for
the rest. Each kind has a score; kinds that also occur in harmless text only
reach the threshold if a word nearby speaks of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ringlens.llm.words import groups

#: Spans with a lower score are dropped.
THRESHOLD = 0.5
#: What a context word adds, and how many characters before and after a span count.
CONTEXT_BONUS, CONTEXT_CHARS = 0.35, 40


def digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(text: str) -> bool:
    """Whether the digits pass the check of payment card numbers."""
    found = digits(text)[::-1]
    return (sum(found[::2]) + sum(2 * d - 9 * (d > 4) for d in found[1::2])) % 10 == 0


def mod97(text: str) -> bool:
    """Whether letters and digits pass the check of international account numbers."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


#: Letters and digits in the account numbers of each country, by length.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
        27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def account_ends(text: str) -> list[int]:
    """Ends of words where an account number at the start of text can end, the last first.

    The country's length leaves one at most; countries without a known length
    can end at any word.
    """
    length = ACCOUNT_LENGTHS.get(text[:2])
    ends = [i for i in range(len(text), 14, -1) if i == len(text) or text[i] == " "]
    sizes = [i - text.count(" ", 0, i) for i in ends]
    return [i for i, n in zip(ends, sizes) if (n == length if length else n >= 15)]


class Kind(NamedTuple):
    """`ends`, if given, lists where a span may end within a match; what follows it is searched again."""

    name: str
    pattern: str
    valid: Callable[[str], bool]
    score: float
    context: str = ""
    ends: Callable[[str], list[int]] | None = None


#: The first four are certain by themselves. In `email` and `ip`, a match starts
#: where a run of its first characters or the search itself starts, so long runs
#: are read once. A local phone number is not the end of a longer number, nor of
#: an international one.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda s: True, 0.9),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda s: all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in s.split(".")), 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda s: 12 <= len(digits(s)) <= 19 and luhn(s), 0.7, "card credit debit visa karte carte tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15, 0.7, "phone tel call telefon téléphone teléfono"),
    Kind("account", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b", mod97, 0.7, "iban account konto compte cuenta", account_ends),
    Kind(
        "local_phone",
        r"(?=[(0-9])(?<![+0-9]|[0-9][.-])(?<!\+[0-9](?:[\x20().-]?[0-9]){0,4}[\x20().-]{1,2})(?:\([0-9]{3}\)|[0-9]{3}\)?)[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
        lambda s: True, 0.3,
        "phone tel call mobile telefon téléphone teléfono",
    ),
    Kind("social_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda s: s[:3] not in ("000", "666") and s[0] != "9", 0.3, "ssn social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")

SPANS = "array<struct<start:long,end:long,kind:string,score:double>>"


def find_spans(text: str, kinds: tuple[tuple[Kind, regex.Pattern, regex.Pattern | None], ...]) -> list[dict]:
    """Spans of one text by start, then in the order of the kinds; ends are exclusive."""
    found = []
    for order, (kind, pattern, context) in enumerate(kinds):
        free = 0
        for match in pattern.finditer(text, overlapped=kind.ends is not None):
            start = match.start()
            if start < free:
                continue
            ends = kind.ends(match[0]) if kind.ends else [len(match[0])]
            end = next((start + n for n in ends if kind.valid(match[0][:n])), None)
            if end is None:
                continue
            free = end
            score = kind.score
            if context and (context.search(text, max(start - CONTEXT_CHARS, 0), start) or context.search(text, end, end + CONTEXT_CHARS)):
                score = min(score + CONTEXT_BONUS, 1.0)
            if score >= THRESHOLD:
                found.append((start, order, {"start": start, "end": end, "kind": kind.name, "score": score}))
    return [x for _, _, x in sorted(found, key=lambda x: x[:2])]


def compiled() -> tuple[tuple[Kind, regex.Pattern, regex.Pattern | None], ...]:
    near = (regex.compile(r"(?i)\b(?:" + "|".join(k.context.split()) + r")\b") if k.context else None for k in KINDS)
    return tuple((k, regex.compile(k.pattern), c) for k, c in zip(KINDS, near))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text, spans) of docs (doc_id, text); a null text has no spans.

    Spans of one kind never overlap; those of different kinds may.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, digit = compiled(), regex.compile(r"[0-9@]")
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]))
        for batch in groups(batches):
            texts = batch.column("text")
            spans = [find_spans(t, kinds) if t and digit.search(t) else [] for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, pa.array(spans, kind)], ["doc_id", "text", "spans"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id long, text string, spans {SPANS}")
