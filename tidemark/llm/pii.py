"""Personal data in texts: anchors found by Aho-Corasick, spans grown from them by local parsers.

One automaton finds the places where personal data can be (at-signs, digit pairs,
dotted digits, a plus before a digit, URL schemes, identifier cues).  A small
deterministic parser per kind then grows the span from the anchor and validates it.

Kinds: `email`, `ip`, `card` (12 to 19 digits that pass the Luhn test), `phone`
(international, 9 to 15 digits), and beyond these `local_phone` ((555) 123-4567),
`url` (an address that carries a user name) and `account` (a number or key after a
cue such as "IBAN" or "account").
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import pieces

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "url", "account")

#: Words that announce an identifier; matched in lower, upper and title case.
CUES = ("iban", "account", "acct", "ssn", "passport", "konto", "cuenta", "compte")

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_DIGITS = "0123456789"
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])")
_USER_URL = re.compile(r"://[^\s/@:\"'<>]+(?::[^\s/@\"'<>]*)?@[A-Za-z0-9.-]+[^\s\"'<>]*")
_IDENTIFIER = re.compile(r"(?: ?(?:no|number|nr)\b\.?)?[ :=#\"']{1,4}([A-Z]{0,4}[0-9][A-Z0-9]*(?:[ -][A-Z0-9]{2,})*)")


def _automaton() -> ahocorasick.Automaton:
    anchors = {"@": "email", "://": "url"}
    for a in _DIGITS:
        anchors["+" + a] = "phone"
        anchors["(" + a] = "local_phone"
        for b in _DIGITS:
            anchors[f"{a}.{b}"] = "ip"
            anchors |= dict.fromkeys((a + b, f"{a} {b}", f"{a}-{b}"), "card")
    for cue in CUES:
        anchors |= dict.fromkeys((cue, cue.upper(), cue.title()), "account")
    found = ahocorasick.Automaton()
    for text, kind in anchors.items():
        found.add_word(text, (kind, len(text)))
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _back(text: str, at: int, least: int, allowed: frozenset | str) -> int:
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of every span, in that order.

    Spans of one kind do not overlap; the leftmost wins.  A run that looks like a kind
    but fails its test (a card number's check digit, say) is passed over whole.
    """
    spans = []
    past = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in anchors.iter(text):
        at = last - length + 1
        if at < past[kind] and kind != "ip":
            continue
        start, match, valid = at, None, True
        if kind == "email":
            start = _back(text, at, past[kind], _LOCAL_PART)
            match = _DOMAIN.match(text, at + 1) if start < at else None
        elif kind == "card":
            match = _DIGIT_RUN.match(text, at)
            digits = match[0].replace(" ", "").replace("-", "")
            valid = 12 <= len(digits) <= 19 and _passes_luhn(digits)
        elif kind == "ip":
            start = _back(text, at + 1, past[kind], _DIGITS)
            match = _ADDRESS.match(text, start) if start <= at else None
            valid = match and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.groups())
        elif kind == "phone":
            match = _PHONE.match(text, at)
            valid = match and 9 <= sum(map(match[0].count, _DIGITS)) <= 15
        elif kind == "local_phone":
            match = _LOCAL_PHONE.match(text, at)
        elif kind == "url":
            match = _USER_URL.match(text, at)
            start = _back(text, at, past[kind], "abcdefghijklmnopqrstuvwxyz+")
        elif match := _IDENTIFIER.match(text, last + 1):
            start = match.start(1)
            valid = sum(map(match[1].count, _DIGITS)) >= 6
        if match:
            past[kind] = match.end()
            if valid:
                spans.append((start, KINDS.index(kind), match.end()))
    return sorted(spans)


def _spans_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = _automaton()
    for whole in batches:
        for batch in pieces(whole, "text"):
            rows = [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(text, anchors)] if text else []
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _SPAN)], ["id", "spans"])


def find_pii(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) for every row: all personal data in its whole text.

    Positions count code points; the end is exclusive.  A null or empty text has no
    spans; repeated rows each give a row; other columns are not looked at.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_spans_of, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPAN_TYPE}")


def _mask(text: str | None, anchors: ahocorasick.Automaton) -> str | None:
    if not text or not (spans := find_spans(text, anchors)):
        return text
    kept, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            kept += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def mask_pii(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with each span replaced by its kind in angle brackets.

    Overlapping spans become one mark.  A null text stays null.
    """
    names = documents.columns
    place = names.index(text_column)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _automaton()
        for whole in batches:
            for batch in pieces(whole, text_column):
                texts = [_mask(text, anchors) for text in batch.column(place).to_pylist()]
                columns = batch.columns
                columns[place] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.mapInArrow(masked, documents.schema)


def pii_report(spark, root: str) -> DataFrame:
    """Per document: how many e-mail, IP, card and phone numbers it holds, and where.

    `spans` lists every span as kind:start:end; `base_sha256` is the digest of the same
    list of the four base kinds alone.
    """
    found = find_pii(spark.read.parquet(f"{root}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
