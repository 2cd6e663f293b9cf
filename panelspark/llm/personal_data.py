"""Personal data in texts: plain identifiers, and disguised ones mapped back to their source.

A transducer rewrites look-alike letters, full-width forms, invisible characters, spelled-out
digits and "at"/"dot" disguises, and remembers which source characters each piece came from.
The same detectors then run on the rewritten text; what they find there is reported by its place
in the original. Plain identifiers are always reported as found in the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import read_table
from panelspark.session import ship_package

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other scripts that look like Latin ones, and the Latin letters.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁɡαοντΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEKMHOPCTXaeopcyxijsdgaovtABEZHIKMNOPTYX"))
#: Full-width forms stand at a fixed distance from ASCII; zero-width characters are dropped.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | dict.fromkeys("​‌‍⁠﻿­", "")
#: Names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {name: str(d) for names in DIGIT_NAMES for d, name in enumerate(names.split())}
_NAME = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + ")"
_SPELLED = re.compile(rf"\b(?:plus[ -]+)?{_NAME}(?:[ -]+(?:{_NAME}|[0-9]+)\b){{3,}}", re.IGNORECASE)
_BRACKETED = re.compile(r" ?[\[({<] ?(at|dot) ?[\])}>] ?", re.IGNORECASE)
#: Starts only where a dotted name starts, so long runs are read once; see ``disguises`` for the spelled-out dot it needs.
_SPOKEN = re.compile(r"(?<![A-Za-z0-9_%+-])(?<![A-Za-z0-9_%+-]\.)[A-Za-z0-9_%+-]++(?:(?:\.| dot )[A-Za-z0-9_%+-]++)*+(?:@| at )"
                     r"[A-Za-z0-9-]++(?:(?:\.| dot )[A-Za-z0-9-]++)++", re.IGNORECASE)
_DOT = re.compile(" dot ", re.IGNORECASE)
_WORDS = re.compile(r" (at|dot) ", re.IGNORECASE)
_LOOKALIKE = re.compile("[" + "".join(map(re.escape, LOOKALIKES)) + "]")
_SIGNS = {"at": "@", "dot": "."}


def valid_card(digits: str) -> bool:
    """Whether 12 to 19 digits pass the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """Plain identifiers as (start, kind number, end), leftmost first and without overlap within a kind."""
    found = []
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, 0, match.end()))
            last = match.end()
        at = text.find("@", max(at + 1, last))
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12 and valid_card(_NOT_DIGIT.sub("", match[0])):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def disguises(text: str) -> list[tuple[int, int, str]]:
    """Rewrites (start, end, replacement) of disguised characters, in order and without overlap."""
    edits = []
    if not text.isascii():
        edits += [(m.start(), m.end(), LOOKALIKES[m[0]]) for m in _LOOKALIKE.finditer(text)]
    edits += [(m.start(), m.end(), _SIGNS[m[1].lower()]) for m in _BRACKETED.finditer(text)]
    if _DOT.search(text):
        for span in filter(lambda m: _DOT.search(m[0]), _SPOKEN.finditer(text)):
            edits += [(m.start(), m.end(), _SIGNS[m[1].lower()]) for m in _WORDS.finditer(text, span.start(), span.end())]
    for run in _SPELLED.finditer(text):
        words = re.split("[ -]+", run[0].lower())
        edits.append((run.start(), run.end(), "".join("+" if w == "plus" else _DIGITS.get(w, w) for w in words)))
    kept, end = [], 0
    for edit in sorted(edits):
        if edit[0] >= end:
            kept.append(edit)
            end = edit[1]
    return kept


def find_disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only appear once disguises are undone, by their place in ``text``."""
    edits = disguises(text)
    if not edits:
        return []
    pieces, new, old, rewritten = [], [], [], []
    at = made = 0
    for start, end, replacement in [*edits, (len(text), len(text), "")]:
        for piece, a, z, edited in ((text[at:start], at, start, False), (replacement, start, end, True)):
            if piece or edited:
                new.append(made)
                old.append((a, z))
                rewritten.append(edited)
                pieces.append(piece)
                made += len(piece)
        at = end
    found = []
    for start, kind, end in find_identifiers("".join(pieces)):
        first, last = bisect_right(new, start) - 1, bisect_right(new, end - 1) - 1
        if not any(rewritten[first:last + 1]):
            continue
        a = old[first][0] + (0 if rewritten[first] else start - new[first])
        z = old[last][1] if rewritten[last] else old[last][0] + end - new[last]
        if not any(k == kind and s < z and a < e for s, k, e in plain):
            found.append((a, kind, z))
    return found


def _scan(batches):
    for batch in batches:
        plain, every = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base = find_identifiers(text)
            plain.append(base)
            every.append(sorted(base + find_disguised(text, base)))
        as_rows = lambda spans: [[{"kind": KINDS[k], "start": a, "end": z} for a, k, z in row] for row in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(as_rows(plain), kind), pa.array(as_rows(every), kind)],
                                         names=["doc_id", "plain", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, plain, spans): identifiers of each whole text, without and with disguised ones.

    Offsets are code points of the original text, end exclusive. Null and empty texts have none.
    """
    ship_package(docs.sparkSession)
    rows, span = docs.select("doc_id", "text"), "array<struct<kind:string,start:bigint,end:bigint>>"
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, plain {span}, spans {span}"
    return rows.mapInArrow(_scan, schema)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of every document.

    The counts and the digest cover plain identifiers; ``spans`` also lists disguised ones.
    """
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    without = [F.size(F.array_remove(F.col("plain.kind"), k)) for k in KINDS]
    return found.select(
        "doc_id", *[(F.size("plain") - n).cast("long").alias(f"n_{k}") for k, n in zip(KINDS, without)],
        F.sha2(text("plain"), 256).alias("base_sha256"), text("spans").alias("spans"))
