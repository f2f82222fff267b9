"""Personal data in texts, by expanding anchors.

An Aho-Corasick automaton passes over each text once and stops at anchors:
at-signs, digits, plus signs, schemes and words that announce an identifier.
At each, a small parser finds the boundaries of the address or account around
it and validates it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "login")
SPANS = "array<struct<kind:int,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_RUN = re.compile(r"[0-9]+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:#]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:\x20(?:no\.?|number|nr\.?))?[\s:#]{1,3}([A-Z]{0,3}[0-9](?:[\x20-]?[0-9]){5,16})(?![A-Za-z0-9])", re.I)
_LOGIN = re.compile(r"([^\s/:@]+:[^\s/@]+)@[A-Za-z0-9]")
_CUES = {"iban": ("IBAN", "iban", "Iban"),
         "account": ("account", "Account", "ACCOUNT", "acct", "Acct", "passport", "Passport", "SSN", "ssn", "tax id", "Tax ID")}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, parser in (("@", "email"), ("+", "phone"), ("://", "login"), *((d, "digit") for d in "0123456789")):
        found.add_word(anchor, parser)
    for parser, cues in _CUES.items():
        for cue in cues:
            found.add_word(cue, parser)
    found.make_automaton()
    return found


def _checks(digits: str) -> bool:
    """The Luhn checksum of a card number."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def _valid_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each finding, by kind and then start.

    Findings of one kind don't overlap: each search goes on after the last
    match, whether that was valid or not. Different kinds may overlap.
    """
    spans = []
    after = {"email": 0, "ip": 0, "card": 0, "phone": 0, "iban": 0, "account": 0, "login": 0}

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        after[kind] = end
        if valid:
            spans.append((KINDS.index(kind), start, end))

    for last, parser in _automaton().iter(text):
        if parser == "digit":
            if last >= after["card"]:
                match = _NUMBER.match(text, last)
                if match:
                    digits = match[0].replace(" ", "").replace("-", "")
                    add("card", last, match.end(), 16 <= len(digits) <= 19 and _checks(digits))
            if last >= after["ip"]:
                match = _ADDRESS.match(text, last)
                if match:
                    parts = [p.lstrip("0") for p in match[0].split(".")]
                    add("ip", last, match.end(), all(len(p) < 4 and int(p or 0) < 256 for p in parts))
                else:
                    after["ip"] = _RUN.match(text, last).end()
        elif parser == "email":
            start = last
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            match = _DOMAIN.match(text, last + 1) if start < last else None
            if match:
                add("email", start, match.end())
        elif parser == "phone":
            match = _PHONE.match(text, last) if last >= after["phone"] else None
            if match:
                add("phone", last, match.end(), 8 <= sum(c in _DIGITS for c in match[0]) <= 15)
        elif last + 1 >= after[parser]:
            match = {"iban": _IBAN, "account": _ACCOUNT, "login": _LOGIN}[parser].match(text, last + 1)
            if match and (parser != "iban" or _valid_iban(match[1])):
                add(parser, match.start(1), match.end(1))
    return sorted(spans)


def personal_data(text: Column) -> Column:
    """The personal data in each text, as ``SPANS``: kind (an index into
    ``KINDS``), start and end in code points, end exclusive. A null or empty
    text has none."""
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in personal_spans(t.as_py() or "")]
                         for t in texts], kind)

    return find(text)
