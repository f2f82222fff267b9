"""Secret scanning with built-in column functions only.

Known forms are found by pattern: assignments to a password or token, access
keys and long hexadecimal strings. Other secrets are found by how random they
look: a window slides over every long candidate string, and the Shannon
entropy of the characters in it is kept up to date from the counts of the one
character that leaves and the one that enters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "entropy")
PATTERNS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{16,}+",
    "hex": "[0-9a-f]{24,}+",
    "entropy": "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
MIN_ASSIGNED = 6
WINDOW = 20
#: Windows that start in one piece of a long candidate.
PIECE = 64
#: Character classes of candidates, most special first: bits per character from
#: which the best window of a candidate of WINDOW characters counts as random,
#: and of one with LONGEST or more. At most about 1% of random strings of 16, 36
#: and 62 different characters stay below. Longer strings have more windows, so
#: the limit rises with the logarithm of the length.
CLASSES = (("^[0-9A-Fa-f-]+$", 2.90, 3.40), ("^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.38, 3.88), ("", 3.64, 4.02))
LONGEST = 64
#: Strings that look random but are no secrets: UUIDs, runs of the alphabet or
#: of digits, published example keys, paths or slugs made of words and numbers,
#: and words run together, each with a capital or a number of two digits at most.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$|(?i:example|abcdefgh|12345678|placeholder)"
    r"|^(?=.*[/_-])[/_-]*+(?:(?:[A-Za-z]++[0-9]{0,4}+|[0-9]{1,8}+)(?:[/_-]++|$))++$"
    r"|^(?:[A-Za-z][a-z]{3,}+[0-9]{0,2}+)++$"
)

_SPAN = "struct<start:int,kind:int,end:int>"


def _bits(n: Column) -> Column:
    """n log2 n, a character's share of the entropy sum, with 0 for none."""
    return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))


def peak_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window``
    consecutive characters of a string of at least that length.

    Long strings are cut into pieces that overlap by a window less one
    character, so the work grows with the length and not with its square.
    """
    cut = f"(.{{1,{PIECE}}})(?=(.{{0,{window - 1}}}))"
    heads, tails = (F.regexp_extract_all(candidate, F.lit(cut), F.lit(group)) for group in (1, 2))
    pieces = F.filter(F.zip_with(heads, tails, lambda head, tail: F.concat(head, tail)), lambda piece: F.length(piece) >= window)
    least = F.transform(F.transform(pieces, lambda piece: F.split(piece, "")), lambda chars: _least_sum(chars, window))
    return F.log2(F.lit(float(window))) - F.array_min(least) / window


def _least_sum(chars: Column, window: int) -> Column:
    """The least sum of n log2 n over the character counts of any window."""
    count = lambda part, c: F.size(F.filter(part, lambda x: x == c)).cast("double")
    first = F.slice(chars, 1, window)
    whole = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + _bits(count(first, c)))

    def slide(state: Column, i: Column) -> Column:
        stay = F.slice(chars, i + 1, window - 1)
        gone, new = count(stay, F.get(chars, i - 1)), count(stay, F.get(chars, i + window - 1))
        same = F.get(chars, i - 1) == F.get(chars, i + window - 1)
        now = F.when(same, state["sum"]).otherwise(
            state["sum"] + _bits(gone) - _bits(gone + 1) + _bits(new + 1) - _bits(new))
        return F.struct(now.alias("sum"), F.least(state["least"], now).alias("least"))

    steps = F.when(F.size(chars) > window, F.sequence(F.lit(1), F.size(chars) - window)).otherwise(
        F.array().cast("array<int>"))
    return F.aggregate(steps, F.struct(whole.alias("sum"), whole.alias("least")), slide, lambda s: s["least"])


def looks_random(candidate: Column) -> Column:
    """Whether a candidate string passes its character class's entropy limit
    and is not on the allow-list."""
    longer = F.least(F.log(F.length(candidate) / WINDOW) / math.log(LONGEST / WINDOW), F.lit(1.0))
    limit = F.lit(None).cast("double")
    for pattern, low, high in reversed(CLASSES):
        bits = low + (high - low) * longer
        limit = F.when(candidate.rlike(pattern), bits).otherwise(limit) if pattern else bits
    mixed = candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]") & ~candidate.rlike(ALLOWED)
    return F.when(mixed, peak_entropy(candidate) >= limit).otherwise(F.lit(False))


def _keeps(kind: str, found: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(found, ASSIGN, 1)) >= MIN_ASSIGNED
    return looks_random(found) if kind == "entropy" else F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind: the text between matches and the matches themselves,
    laid end to end, give each match's place."""
    pattern = F.lit(PATTERNS[kind])
    pieces = F.arrays_zip(
        F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    rank = KINDS.index(kind)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("kind"), end.alias("end")))
        keep = piece["found"].isNotNull() & _keeps(kind, piece["found"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(PATTERNS[kind]), walked).otherwise(none)


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: the spans of each text that hold a secret.

    Each span has ``start`` and ``end`` in code points (end exclusive) and
    ``kind``, an index into ``KINDS``; spans are ordered by start, then kind.
    Spans of different kinds may overlap. A null or empty text has none, and
    a column ``secrets`` of ``df`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return df.withColumn("secrets", F.array_sort(F.concat(*(_spans(whole, kind) for kind in KINDS))))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans get
    one mark. A null text stays null."""
    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), fresh.alias("out"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    return F.when(F.size(spans) > 0, done).otherwise(text)
