"""Similar fingerprints, loops and token alignment against plain brute-force
versions, on small rows with nulls, empty and long texts, repeated rows and
columns of clashing names. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from millwright.llm import periodic_runs, simhash, token_alignment
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node string, runs int, pairs int"


def _prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeilnorst") for _ in range(pick.randint(2, 7))) for _ in range(words))


BASE = _prose(1, 200)
TEXTS = [
    BASE, BASE, BASE.upper(), BASE.replace(" ", "\n\t "), BASE + " more", _prose(2, 300), None, "", " \t ", "word", "two  words", "é" * 500,
    "nd, " * 400, _prose(5, 12_000), "go on and " * 9 + "stop stop stop stop stop stop", "▁ x", "<s> <|endoftext|> \x00 ́",
    "no\x1fbreak here", "a" + " " * 300 + "b   ", "\n " * 40_000,
]
ROWS = [(i, t, "x", 7, 7) for i, t in enumerate(TEXTS)] + [(None, "no key", "x", 7, 7), (3, TEXTS[5], "x", 7, 7), (5, TEXTS[5], "x", 7, 7)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _fingerprint(text: str | None) -> int:
    words = [w.lower() if w.isascii() else w for w in WORD.findall(text or "")]
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: list[int]) -> list[int]:
    """The first index of each fingerprint's group."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_similar_groups_equal_brute_force(docs, empty):
    prints = [_fingerprint(text) for _, text, *_ in ROWS]
    members = defaultdict(list)
    for group, (key, *_) in zip(_groups(prints), ROWS, strict=True):
        members[group].append(key)
    least = {g: min((k for k in keys if k is not None), default=None) for g, keys in members.items()}
    want = Counter((key, f"{p:016x}", least[g]) for (key, *_), p, g in zip(ROWS, prints, _groups(prints), strict=True))
    assert Counter(tuple(r) for r in simhash.similar_groups(docs).collect()) == want
    assert simhash.similar_groups(empty).count() == 0


@pytest.mark.parametrize("variants", [simhash.VARIANTS, 3000])
def test_close_fingerprints_are_joined_however_crowded(spark, variants):
    pick = random.Random(4)
    prints = [pick.getrandbits(64) for _ in range(60)]
    for _ in range(500):  # most share their first bits with many others
        flips = sum(1 << b for b in pick.sample(range(64), pick.randint(0, 6)))
        prints.append(pick.choice(prints) ^ flips if pick.random() < 0.5 else prints[0] ^ pick.getrandbits(30))
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "node long"), variants).collect()
    place = {p: i for i, p in enumerate(signed)}
    group = list(range(len(prints)))
    for a, b in links:
        assert (prints[place[a]] ^ prints[place[b]]).bit_count() <= 4
        old, new = sorted((group[place[a]], group[place[b]]), reverse=True)
        group = [new if g == old else g for g in group]
    assert group == _groups(prints)


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def test_loops_equal_brute_force(spark, docs, empty):
    pick = random.Random(1)
    texts = [text for _, text, *_ in ROWS]
    for _ in range(1500):
        words = [pick.choice("abcd"[: pick.randint(1, 4)]) for _ in range(pick.randint(0, 40))]
        loop = [pick.choice("abcdef") for _ in range(pick.randint(1, 9))] * pick.randint(1, 7)
        texts.append(" ".join(loop[: pick.randint(1, 60)] + words))
    found = periodic_runs.find_runs(spark.createDataFrame(list(enumerate(texts)), "row long, text string"))
    some = 0
    for r in found.select("row.row", "runs", "collapsed").collect():
        words = WORD.findall(texts[r["row"]] or "")
        want = _runs(words)
        again = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(run) for run in r["runs"]] == want
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)
        some += bool(want)
    assert some > 300
    assert periodic_runs.find_runs(docs).select("row.*").schema == docs.schema
    assert periodic_runs.find_runs(empty).count() == 0


def test_long_texts_over_few_words_are_scanned_fast():
    pick = random.Random(2)
    number = {w: np.uint64(pick.getrandbits(64)) for w in "ab"}
    words = [pick.choice("ab") for _ in range(3000)]
    assert periodic_runs.runs(np.array([number[w] for w in words])) == _runs(words)
    assert periodic_runs.runs(np.full(300_000, number["a"])) == [(0, 300_000, 1)]


@pytest.fixture(scope="module")
def vocabularies():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _aligned(text, sides):
    """(A ids, B ids, written groups, links), by walking along both lists."""
    a, b = sides[0].encode(" " + text), sides[1].encode(" " + text)
    if b"".join(sides[0].tokens[i] for i in a) != (" " + text).encode() or b"".join(sides[1].tokens[i] for i in b) != (" " + text).encode():
        return [], [], "", []
    i = j = at_a = at_b = first_a = first_b = 0
    groups, links = [], []
    while i < len(a):
        links.append((a[i], b[j]))
        end_a, end_b = at_a + len(sides[0].tokens[a[i]]), at_b + len(sides[1].tokens[b[j]])
        if end_a <= end_b:
            i, at_a = i + 1, end_a
        if end_b <= end_a:
            j, at_b = j + 1, end_b
        if end_a == end_b:
            groups.append(",".join(map(str, a[first_a:i])) + "|" + ",".join(map(str, b[first_b:j])))
            first_a, first_b = i, j
    return a, b, ";".join(groups), links


@pytest.mark.parametrize("part", [token_alignment.PART, 40])
def test_alignment_equals_a_walk_along_both_sides(vocabularies, monkeypatch, part):
    monkeypatch.setattr(token_alignment, "PART", part)
    sides = token_alignment.byte_side(vocabularies[0]), token_alignment.piece_side(vocabularies[1])
    aligner = token_alignment.Aligner(*sides)
    for _, text, *_ in ROWS:
        if text:
            a, b, groups, links = _aligned(text, sides)
            got = aligner.align(text)
            if not a:
                assert got is None
                continue
            assert got[:4] == (len(a), len(b), groups.count(";") + 1, groups)
            assert dict(zip(got[4].tolist(), got[5].tolist(), strict=True)) == Counter((i << 32) + j for i, j in links)


def test_link_counts_cover_the_corpus(docs, empty, vocabularies):
    sides = token_alignment.byte_side(vocabularies[0]), token_alignment.piece_side(vocabularies[1])
    links = [_aligned(text, sides)[3] if text else [] for _, text, *_ in ROWS]
    total = Counter(pair for one in links for pair in one)
    best = defaultdict(int)
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    want = Counter((key, len(one), sum(total[p] == best[p[1]] for p in one), sum(total[p] for p in one))
                   for (key, *_), one in zip(ROWS, links, strict=True))
    stored = token_alignment.align(docs, *vocabularies).select("row.doc_id", "pairs", "counts").checkpoint()
    scored = token_alignment.score_links(stored, token_alignment.pair_counts(stored), ["doc_id"])
    assert Counter(tuple(r) for r in scored.collect()) == want
    none = token_alignment.align(empty, *vocabularies).select("row.doc_id", "pairs", "counts").checkpoint()
    assert token_alignment.score_links(none, token_alignment.pair_counts(none), ["doc_id"]).count() == 0


def test_both_byte_level_encoders_agree(vocabularies):
    """The merges read from the file against the library that the file is made for."""
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(vocabularies[0])
    theirs.encode_special_tokens = True
    ours = token_alignment.byte_side(vocabularies[0])
    pick = random.Random(9)
    odd = " \n\t  'sS1٣é́漢字🙂-_<|endoftext|>\x00\x1f\x85 "
    texts = ["".join(pick.choices(odd, k=pick.randint(1, 40))) for _ in range(3000)] + [t for t in TEXTS if t]
    assert all(theirs.encode(t, add_special_tokens=False).ids == ours.encode(t) for t in texts)
