"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE vocabulary (side A) and a piece vocabulary with byte fallback
(side B) both cut a text's bytes without a gap. The ends of their tokens are
kept in one table a side, from end to index. The ends in both are where
the two agree; in order, they slice both lists of ids into groups, and within a
group every stretch between two ends links the A token and the B token that
cover it. Counted over a corpus, these links tell which token of one
vocabulary stands for which of the other, as is needed to carry embeddings or
teacher probabilities over.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.joins import broadcast_if_small

#: How byte-level BPE cuts a text before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer stretches of white space exhaust the fast encoder's pattern stack.
_BLANK = re.compile(r"\s{4096}")
#: Long texts are encoded in parts of about this many characters. Neither side
#: has tokens that run on from a word into a space, so parts begin there.
PART = 1 << 18
_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
_SHIFT = 32
_OUT_CHARS = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable
    Latin-1 characters stand for themselves, all others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Side:
    """One tokenizer: ``encode`` and the bytes of every id."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self.encode = encode
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self._tokens = np.array(tokens, object)

    def spelt(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens ``ids`` stand for, joined."""
        return b"".join(self._tokens[ids].tolist())


def byte_side(path: str) -> Side:
    """The byte-level BPE of a ``tokenizer.json``; special tokens count as text.

    Its merges run in a faster encoder than the one that the file is made for,
    which only takes over texts with very long white space.
    """
    import tiktoken  # in the tasks only
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters = _byte_letters()
    spelt = lambda token: bytes(letters[c] for c in token)
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    ranks = {bytes([b]): b for b in range(256)} | {spelt(token): 256 + i for i, token in enumerate(merged)}
    ids = {spelt(token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
    of_rank = np.zeros(256 + len(merged), np.int64)
    tokens = [b""] * (max(model["vocab"].values()) + 1)
    for token, rank in ranks.items():
        of_rank[rank] = ids[token]
        tokens[ids[token]] = token
    encoding = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if _BLANK.search(text):
            return slow.encode(text, add_special_tokens=False).ids
        return of_rank[encoding.encode_ordinary(text)].tolist()

    return Side(encode, tokens)


def piece_side(path: str) -> Side:
    """A piece model, which puts a space before each text by itself."""
    import sentencepiece  # in the tasks only

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Side(lambda text: model.encode(text[1:], num_threads=1), tokens)


def parts(text: str) -> Iterator[str]:
    """``text`` in parts that begin where a space follows a word."""
    start = 0
    while True:
        cut = _CUT.search(text, start + PART)
        if cut is None:
            yield text[start:]
            return
        yield text[start : cut.start()]
        start = cut.start()


class Aligner:
    """Aligns texts between two sides."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        # An id and what follows it in a written group: first within a side, then at its end.
        self._names = np.array([f"{i}{mark}" for marks in ((",", "|"), (",", ";")) for mark in marks
                                for i in range(max(len(a.tokens), len(b.tokens)))], object)

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray] | None:
        """Numbers of A tokens, B tokens and groups, the written groups, and
        each pair of ids that is linked (A id first, in the upper half) with its
        number of links; None if a side doesn't give the text's bytes back."""
        found = []
        for part in parts(" " + text):
            one = self._part(part)
            if one is None:
                return None
            found.append(one)
        numbers = np.sum([one[:3] for one in found], axis=0).tolist()
        if len(found) == 1:
            pairs, counts = found[0][4:]
        else:
            pairs, where = np.unique(np.concatenate([one[4] for one in found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([one[5] for one in found])).astype(np.int64)
        return (*numbers, ";".join(one[3] for one in found), pairs, counts)

    def _part(self, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray] | None:
        a, b = np.array(self.a.encode(text), np.int64), np.array(self.b.encode(text), np.int64)
        data = text.encode()
        if self.a.spelt(a) != data or self.b.spelt(b) != data:
            return None
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        index_a, index_b = np.zeros((2, len(data) + 1), np.int64)
        index_a[ends_a] = np.arange(1, len(a) + 1)
        index_b[ends_b] = np.arange(1, len(b) + 1)
        ends = np.flatnonzero(index_a | index_b)
        of_a, of_b = index_a[ends], index_b[ends]
        in_a, in_b = of_a > 0, of_b > 0
        both = in_a & in_b
        cut_a, cut_b = of_a[both], of_b[both]

        # The token that covers the stretch up to an end follows all tokens that end earlier.
        linked = (a[np.cumsum(in_a) - in_a] << _SHIFT) | b[np.cumsum(in_b) - in_b]
        linked.sort()
        heads = np.flatnonzero(np.append(True, linked[1:] != linked[:-1]))
        counts = np.diff(heads, append=len(linked))
        return len(a), len(b), len(cut_a), self._written(a, b, cut_a, cut_b), linked[heads], counts

    def _written(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group."""
        size = len(self._names) // 4
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cut_a - 1] = last_b[cut_b - 1] = 1
        out = np.empty(len(a) + len(b), np.int64)
        # A group's A ids follow all B ids of earlier groups, and its B ids all A ids up to its own.
        out[np.arange(len(a)) + np.repeat(np.concatenate(([0], cut_b[:-1])), np.diff(cut_a, prepend=0))] = a + size * last_a
        out[np.arange(len(b)) + np.repeat(cut_a, np.diff(cut_b, prepend=0))] = b + size * (2 + last_b)
        return "".join(self._names[out].tolist())[:-1]


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, piece_bpe: str) -> Aligner:
    return Aligner(byte_side(byte_bpe), piece_side(piece_bpe))


def align(df: DataFrame, byte_bpe: str, piece_bpe: str, text: str = "text") -> DataFrame:
    """Every row's ``row`` (all columns of ``df``), ``n_a``, ``n_b`` and
    ``n_groups``, the ``groups`` as ``a1,a2|b1;a3|b2,b3``, and ``pairs``: the
    linked ids (A id times 2^32 plus B id), with their numbers of links in
    ``counts``.

    ``byte_bpe`` and ``piece_bpe`` are vocabulary files that every executor can
    read. Null and empty texts, and those that a side doesn't give back byte
    for byte, have no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_bpe, piece_bpe)
        none = (0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            first, held, size = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                text = text.as_py()
                held.append((text and aligner.align(text)) or none)
                size += len(held[-1][3])
                if size > _OUT_CHARS or i + 1 == len(batch):
                    yield _rows(batch.column(0).slice(first, len(held)), held)
                    first, held, size = i + 1, [], 0

    rows = df.select(F.struct("*").alias("row"), df[text].alias("text"))
    return rows.mapInArrow(
        run, f"row {rows.schema['row'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, "
             "pairs array<long>, counts array<long>")


def _rows(rows: pa.Array, found: list[tuple]) -> pa.RecordBatch:
    ends = pa.array(np.cumsum([0, *(len(one[4]) for one in found)]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([one[i] for one in found]))) for i in (4, 5)]
    plain = [pa.array([one[i] for one in found], pa.int64()) for i in range(3)]
    return pa.RecordBatch.from_arrays(
        [rows, *plain, pa.array([one[3] for one in found], pa.string()), *lists],
        ["row", "n_a", "n_b", "n_groups", "groups", "pairs", "counts"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links each pair of ids has in the whole corpus: ``pair``,
    ``count``, and ``best``, whether no other A id has more with the same B id."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "counts")).alias("one"))
    total = each.groupBy(F.col("one.pairs").alias("pair")).agg(F.sum("one.counts").alias("count"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << _SHIFT) - 1)))
    return total.select("pair", "count", (F.col("count") == F.max("count").over(of_b)).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each row with ``n_links``, ``n_best`` (links
    whose pair is the best of its B id) and ``count_sum`` (the pairs' counts,
    summed over all links).

    ``aligned`` must be a stored table. The counts are sent to every task where
    they are few, as those of two fixed vocabularies mostly are. A row's pairs
    lie together, so they are summed before anything is shuffled.
    """
    rows = aligned.select(F.monotonically_increasing_id().alias("place"), F.struct(*keep).alias("kept"), "pairs", "counts")
    each = rows.select("place", "kept", F.explode_outer(F.arrays_zip("pairs", "counts")).alias("one"))
    each = each.select("place", "kept", F.col("one.pairs").alias("pair"), F.col("one.counts").alias("n"))
    total = lambda number: F.coalesce(F.sum(number), F.lit(0).cast("long"))
    scored = each.join(broadcast_if_small(counts), "pair", "left").groupBy("place", "kept").agg(
        total("n").alias("n_links"), total(F.when(F.col("best"), F.col("n"))).alias("n_best"),
        total(F.col("n") * F.col("count")).alias("count_sum"))
    return scored.select("kept.*", "n_links", "n_best", "count_sum")
