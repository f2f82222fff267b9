"""Benchmark decontamination by a positional inverted index.

The index stores, for each block of training documents, every word's list of
positions. A benchmark phrase is found by intersecting the lists of its words,
each moved back by the word's place in the phrase, beginning with the rarest
word. What is left after the last word are the exact places of the phrase.
A proximity search asks for the same words near each other in any order.

Documents stay whole within a block, so both building and searching are one
pass without a shuffle, and lost blocks are simply searched again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millwright.llm.textscan import blocks, words

#: The benchmark travels to every task; more text than this is refused.
MAX_BENCHMARK_BYTES = 256 << 20
#: A proximity match has all words of a phrase within this many words of its rarest.
REACH = 26

INDEX_SCHEMA = "doc_ids binary, firsts binary, terms binary, ends binary, places binary"


def _ints(raw: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(raw.as_buffer(), kind)


def build_index(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per block of documents with the postings of all its words.

    ``terms`` are the distinct words' fingerprints in order, ``places`` the
    word positions of all terms one after the other and ``ends`` where each
    term's positions end. ``firsts`` has each document's first position. A
    null text has no words; a null key is kept as the smallest integer.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
            for first, offsets, data in blocks(batch.column(1)):
                found, firsts, _ = words(data, offsets)
                order = np.argsort(found, kind="stable")
                ranked = found[order]
                last = np.flatnonzero(np.append(ranked[1:] != ranked[:-1], True)[: len(ranked)])
                row = (ids[first : first + len(offsets) - 1], firsts.astype(np.int64), ranked[last],
                       (last + 1).astype(np.int64), order.astype(np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in row], ["doc_ids", "firsts", "terms", "ends", "places"])

    return df.select(df[key].cast("long").alias("doc_id"), df[text].alias("text")).mapInArrow(index, INDEX_SCHEMA)


@dataclass
class Phrases:
    """The benchmark's windows: distinct phrases as rows of word fingerprints,
    shorter ones padded at the end, and which items hold each."""

    terms: np.ndarray
    lengths: np.ndarray
    holders: list[tuple[str, ...]]


def phrases_of(items: list[tuple[str, str | None]], window: int) -> Phrases:
    """Every run of ``window`` words of the items; an item with fewer words,
    but not none, is one phrase. Items that are null, or equal, do no harm."""
    seen: dict[bytes, set[str]] = {}
    texts = pa.array([text for _, text in items], pa.string())
    for first, offsets, data in blocks(texts):
        found, firsts, _ = words(data, offsets)
        for i, (a, b) in enumerate(zip(firsts, firsts[1:], strict=False)):
            for start in range(a, max(a + 1, b - window + 1) if b > a else a):
                seen.setdefault(found[start : min(b, start + window)].tobytes(), set()).add(items[first + i][0])
    lengths = np.array([len(p) // 8 for p in seen], np.int64)
    terms = np.zeros((len(seen), window), np.uint64)
    for row, phrase in zip(terms, seen, strict=True):
        row[: len(phrase) // 8] = np.frombuffer(phrase, np.uint64)
    return Phrases(terms, lengths, [tuple(sorted(x)) for x in seen.values()])


class Postings:
    """The posting lists of one block."""

    def __init__(self, terms: np.ndarray, ends: np.ndarray, places: np.ndarray):
        self.terms, self.ends, self.places = terms, ends, places.astype(np.int64)
        self.starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        # Lists lie in order of term, each in order of position: one sorted array.
        self.sorted = np.repeat(np.arange(len(terms)) << 32, ends - self.starts) | self.places

    def find(self, phrases: Phrases, reach: int | None = None, firsts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that occur, and where: at which position they start, or with
        ``reach``, around which position of the rarest word all words lie within
        the document, by the documents' ``firsts``."""
        none = np.zeros(0, np.int64)
        if not len(self.terms) or not len(phrases.lengths):
            return none, none
        column = np.arange(phrases.terms.shape[1])
        used = column < phrases.lengths[:, None]
        term = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        whole = np.flatnonzero(((self.terms[term] == phrases.terms) | ~used).all(axis=1))
        sizes = np.where(used, (self.ends - self.starts)[term], np.iinfo(np.int64).max)[whole]
        order = np.argsort(sizes, axis=1, kind="stable")  # rarest words first
        rarest = order[:, 0]
        anchor, many = term[whole, rarest], sizes[np.arange(len(whole)), rarest]
        which = np.repeat(np.arange(len(whole)), many)
        at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(self.starts[anchor], many)
        at = self.places[at]
        if reach is None:
            at = at - rarest[which]
            which, at = which[at >= 0], at[at >= 0]
        for step in range(1, len(column)):
            if not len(which):
                break
            place = order[which, step]
            more = place < phrases.lengths[whole[which]]
            key = term[whole[which], place] << 32
            if reach is None:
                key = key | np.minimum(at + place, (1 << 32) - 1)
                near = self.sorted[np.minimum(np.searchsorted(self.sorted, key), len(self.sorted) - 1)] == key
            else:
                doc = np.searchsorted(firsts, at, side="right")
                low, high = np.maximum(at - reach, firsts[doc - 1]), np.minimum(at + reach, firsts[doc] - 1)
                next_one = self.sorted[np.minimum(np.searchsorted(self.sorted, key | low), len(self.sorted) - 1)]
                near = (next_one >= key | low) & (next_one <= key | high)
            which, at = which[near | ~more], at[near | ~more]
        return whole[which], at


def find_phrases(index: DataFrame, items: list[tuple[str, str | None]], window: int = 13, reach: int = REACH) -> DataFrame:
    """Search an index for the benchmark's phrases.

    Returns one row per indexed document: ``n_words``, ``n_hit`` (words inside
    any exact match), ``items`` (ids of the items matched, in order) and
    ``near_items`` (ids of items with a phrase whose words all lie within
    ``reach`` words of its rarest one). Matches never cross documents.
    """
    if sum(len(text or "") for _, text in items) > MAX_BENCHMARK_BYTES:
        raise ValueError("the benchmark is too large to send to every task; search it in parts")
    sent = index.sparkSession.sparkContext.broadcast(phrases_of(items, window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = sent.value
        for batch in batches:
            for ids, firsts, terms, ends, places in zip(*batch.columns, strict=True):
                ids, firsts = _ints(ids), _ints(firsts)
                lists = Postings(_ints(terms, np.uint64), _ints(ends), _ints(places, np.uint32))
                which, at = lists.find(phrases)
                doc = np.searchsorted(firsts, at, side="right") - 1
                kept = at + phrases.lengths[which] <= firsts[doc + 1]
                which, at, doc = which[kept], at[kept], doc[kept]
                edge = np.zeros(firsts[-1] + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + phrases.lengths[which], -1)
                hit = np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))
                near, around = lists.find(phrases, reach, firsts)
                counts = np.diff(firsts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, mask=ids == -(1 << 63)), pa.array(counts), pa.array(hit[firsts[1:]] - hit[firsts[:-1]]),
                    _held(len(ids), doc, which, phrases),
                    _held(len(ids), np.searchsorted(firsts, around, side="right") - 1, near, phrases),
                ], ["doc_id", "n_words", "n_hit", "items", "near_items"])

    return index.mapInArrow(
        search, "doc_id long, n_words long, n_hit long, items array<string>, near_items array<string>")


def _held(n: int, doc: np.ndarray, which: np.ndarray, phrases: Phrases) -> pa.Array:
    """Per document, the ids of the items that its phrases belong to."""
    found: dict[int, set[str]] = {}
    for d, w in set(zip(doc.tolist(), which.tolist(), strict=True)):
        found.setdefault(d, set()).update(phrases.holders[w])
    return pa.array([sorted(found.get(d, ())) for d in range(n)], pa.list_(pa.string()))


def stored_index(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Build the index of ``df``, write it to ``path`` and return it from there."""
    build_index(df).write.parquet(path)
    return spark.read.parquet(path)
