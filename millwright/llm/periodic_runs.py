"""Loops in texts: stretches of words that repeat with a fixed period.

Generated and scraped texts get stuck: the same phrase follows itself four
times or more. Every word of such a run occurs at least four times in it, so a
word that is rarer than that within its segment cannot be part of one and
splits the segment. The smaller segments are counted and split again until
nothing changes. Ordinary prose falls apart in a few passes over a whole block
of documents. What is left is scanned lag by lag.

A run of period q holds four positions that are multiples of q, so each lag
compares only the stretches that begin at its multiples: a segment of n words
takes about n log n comparisons instead of n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.textscan import SPACE, Fingerprints, blocks, mix, stretches

#: A run has at least this many words and periods.
LENGTH, PERIODS = 6, 4
_BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def segments(word: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments that frequency splitting leaves, for
    documents whose first words are ``firsts``."""
    at = np.arange(len(word))
    part = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    while len(at):
        _, which, counts = np.unique(mix(word[at] + part.astype(np.uint64) * _BASE), return_inverse=True, return_counts=True)
        kept = counts[which] >= PERIODS
        place, part = at[kept], part[kept]
        fresh = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(part, prepend=-1) != 0))
        sizes = np.diff(fresh, append=len(place))
        part = np.repeat(np.arange(len(fresh)), sizes)
        long = (sizes >= LENGTH)[part]
        place, part = place[long], part[long]
        if len(place) == len(at):
            starts = place[np.flatnonzero(np.diff(part, prepend=-1))]
            return starts, starts + sizes[sizes >= LENGTH]
        at = place
    return at, at


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal."""
    n, step = min(len(a), len(b)), 64
    at = 0
    while at < n:
        other = np.flatnonzero(a[at : min(at + step, n)] != b[at : min(at + step, n)])
        if len(other):
            return at + int(other[0])
        at, step = at + step, step * 4
    return n


def runs(word: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of one segment as (start, length, smallest period)."""
    n = len(word)
    up = np.full(n + 1, _BASE)
    up[0] = 1
    up = np.multiply.accumulate(up)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word * up[:n])))
    reach = np.zeros(n, np.int64)  # the furthest end of a run found so far that covers a word
    found = []
    for q in range(1, n // PERIODS + 1):
        a = np.arange(0, n - 3 * q + 1, q)
        a = a[(sums[a + 2 * q] - sums[a]) * up[q] == sums[a + 3 * q] - sums[a + q]]
        # A run with a smaller period that covers all three periods is the same run.
        a, end = a[reach[a] < a + 3 * q], 0
        for first in a.tolist():
            if first + 3 * q <= end:
                continue
            end = first + q + _agree(word[first:], word[first + q :])
            start = first - _agree(word[:first][::-1], word[: first + q][::-1])
            if end - start >= max(LENGTH, PERIODS * q):
                found.append((start, end - start, q))
                reach[start:end] = np.maximum(reach[start:end], end)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in blocks(batch.column(1)):
            space = SPACE[data]
            starts, ends, firsts = stretches(~space, offsets)
            n = len(firsts) - 1
            word = Fingerprints(data).of(starts, ends)
            rows, dropped = [], np.zeros(len(word) + 1, np.int64)
            for a, b in zip(*(edge.tolist() for edge in segments(word, firsts)), strict=True):
                for start, length, period in runs(word[a:b]):
                    rows.append((a + start, length, period))
                    dropped[a + start + period] += 1
                    dropped[a + start + length] -= 1
            table = np.array(rows, np.int64).reshape(-1, 3)
            ends_of = np.searchsorted(table[:, 0], firsts)
            origin = np.repeat(firsts[:-1], np.diff(ends_of))
            fields = [pa.array(table[:, 0] - origin), pa.array(table[:, 1]), pa.array(table[:, 2])]
            lists = pa.ListArray.from_arrays(
                pa.array(ends_of.astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            text = _joined(np.where(space, np.uint8(32), data), starts, ends, firsts, np.cumsum(dropped[:-1]) == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), lists, text], ["row", "runs", "collapsed"])


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each document's kept words with one space between them."""
    before = np.concatenate(([0], np.cumsum(kept)))[firsts]
    starts, ends = starts[kept], ends[kept].copy()
    more = np.ones(len(starts), bool)
    more[before[1:][np.diff(before) > 0] - 1] = False  # no space after a document's last word
    ends += more
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    out = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))[before]
    return pa.Array.from_buffers(
        pa.string(), len(before) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])


def find_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Every row's ``row`` (all columns of ``df``), ``runs`` (by start, then
    period) and ``collapsed``, its words without the repetitions.

    Words end at ASCII white space and are compared exactly. A run is a
    stretch of at least six words and four times its smallest period, in which
    words one period apart are equal and which no neighbouring word extends.
    ``start`` counts words from 0. ``collapsed`` keeps the first period of each
    run and all words outside of runs, with single spaces. Null, empty and
    blank texts have no runs and an empty ``collapsed``. Runs may overlap.
    """
    rows = df.select(F.struct("*").alias("row"), df[text].alias("text"))
    return rows.mapInArrow(_scan, f"row {rows.schema['row'].dataType.simpleString()}, runs {RUNS}, collapsed string")
