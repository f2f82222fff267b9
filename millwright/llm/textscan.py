"""Scanning texts as bytes, many documents at a time, with NumPy.

Spark hands a task its rows in Arrow batches. These helpers cut a batch into
blocks of whole documents, find the words in a block and give every word, or
any other stretch of bytes, a 64-bit fingerprint, without a Python step per
word. Fingerprints depend on the bytes alone, so they agree between tasks.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 & ~7 | 5)  # 5 mod 8: its powers take the longest to repeat

_codes = np.arange(256)
#: A-Z to a-z, everything else as it is.
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
#: Bytes of words once in lower case: digits, a-z and all of non-ASCII text.
WORD = ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)
#: White space of ASCII, which parts the words of running text.
SPACE = (_codes == 32) | ((_codes >= 9) & (_codes <= 13))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Fingerprints:
    """Fingerprints of any stretch of one block of bytes."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data)).bit_length())  # few sizes, so that the powers are kept
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Of each stretch of ``length`` bytes, by its start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n] + np.uint64(length))


def release_memory() -> None:
    """Hand freed memory back to the system. A Python worker lives on after its
    task, beside those of later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim is not None:
        trim(0)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts (null: empty) into blocks of whole documents.

    Yields the first document's index, the documents' offsets in the block
    (one more than documents) and the block's UTF-8 bytes. A block holds up
    to ``block_bytes``, or a single longer document.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last
    release_memory()


def stretches(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal stretches of a block's bytes that are ``inside``: starts,
    ends, and each document's first one (one more than documents). None runs
    on into the next document."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block: fingerprints, and each document's first word
    (one more than documents). A word never runs on into the next document."""
    low = LOWER[data]
    starts, ends, firsts = stretches(WORD[low], offsets)
    return Fingerprints(low).of(starts, ends), firsts, starts


def runs(fingerprints: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``length`` consecutive words of a document,
    with the position of its first word and its document. A document with
    fewer words, but not none, has one run of all its words."""
    counts = np.diff(firsts)
    doc = np.repeat(np.arange(len(counts)), counts)
    n = len(fingerprints)
    out = np.zeros(n, np.uint64)
    left = firsts[1:][doc] - np.arange(n)  # words from here to the document's end
    for i in range(length):
        part = fingerprints[i:]
        here = left[: len(part)] > i
        out[: len(part)] = np.where(here, mix(out[: len(part)] + part), out[: len(part)])
    keep = np.flatnonzero((left >= length) | (np.arange(n) == firsts[:-1][doc]))
    return out[keep], keep, doc[keep]
