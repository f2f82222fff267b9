"""Groups of near-duplicate documents, by SimHash and ball hashing.

A document's fingerprint has 64 bits, each a majority vote of the hashes of
its runs of four words, so similar texts differ in few bits. Two fingerprints
at a distance of up to four meet in the middle: some variant lies within two
bits of both. Every fingerprint therefore emits all 2,081 variants within two
bits, and those that share a variant are linked.

Variants are shuffled by their first 16 bits and spelt out in the task that
receives them: 137 rows for each fingerprint instead of 2,081. Where too many
variants share their first 16 bits, the next 16 are spelt out before the
shuffle as well, and so on. At most 2,081 fingerprints can share a whole
variant, so the work of one task is bounded however alike the texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.components import connected_components
from millwright.llm.textscan import LOWER, SPACE, blocks, stretches

WORDS = 4
SEED = 42
#: Fingerprints are linked up to this many differing bits; an even number.
DISTANCE = 4
RADIUS = DISTANCE // 2
_PART = 16
#: Variants that one task holds at a time: 64 bytes each while they are sorted.
VARIANTS = 4_000_000
_CHUNK = 1 << 16


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of each document of a block. A bit is set if more than
    half of the document's runs of words have it set; without words, none is."""
    low = LOWER[data]
    starts, ends, firsts = stretches(~SPACE[low], offsets)
    n = len(firsts) - 1
    counts = np.diff(firsts)
    # Words with a single space between them, so that each run of words is one stretch.
    kept = ~SPACE[low]
    gaps = ends[ends < len(low)]
    kept[gaps] = True
    line = np.where(SPACE[low], np.uint8(32), low)[kept].tobytes()
    place = np.cumsum(kept) - 1
    starts, ends = place[starts], place[ends - 1] + 1

    first = np.arange(len(starts))
    doc = np.repeat(np.arange(n), counts)
    whole = first + WORDS <= firsts[1:][doc]
    lead = np.flatnonzero(whole | (first == firsts[:-1][doc]))
    last = np.minimum(lead + WORDS, firsts[1:][doc[lead]]) - 1
    doc = doc[lead]
    votes = np.zeros((n, 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(lead), _CHUNK):
        a, b, of = starts[lead[at : at + _CHUNK]], ends[last[at : at + _CHUNK]], doc[at : at + _CHUNK]
        hashes = np.fromiter((digest(line[i:j], SEED) for i, j in zip(a.tolist(), b.tolist(), strict=True)), "<u8", len(a))
        edge = np.flatnonzero(np.diff(of, prepend=-1))
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        votes[of[edge]] += np.add.reduceat(bits, edge, axis=0, dtype=np.int64)
    of_all = np.bincount(doc, minlength=n)
    return np.packbits(2 * votes > of_all[:, None], axis=1, bitorder="little").view("<u8").reshape(-1)


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in blocks(batch.column(1)):
            node = fingerprints(data, offsets).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(node)), pa.array(node)], ["id", "node"])


def flips(bits: int, most: int) -> np.ndarray:
    """All masks that flip up to ``most`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << i for i in chosen) for size in range(most + 1) for chosen in combinations(range(bits), size)], np.uint64)


def _spelt(rows: DataFrame, level: int) -> DataFrame:
    """Spell out the variants' next 16 bits: one row for each way to flip up
    to ``left`` of them."""
    part = F.shiftrightunsigned("node", 64 - _PART * (level + 1)).bitwiseAND(F.lit((1 << _PART) - 1))
    masks = F.explode(F.array(*(F.lit(int(m)).cast("long") for m in flips(_PART, RADIUS))))
    return rows.select("node", "left", "prefix", masks.alias("flip")).filter(F.bit_count("flip") <= F.col("left")).select(
        "node", (F.col("left") - F.bit_count("flip")).alias("left"),
        F.shiftleft("prefix", _PART).bitwiseOR(part.bitwiseXOR(F.col("flip"))).alias("prefix"))


def _groups(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[list[np.ndarray]]:
    """Columns of rows sorted by prefix, in blocks of whole prefixes."""
    sizes = np.array([sum(comb(bits, i) for i in range(left + 1)) for left in range(RADIUS + 1)])
    held, size = [], 0
    for batch in batches:
        held.append([column.to_numpy() for column in batch.columns])
        size += int(sizes[held[-1][1]].sum())
        if size >= VARIANTS:
            rows = [np.concatenate(parts) for parts in zip(*held, strict=True)]
            end = int(np.searchsorted(rows[2] == rows[2][-1], True))
            if end:
                yield [column[:end] for column in rows]
            held = [[column[end:] for column in rows]]
            size = int(sizes[held[0][1]].sum())
    if held:
        yield [np.concatenate(parts) for parts in zip(*held, strict=True)]


def links(node: np.ndarray, left: np.ndarray, prefix: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spell out the variants' last ``bits`` bits and link all fingerprints of
    a variant with its smallest one."""
    rest = np.uint64((1 << bits) - 1)
    high = prefix.view(np.uint64) << np.uint64(bits) if bits < 64 else np.uint64(0)
    base = high | (node.view(np.uint64) & rest)
    parts = [(np.flatnonzero(left == size), flips(bits, size)) for size in range(RADIUS + 1)]
    variants = [(base[rows, None] ^ masks).reshape(-1) for rows, masks in parts]
    every = np.sort(np.concatenate(variants))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    if not len(shared):
        return node[:0], node[:0]
    owners, names = [], []
    for (rows, masks), own in zip(parts, variants, strict=True):
        name = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
        hit = np.flatnonzero(shared[name] == own)
        owners.append(node[rows[hit // len(masks)]])
        names.append(name[hit])
    owner, name = np.concatenate(owners), np.concatenate(names)
    order = np.lexsort((owner, name))
    owner, name = owner[order], name[order]
    smallest = owner[np.searchsorted(name, name)]
    pairs = np.unique(np.stack([smallest, owner])[:, smallest != owner], axis=1)
    return pairs[0], pairs[1]


def _meet(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, left, prefix in _groups(batches, bits):
            a, b = links(node, left, prefix, bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return meet


def close_pairs(nodes: DataFrame, variants: int = VARIANTS) -> DataFrame:
    """Links ``a``, ``b`` that join every two fingerprints of ``nodes`` (one
    distinct ``node`` a row) at a distance of up to four, by chains of links
    that are that short themselves. Prefixes with more than ``variants``
    variants are spelt out further."""
    rows = nodes.select("node", F.lit(RADIUS).alias("left"), F.lit(0).cast("long").alias("prefix"))
    found = None
    for level in range(64 // _PART):
        rows, bits = _spelt(rows, level), 64 - _PART * (level + 1)
        sizes = F.array(*(F.lit(sum(comb(bits, i) for i in range(left + 1))) for left in range(RADIUS + 1)))
        crowded = rows.groupBy("prefix").agg(F.sum(F.get(sizes, F.col("left"))).alias("size"))
        crowded = crowded.filter((F.col("size") > variants) & F.lit(bits > 0)).select("prefix").checkpoint()
        done = crowded.isEmpty()
        here = rows if done else rows.join(crowded, "prefix", "left_anti").select(*rows.columns)
        met = here.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(_meet(bits), "a long, b long")
        found = met if found is None else found.unionByName(met)
        if done:
            break
        rows = rows.join(crowded, "prefix", "left_semi").select(*rows.columns)
    return found.distinct().filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)


def similar_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document: ``key``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest key that a chain of links
    reaches.

    Words end at white space, and A-Z count as a-z. A text of fewer than four
    words has one run, all of its words; null, empty and blank texts have the
    fingerprint zero, which takes part like any other. Equal fingerprints take
    part once. Every row gets its own result, repeated rows and null keys
    too; a group of null keys alone has a null ``component_id``.
    """
    docs = df.select(df[key].alias("id"), df[text].alias("text"))
    rows = docs.mapInArrow(_fingerprint, f"id {df.schema[key].dataType.simpleString()}, node long").checkpoint()
    nodes = rows.groupBy("node").agg(F.min("id").alias("least")).checkpoint()
    joined = connected_components(close_pairs(nodes), "a", "b")
    grouped = nodes.join(joined, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "component").select("node", "component_id").checkpoint()
    return rows.join(named, "node").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
