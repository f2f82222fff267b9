"""Packing token sequences with a controlled mixture of sources.

Each source is a queue of documents. In every round a queue is credited with
its share of one sequence and serves whole units of tokens from its credit;
what is left is carried to its next round. Served tokens laid end to end and
cut every ``length`` tokens are the training sequences.

How much a queue has served by any round follows from its share alone. So
each document finds its own pieces and their places from its position in its
queue: no window waits for the one before it, and credit carries over between
windows and partitions alike.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.joins import broadcast_if_small
from millwright.llm.textscan import release_memory
from millwright.session import new_run_dir

LENGTH = 2048
#: Tokens served at a time, so that rare sources come in readable pieces.
UNIT = 64
#: The largest sources have a queue each; all further ones share one more.
MAX_QUEUES = 256
END_OF_TEXT = 1
#: Up to this size, the blocks' places in their queues go to every task.
MAX_STARTS_BYTES = 32 << 20
#: Words whose ids a Python worker remembers; others are encoded each time.
REMEMBERED = 350_000

#: Byte-level vocabularies write a byte that isn't printable as a letter from
#: U+0100 on, in order of the bytes.
_printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _printable)}


class WordEncoder(dict):
    """The ids of words, as little-endian integers of ``kind``.

    For tokenizers that drop white space and never join characters across it,
    a text's ids are those of its words one after the other. So each distinct
    word is encoded once, as long as there is room to remember it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.kind = np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._code = "H" if self.kind is np.uint16 else "I"
        # Whether a word of letters is one piece for the model, in lower case.
        self._direct = all(self._tokenizer.encode(word, add_special_tokens=False).ids == self._pieces(word)
                           for word in ("Probe", "\u00c9t\u00e9s"))

    def _pieces(self, letters: str) -> list[int]:
        mapped = letters.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
        return [token.id for token in self._model.tokenize(mapped)]

    def __missing__(self, word: str) -> bytes:
        # A token of its own there; a dotted capital I ends in a mark once in lower case.
        if word[-1] in ".," and word[-2:-1].isalnum() and word[-2] != "\u0130":
            return self[word[:-1]] + self[word[-1]]
        latin = self._direct and word.isalpha() and max(word) < "\u0250" and "\u0130" not in word
        ids = self._pieces(word) if latin else self._tokenizer.encode(word, add_special_tokens=False).ids
        ids = array(self._code, ids).tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenize(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each document's ids with ``END_OF_TEXT`` after them, and its place in
    its source's queue: behind ``before`` tokens of the same ``block``.

    A null text has no ids but the last one; null and empty sources are one.
    ``tokenizer`` is a file that every executor can read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        last = np.array([END_OF_TEXT], encoder.kind).tobytes()
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [encoder.encode(text or "") + last for text in part.column(1).to_pylist()]
                queued: dict[str, int] = {}
                sizes, before = [len(x) // encoder.kind().itemsize for x in ids], []
                sources = [s or "" for s in part.column(2).to_pylist()]
                for name, size in zip(sources, sizes, strict=True):
                    before.append(queued.get(name, 0))
                    queued[name] = before[-1] + size
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sources, pa.string()), pa.array([block] * len(ids), pa.int64()),
                    pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([encoder.kind().itemsize] * len(ids), pa.int32()),
                ], ["key", "source", "block", "before", "tokens", "ids", "width"])
                block += 1
            release_memory()

    return df.select(df[key].alias("key"), df[text].alias("text"), df[source].cast("string").alias("source")).mapInArrow(
        encode, f"key {df.schema[key].dataType.simpleString()}, source string, block long, before long, tokens long, "
                "ids binary, width int")


class Mixture:
    """What each queue has served by each round."""

    def __init__(self, tokens: list[int], shares: list[float] | None = None, length: int = LENGTH):
        self.tokens = np.array(tokens, np.int64)
        shares = np.array(shares if shares else tokens, float)
        self.credit = np.maximum(shares / shares.sum(), 1e-12) * length / UNIT  # units a round
        self.phase = np.arange(1, len(tokens) + 1) * 0.6180339887498949 % 1  # so that not all are served at once
        self.length = length

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens served before each round, a column for each queue."""
        return np.minimum(self.tokens, UNIT * self._units(rounds[:, None], slice(None)))

    def _units(self, rounds: np.ndarray, queue: np.ndarray | slice) -> np.ndarray:
        return np.floor(rounds * self.credit[queue] + self.phase[queue]).astype(np.int64)

    def _output(self, queue: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Where units of the queues begin in the output."""
        turn = np.maximum(np.ceil((unit + 1 - self.phase[queue]) / self.credit[queue]).astype(np.int64) - 1, 0)
        turn += self._units(turn + 1, queue) <= unit  # where the division was rounded
        turn -= self._units(turn, queue) > unit
        done = self.served(turn)
        ahead = np.where(np.arange(len(self.tokens)) < queue[:, None], self.served(turn + 1) - done, 0)
        return done.sum(axis=1) + ahead.sum(axis=1) + unit * UNIT - done[np.arange(len(unit)), queue]

    def pieces(self, queue: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where documents go that lie in the queues from ``start`` on. For each
        piece: its document, its place there, its length, its place in the output."""
        first = start // UNIT
        many = (start + size - 1) // UNIT - first + 1
        doc = np.repeat(np.arange(len(start)), many)
        unit = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many - first, many)
        step = max(1, (1 << 20) // len(self.tokens))
        out = np.concatenate([self._output(queue[doc[i : i + step]], unit[i : i + step]) for i in range(0, len(doc), step)])
        begin = np.maximum(unit * UNIT, start[doc])
        end = np.minimum((unit + 1) * UNIT, (start + size)[doc])
        out += begin - unit * UNIT
        fresh = np.ones(len(doc), bool)  # not the direct continuation of the unit before
        fresh[1:] = (doc[1:] != doc[:-1]) | (out[1:] != out[:-1] + (end - begin)[:-1])
        heads = np.flatnonzero(fresh)
        doc, begin, out, count = doc[heads], begin[heads], out[heads], np.add.reduceat(end - begin, heads)
        parts = (out + count - 1) // self.length - out // self.length + 1
        which = np.repeat(np.arange(len(doc)), parts)
        edge = (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts) + out[which] // self.length) * self.length
        at = np.maximum(out[which], edge)
        count = np.minimum(edge + self.length, (out + count)[which]) - at
        return doc[which], (begin - start[doc] - out)[which] + at, count, at


def pack(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", source: str = "source",
         shares: dict[str, float] | None = None, length: int = LENGTH) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    Returns a row per piece of a document: ``key``, ``start`` (its tokens
    before the piece), ``length``, ``ids`` (little-endian, 4 bytes each),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every
    token is in exactly one piece and only the last sequence may be short.

    Each source gets its part of every sequence: by ``shares``, or in
    proportion to its tokens. When a source runs dry, the others fill its
    place. Sources that ``shares`` doesn't name come last, a little at a time.
    Rows with repeated or null keys are documents of their own.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "tokens")
    tokenize(df, tokenizer, key, text, source).write.parquet(path)
    tokens = spark.read.parquet(path)
    sizes = tokens.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    largest = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy(F.desc("tokens"), "source").limit(MAX_QUEUES)
    queues = [(r["source"], i, r["tokens"]) for i, r in enumerate(largest.collect())]
    rest = (sizes.agg(F.sum("tokens")).first()[0] or 0) - sum(q[2] for q in queues)
    weights = [shares.get(q[0], 0.0) for q in queues] + [0.0] if shares else None
    mixture = Mixture([q[2] for q in queues] + [rest], weights if weights and sum(weights) else None, length) if queues else None
    names = spark.createDataFrame([q[:2] for q in queues], "source string, queue long")
    queued = sizes.join(F.broadcast(names), "source", "left").fillna(len(queues), ["queue"])
    ahead = F.sum("tokens").over(Window.partitionBy("queue").orderBy("block", "source")) - F.col("tokens")
    starts = queued.select("source", "block", "queue", ahead.alias("ahead")).checkpoint()
    placed = tokens.join(broadcast_if_small(starts, limit_bytes=MAX_STARTS_BYTES), ["source", "block"]).select(
        "key", "queue", (F.col("ahead") + F.col("before")).alias("at"), "tokens", "ids", "width")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                queue, at, size = (part.column(i).to_numpy() for i in (1, 2, 3))
                row, begin, count, out = mixture.pieces(queue, at, size)
                whole = [np.frombuffer(raw.as_buffer(), f"<u{w}").astype("<u4").tobytes()
                         for raw, w in zip(part.column(4), part.column(5).to_pylist(), strict=True)]
                ids = [whole[i][a:b] for i, a, b in zip(row.tolist(), (4 * begin).tolist(), (4 * (begin + count)).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row)), pa.array(begin), pa.array(count), pa.array(ids, pa.binary()),
                    pa.array(size[row]), pa.array(out // length), pa.array(out % length),
                ], [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            release_memory()

    return placed.mapInArrow(
        cut, f"`{key}` {df.schema[key].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long")
