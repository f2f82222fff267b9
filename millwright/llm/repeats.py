"""Repeated passages across a corpus, by fingerprints at sampled positions.

A passage of ``length`` bytes is repeated if it starts anywhere else too.
This is not prefix doubling, which ranks every position of the corpus by ever
longer prefixes. Here a rank is a fingerprint, so ranks of different tasks
agree without a global sort, and two properties keep most positions out of it:

* The first round ranks shorter prefixes, of ``start`` bytes, at sampled
  positions only: in each stretch of ``length`` bytes the one with the least
  rank. Equal stretches choose equal positions, so a stretch whose sampled
  prefix is unique can't be repeated and is done.
* The second round ranks the widest context of each position that is left: all
  stretches that chose it. Equal contexts settle all their stretches at once.

Only where one sampled prefix has different contexts, at the edges of repeated
passages, is every position ranked by its full ``length``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.textscan import Fingerprints, blocks
from millwright.session import new_run_dir

LENGTH = 400
#: A stretch may be chosen by up to this many positions' distance.
MAX_REACH = 1000
#: Bytes of ranked positions that one task compares, about.
BUCKET_BYTES = 8 << 20
#: Up to so many documents and spans, findings go to every task instead of the
#: documents' texts being shuffled.
MAX_SENT = 1_000_000
_LOW = np.uint64(0xFFFFFF)


def sampled(data: np.ndarray, offsets: np.ndarray, length: int, start: int) -> tuple[np.ndarray, ...]:
    """The sampled positions of a block of documents.

    For each: its rank, the rank of its context, the first and the last
    stretch that chose it (in bytes from the document's start), its document.
    """
    reach = length - start + 1
    marks = Fingerprints(data)
    ranks = marks.every(start)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    if not sizes.sum():
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    doc = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes - offsets[:-1], sizes)
    # The least rank in each stretch, the leftmost among equals: minima from
    # both sides of a grid whose cells are as wide as a stretch reaches.
    grid = np.full((len(ranks) // reach + 2) * reach, ~np.uint64(0))
    grid[: len(ranks)] = (ranks & ~_LOW) | (np.arange(len(ranks), dtype=np.uint64) & _LOW)
    cells = grid.reshape(-1, reach)
    ahead = np.minimum.accumulate(cells, axis=1).reshape(-1)
    back = np.minimum.accumulate(cells[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(back[at], ahead[at + reach - 1])
    fresh = np.ones(len(at), bool)
    fresh[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    heads = np.flatnonzero(fresh)
    low, high = at[heads], at[np.append(heads[1:], len(at)) - 1]
    chosen = low + ((least[heads] - low.astype(np.uint64)) & _LOW).astype(np.int64)
    base = offsets[doc[heads]]
    return ranks[chosen], marks.of(low, high + length), low - base, high - base, doc[heads]


def _sample(length: int, start: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, offsets, data in blocks(batch.column(1)):
                rank, context, low, high, doc = sampled(data, offsets, length, start)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[first + doc]), pa.array(rank.view(np.int64)), pa.array(context.view(np.int64)),
                    pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)),
                ], ["doc", "rank", "context", "low", "high"])
    return run


def _full_ranks(length: int, buckets: int):
    """Ranks of every open position, dealt into buckets by rank. Within a block
    equal ranks go out twice at most, which is enough to know them repeated;
    the positions of the others are reported at once, as bucket -1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opens = batch.column(1)
            for first, offsets, data in blocks(batch.column(0)):
                marks, ranks, places = Fingerprints(data), [], []
                for i, base in enumerate(offsets[:-1]):
                    for span in opens[first + i].as_py():
                        at = np.arange(span["low"], span["high"] + 1)
                        ranks.append(marks.of(base + at, base + at + length))
                        places.append((np.uint64(span["id"]) << np.uint64(10)) | (at - span["low"]).astype(np.uint64))
                if not ranks:
                    continue
                rank, place = np.concatenate(ranks), np.concatenate(places)
                order = np.argsort(rank, kind="stable")
                rank, place = rank[order], place[order]
                third = np.zeros(len(rank), bool)
                third[2:] = rank[2:] == rank[:-2]
                bucket = np.where(third, -1, (rank % np.uint64(buckets)).astype(np.int64))
                order = np.argsort(bucket, kind="stable")
                names, heads = np.unique(bucket[order], return_index=True)
                parts = np.split(order, heads[1:])
                yield pa.RecordBatch.from_arrays([
                    pa.array(names), pa.array([rank[p].tobytes() for p in parts], pa.binary()),
                    pa.array([place[p].tobytes() for p in parts], pa.binary())], ["bucket", "ranks", "places"])
    return run


def _runs(places: np.ndarray) -> pa.RecordBatch:
    """Positions as runs: the context's id, the first and last position in it."""
    places = np.sort(places)
    fresh = np.ones(len(places), bool)
    fresh[1:] = places[1:] != places[:-1] + np.uint64(1)
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(places)) - 1 if len(places) else heads
    parts = [(places[heads] >> np.uint64(10)).astype(np.int64), (places[heads] & np.uint64(1023)).astype(np.int32),
             (places[tails] & np.uint64(1023)).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(p) for p in parts], ["id", "first", "last"])


def _joined(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _repeated(table: pa.Table) -> pa.Table:
    """The positions in one bucket whose rank occurs again."""
    rank, place = _joined(table["ranks"]), _joined(table["places"])
    order = np.argsort(rank, kind="stable")
    same = np.diff(rank[order]) == 0
    twice = np.append(same, False) | np.append(False, same)
    return pa.Table.from_batches([_runs(place[order][twice])])


def _at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _runs(_joined(batch.column(0)))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans as maximal runs, in order."""
    for batch in batches:
        starts, ends, heads = [], [], [0]
        for spans in batch.column(1):
            start, end = (spans.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate(end[order])
            first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
            starts.append(start[first])
            ends.append(end[np.append(first[1:], len(end)) - 1])
            heads.append(heads[-1] + len(first))
        runs = pa.StructArray.from_arrays([np.concatenate(starts or [[]]).astype(np.int32), np.concatenate(ends or [[]]).astype(np.int32)], ["start", "end"])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(heads, pa.int32()), runs)], ["doc", "removed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take each document's runs out of its bytes."""
    for batch in batches:
        sizes, kept = [], []
        for text, runs in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            data, out, at = text.as_py(), [], 0
            for run in runs:
                out.append(data[at : run["start"]])
                at = run["end"]
            sizes.append(len(data))
            kept.append(b"".join((*out, data[at:])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), batch.column(2), pa.array(kept, pa.binary())],
            ["key", "n_bytes", "removed", "kept"])


def _with_text(docs: DataFrame, found: DataFrame, spans: str, how: str) -> DataFrame:
    """Join findings, a row with an array of spans per document, to the texts."""
    few = (found.agg(F.sum(F.size(spans) + 1)).first()[0] or 0) <= MAX_SENT
    return docs.join(F.broadcast(found) if few else found, "doc", how)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Take out every byte covered by ``length`` bytes that also start elsewhere.

    Texts are taken as UTF-8 bytes, null as empty. Passages never cross
    documents, may repeat within one and may overlap; all are judged on the
    input. Returns for every row ``key``, ``n_bytes``, ``removed`` (maximal
    spans as start and end in bytes) and ``kept``, the remaining bytes, which
    may cut a character in two. Rows with repeated or null keys count as
    documents of their own.
    """
    spark = df.sparkSession
    start = max(length // 2, length - MAX_REACH)
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = df.select(F.col(key).alias("key"), whole.alias("text"), F.xxhash64(F.col(key), whole).alias("doc"))
    path = new_run_dir(spark, "sampled_positions")
    docs.filter(F.octet_length("text") >= length).select("doc", "text").mapInArrow(
        _sample(length, start), "doc long, rank long, context long, low int, high int").write.parquet(path)
    positions = spark.read.parquet(path)
    ranks = positions.groupBy("rank").agg(F.count("*").alias("times")).filter("times > 1").select("rank").checkpoint()
    left = positions.join(ranks, "rank").checkpoint()
    place = F.shiftleft(F.col("low").cast("long"), 32) + F.col("high")  # one number, so that low and high stay together
    contexts = left.groupBy("rank", "context").agg(
        F.count("*").alias("times"), F.min("doc").alias("doc"), F.min_by(place, "doc").alias("place"),
    ).withColumns({"low": F.shiftright("place", 32), "high": F.col("place").bitwiseAND(0xFFFFFFFF)}).checkpoint()
    settled = left.join(contexts.filter("times > 1").select("rank", "context"), ["rank", "context"], "left_semi")

    mixed = contexts.groupBy("rank").agg(F.count("*").alias("contexts")).filter("contexts > 1").select("rank")
    opens = contexts.join(mixed, "rank", "left_semi").select(
        "doc", "low", "high", F.monotonically_increasing_id().alias("id")).checkpoint()
    total = opens.agg(F.sum(F.col("high") - F.col("low") + 1)).first()[0] or 0
    by_doc = opens.groupBy("doc").agg(F.collect_list(F.struct("id", "low", "high")).alias("opens")).checkpoint()
    dealt = _with_text(docs, by_doc, "opens", "inner").select("text", "opens").mapInArrow(
        _full_ranks(length, 1 + total * 16 // BUCKET_BYTES), "bucket long, ranks binary, places binary").checkpoint()
    fields = "id long, first int, last int"
    again = dealt.filter("bucket >= 0").groupBy("bucket").applyInArrow(_repeated, fields).unionByName(
        dealt.filter("bucket < 0").select("places").mapInArrow(_at_once, fields))
    edges = again.join(opens, "id").select(
        "doc", (F.col("low") + F.col("first")).cast("int").alias("low"),
        (F.col("low") + F.col("last")).cast("int").alias("high"))
    runs = "array<struct<start:int,end:int>>"
    spans = settled.select("doc", "low", "high").unionByName(edges).groupBy("doc").agg(
        F.collect_list(F.struct(F.col("low").alias("start"), (F.col("high") + length).alias("end"))).alias("spans")
    ).mapInArrow(_merge, f"doc long, removed {runs}").checkpoint()
    none = F.array().cast(runs)
    return _with_text(docs, spans, "removed", "left").select(
        "key", F.encode("text", "UTF-8").alias("text"), F.coalesce("removed", none).alias("removed")).mapInArrow(
        _cut, f"key {df.schema[key].dataType.simpleString()}, n_bytes long, removed {runs}, kept binary").withColumnRenamed("key", key)
