"""Approximate nearest neighbours by inner product, with a graph per shard.

Vectors are dealt into shards by a hash. Each shard gets a hierarchical
navigable small-world graph, stored as flat arrays: its vectors, and for every
layer the neighbours of each node. Blocks of queries walk a shard's graph
together, and the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.session import new_run_dir

SHARD_ROWS = 12_000
QUERY_BLOCK = 512
#: Links of a node in the upper layers; the lowest has twice as many.
LINKS = 16
#: Nearest nodes among which a node's links are chosen, and kept while searching.
CHOICE, BEAM = 48, 144
#: Nodes at which the search of the lowest layer begins. Groups of close vectors
#: may have no links between them there, but have in the layer above.
ENTRIES = 24


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", a, b)


def _nearest(points: np.ndarray, count: int) -> np.ndarray:
    """For each point the ``count`` others with the least distance, in order."""
    half = _products(points, points) / 2
    out = np.empty((len(points), count), np.int32)
    for start in range(0, len(points), 512):
        part = points[start : start + 512]
        far = half - part @ points.T
        far[np.arange(len(part)), start + np.arange(len(part))] = np.inf
        near = np.argpartition(far, count - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(far, near, axis=1), axis=1, kind="stable")
        out[start : start + len(part)] = np.take_along_axis(near, order, axis=1)
    return out


def _linked(points: np.ndarray, links: int) -> np.ndarray:
    """One layer's neighbours, -1 where there are fewer.

    A node links to a near one unless a chosen neighbour is nearer to it, so
    that links lead in all directions. Links are then made mutual.
    """
    n = len(points)
    if n < 2:
        return np.full((n, links), -1, np.int32)
    near = _nearest(points, min(CHOICE, n - 1))
    far = ((points[near] - points[:, None]) ** 2).sum(axis=2)
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        between = ((points[near[:, :i]] - points[near[:, i]][:, None]) ** 2).sum(axis=2)
        hidden = (chosen[:, :i] & (between < far[:, i : i + 1])).any(axis=1)
        chosen[:, i] = ~hidden & (chosen[:, :i].sum(axis=1) < links // 2 + 1)
    chosen[:, : min(3, near.shape[1])] = True
    a, i = np.nonzero(chosen)
    b, length = near[a, i], far[a, i]
    a, b, length = np.concatenate((a, b)), np.concatenate((b, a)), np.concatenate((length, length))
    _, once = np.unique(a.astype(np.int64) * n + b, return_index=True)
    a, b, length = a[once], b[once], length[once]
    order = np.lexsort((length, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    out = np.full((n, links), -1, np.int32)
    out[a[place < links], place[place < links]] = b[place < links]
    return out


class Graph:
    """A shard's graph. ``layers`` go from the lowest up; a layer's nodes are
    the first of the shard, a sixteenth of those in the layer below."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        # One more coordinate makes all vectors equally long, so that the
        # nearest by distance is the one with the largest inner product.
        norms = _products(vectors, vectors)
        self.points = np.column_stack((vectors, np.sqrt(np.maximum(norms.max() - norms, 0)))).astype(np.float32)
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > 2 * LINKS:
                sizes.append(sizes[-1] // LINKS)
            layers = [_linked(self.points[:size], LINKS * (2 if size == len(vectors) else 1)) for size in sizes]
        self.layers = layers

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """Nodes near each query, best first, -1 where fewer were found."""
        asked = np.column_stack((queries, np.zeros(len(queries)))).astype(np.float32)
        at = np.zeros(len(asked), np.int64)
        for links in self.layers[:1:-1]:
            best = _products(self.points[at], asked)
            moving = np.arange(len(asked))
            while len(moving):
                near = links[at[moving]]
                score = np.where(near >= 0, _products(self.points[near], asked[moving, None]), -np.inf)
                top = score.argmax(axis=1)
                score = score[np.arange(len(moving)), top]
                better = score > best[moving]
                moving, top, score, near = moving[better], top[better], score[better], near[better]
                at[moving], best[moving] = near[np.arange(len(moving)), top], score
        at = at[:, None]
        if len(self.layers) > 1:
            at = self._beam(asked, at, self.layers[1], ENTRIES)
        return self._beam(asked, at, self.layers[0], beam)

    def _beam(self, asked: np.ndarray, at: np.ndarray, links: np.ndarray, beam: int) -> np.ndarray:
        """Search one layer from the nodes ``at`` of each query (-1 for none)."""
        rows, many = np.arange(len(asked))[:, None], at.shape[1]
        found = np.full((len(asked), beam), -1, np.int64)
        score = np.full((len(asked), beam), -np.inf, np.float32)
        open_ = np.zeros((len(asked), beam), bool)
        seen = np.zeros((len(asked), len(links)), bool)
        found[:, :many], open_[:, :many] = at, at >= 0
        score[:, :many] = np.where(at >= 0, _products(self.points[at], asked[:, None]), -np.inf)
        seen[rows, np.where(at >= 0, at, at[:, :1])] = True
        while len(rows := np.flatnonzero(open_.any(axis=1))):
            pick = np.where(open_[rows], score[rows], -np.inf).argmax(axis=1)
            open_[rows, pick] = False
            near = links[found[rows, pick]]
            new = (near >= 0) & ~seen[rows[:, None], near]
            seen[rows[:, None], np.where(new, near, found[rows, pick][:, None])] = True
            value = np.where(new, _products(self.points[near], asked[rows, None]), -np.inf)
            all_found, all_score = np.hstack((found[rows], near)), np.hstack((score[rows], value))
            all_open = np.hstack((open_[rows], new))
            keep = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
            found[rows], score[rows], open_[rows] = (np.take_along_axis(x, keep, axis=1) for x in (all_found, all_score, all_open))
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(np.where(np.isfinite(score), found, -1), order, axis=1)


def _usable(count: int):
    """Rows with a usable vector, equal vectors of a batch as one with their
    ``count`` smallest ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same: dict[bytes, list[int]] = {}
            for key, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key is None or not values.is_valid or values.values.null_count:
                    continue
                vector = values.values.to_numpy().astype(np.float64) + 0.0  # no negative zero
                if np.isfinite(vector).all() and vector.any():
                    same.setdefault(vector.tobytes(), []).append(key)
            yield pa.RecordBatch.from_arrays([
                pa.array(list(same), pa.binary()), pa.array([sorted(ids)[:count] for ids in same.values()], pa.list_(pa.int64())),
            ], ["vector", "ids"])
    return run


def _build(table: pa.Table) -> pa.Table:
    """A shard's graph as one row of flat arrays."""
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(table.num_rows, -1)
    graph = Graph(vectors)
    ids = table["ids"].to_pylist()
    ends = np.cumsum([len(x) for x in ids])
    return pa.table({
        "shard": table["shard"][:1], "width": table["width"][:1], "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "layers": pa.array([[layer.tobytes() for layer in graph.layers]], pa.list_(pa.binary())),
        "ids": pa.array([np.concatenate(ids).astype(np.int64).tobytes()], pa.binary()), "ends": pa.array([ends.astype(np.int64).tobytes()], pa.binary()),
    })


def build_index(df: DataFrame, key: str, vector: str, keep: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Graphs over every usable vector, a row per shard, written once.

    Equal vectors are one node with their ``keep`` smallest ids, the only ones
    that a list of ``keep`` results can name. Vectors that are null, zero or
    hold a null or a value that isn't finite are left out, and so are rows
    with a null key. Vectors of another length have shards of their own.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).cast("long"), F.col(vector)).mapInArrow(_usable(keep), "vector binary, ids array<long>")
    smallest = F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, keep).alias("ids")
    nodes = rows.groupBy("vector", (F.spark_partition_id() % 256).alias("part")).agg(smallest).groupBy("vector").agg(smallest).checkpoint()
    shards = max(1, -(-nodes.count() // shard_rows))
    path = new_run_dir(spark, "neighbour_graphs")
    nodes.select("*", F.octet_length("vector").alias("width"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard")).groupBy(
        "width", "shard").applyInArrow(
        _build, "shard int, width int, vectors binary, layers array<binary>, ids binary, ends binary").write.parquet(path)
    return spark.read.parquet(path)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Queries of one width, up to ``QUERY_BLOCK`` at a time, as one row."""
    waiting: dict[int, list[tuple[int, bytes]]] = {}

    def row(width: int) -> pa.RecordBatch:
        ids, vectors = zip(*waiting.pop(width), strict=True)
        return pa.RecordBatch.from_arrays([
            pa.array([width], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
            pa.array([b"".join(vectors)], pa.binary())], ["width", "query_ids", "queries"])

    for batch in batches:
        for vector, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for key in ids:
                waiting.setdefault(len(vector), []).append((key, vector))
                if len(waiting[len(vector)]) == QUERY_BLOCK:
                    yield row(len(vector))
    for width in list(waiting):
        yield row(width)


def _answer(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, asked, queries, vectors, layers, ids, ends in zip(*batch.columns, strict=True):
                size = width.as_py() // 8
                asked, ids, ends = (np.frombuffer(x.as_buffer(), np.int64) for x in (asked, ids, ends))
                queries, vectors = (np.frombuffer(x.as_buffer(), np.float64).reshape(-1, size) for x in (queries, vectors))
                flat = [np.frombuffer(x, np.int32) for x in layers.as_py()]
                links = [x.reshape(-1, LINKS * (2 if i == 0 else 1)) for i, x in enumerate(flat)]
                found = Graph(vectors, links).search(queries, max(BEAM, 2 * count))
                query, place = np.nonzero(found >= 0)
                node = found[query, place]
                score = _products(queries[query], vectors[node])
                many = ends[node] - np.where(node > 0, ends[node - 1], 0)
                which = np.repeat(np.arange(len(node)), many)
                key = ids[ends[node][which] - many[which] + np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many)]
                query, score = query[which], score[which]
                other = key != asked[query]
                query, score, key = query[other], score[other], key[other]
                order = np.lexsort((key, -score, query))
                query, score, key = query[order], score[order], key[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[query[best]]), pa.array(key[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(df: DataFrame, queries: DataFrame, count: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` rows of ``df`` with the largest inner product with each
    row of ``queries``, its own key excepted.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, computed
    on the original vectors in double precision; equal scores go by the
    smaller id. Rows without a usable vector take no part on either side.
    """
    index = build_index(df, key, vector, count + 1)
    shards = index.agg(F.max("shard")).first()[0]
    asked = queries.select(F.col(key).cast("long"), F.col(vector)).mapInArrow(_usable(1 << 30), "vector binary, ids array<long>")
    asked = asked.repartition(max(1, queries.count() // (4 * QUERY_BLOCK))).mapInArrow(_blocks, "width int, query_ids binary, queries binary")
    pairs = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards or 0)))).join(index, ["width", "shard"])
    found = pairs.select("width", "query_ids", "queries", "vectors", "layers", "ids", "ends").mapInArrow(
        _answer(count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
