"""Classes of near-duplicate documents, by weighted MinHash with darts.

A document is a weighted set: its runs of five words, weighted by how often
each occurs. Every unit of weight is a region at which darts are thrown in a
fixed random order that depends on the region alone. Each dart lands in one of
the signature's coordinates, and the earliest dart of each coordinate is kept.
Two documents agree in a coordinate with the probability of their weighted
Jaccard similarity. Documents that agree in all coordinates of a band are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.components import connected_components
from millwright.llm.textscan import blocks, mix, runs, words

WORDS = 5
SIMILARITY = 0.8
#: Pairs at a similarity of 0.8 share a band with a probability of 0.9999.
BANDS, ROWS = 32, 6
#: Regions are counted in this many slots (as a power of two) to tell rare ones.
SLOT_BITS = 20
#: Length of a text's map of regions, in 64-bit integers.
MAP_LONGS = 16
#: From how many groups of a crowded band's texts two each lead at first, before all do.
LEADING_GROUPS = 64
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STEP = np.uint64(0xD1B54A32D192ED03)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def regions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The units of weight of a block's documents and whose they are: the
    first occurrence of a run of words in a document, the second, and so on."""
    found, firsts, _ = words(data, offsets)
    shingle, _, doc = runs(found, firsts, WORDS)
    order = np.lexsort((shingle, doc))
    shingle, doc = shingle[order], doc[order]
    place = np.arange(len(doc))
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
    copy = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mix(shingle + copy.astype(np.uint64) * _STEP), doc


def signatures(region: np.ndarray, doc: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart in each of ``size`` coordinates, for ``n`` documents.

    Darts reach a region at exponential intervals. A document first looks at
    the time in which enough darts to fill all coordinates are expected, and
    longer only where a coordinate is still empty. Rows of documents without
    regions stay empty.
    """
    weight = np.bincount(doc, minlength=n)
    until = np.where(weight > 0, size * (np.log(size) + 3) / np.maximum(weight, 1), 0.0)
    earliest = np.full(n * size, _EMPTY)
    dart = mix(region + _STEP)
    time = _interval(dart)
    while True:
        live = np.flatnonzero(time < until[doc])
        while len(live):
            hit, when = dart[live], time[live]
            slot = doc[live] * size + ((hit >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            stamp = (when.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (hit & np.uint64(0xFFFFFFFF))
            np.minimum.at(earliest, slot, stamp)
            dart[live] = hit = mix(hit + _STEP)
            time[live] = when = when + _interval(hit)
            live = live[when < until[doc[live]]]
        short = (earliest.reshape(n, size) == _EMPTY).any(axis=1) & (weight > 0)
        if not short.any():
            return earliest.reshape(n, size)
        until[short] *= 1.5


def _interval(dart: np.ndarray) -> np.ndarray:
    return -np.log(((mix(dart) >> np.uint64(11)).astype(np.float64) + 1) / float(1 << 53))


def _bands(signature: np.ndarray) -> np.ndarray:
    cells = signature.reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), cells.shape[:2])
    for row in range(ROWS):
        key = mix(key + cells[:, :, row])
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys of each text; a text without words has none."""
    for batch in batches:
        for first, offsets, data in blocks(batch.column(1)):
            n = len(offsets) - 1
            region, doc = regions(data, offsets)
            keys = _bands(signatures(region, doc, n))
            full = np.bincount(doc, minlength=n) > 0
            ends = np.concatenate(([0], np.cumsum(full * BANDS))).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), batch.column(2).slice(first, n), bands], ["id", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's regions, sorted, as bytes."""
    for batch in batches:
        for first, offsets, data in blocks(batch.column(1)):
            n = len(offsets) - 1
            region, doc = regions(data, offsets)
            ends = np.searchsorted(doc, np.arange(n + 1))
            sets = [np.sort(region[a:b]).tobytes() for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(sets, pa.binary())], ["node", "regions"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose exact similarity reaches the limit."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3), strict=True):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
                keep.append(False)
                continue
            if len(y) < len(x):
                x, y = y, x
            shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            keep.append(shared >= SIMILARITY * (len(x) + len(y) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def text_digest(text: str):
    """A digest by which equal texts are found; a null text counts as empty."""
    return F.unhex(F.md5(F.encode(F.coalesce(text, F.lit("")), "UTF-8")))


def _pairs(met: DataFrame) -> DataFrame:
    """Each pair of a ``node`` and another ``leader`` once."""
    return met.filter("node != leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are alike, by their texts' regions."""
    a = sets.select(F.col("node").alias("a"), F.col("regions").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("regions").alias("of_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "of_a", "of_b").mapInArrow(_alike, "a long, b long")


def _slots(regions: np.ndarray) -> np.ndarray:
    return (regions >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many regions of all texts of a task fall into each slot."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for raw in batch.column(1):
            counts += np.bincount(_slots(np.frombuffer(raw.as_buffer(), np.uint64)), minlength=len(counts))
    slot = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(counts[slot])], ["slot", "n"])


def _spare(size: int, share: float) -> int:
    """How many regions must be looked at to find one of any ``share`` of them."""
    return size - int(np.ceil(share * size - 1e-9)) + 1


def _rare_regions(sets: DataFrame) -> DataFrame:
    """Each text's rarest regions as ``band``, ``node``, ``size``, ``left``, ``map``
    and ``short``. ``left`` counts the text's regions from this one on, in the order
    of rarity. The map has a bit for each place that a region of the text falls on.

    Two texts at the limit of similarity have so many regions in common that
    one of them is among the rarest of both, and ``short`` for the smaller text.
    Any order of all regions would do for that. In order of rarity, texts that
    share a template or a passage meet only if they share more than that. How
    rare a region is follows from a table of fixed size, whatever the corpus.
    """
    level = F.least(4 * F.log2(F.sum("n") + 1), F.lit(127)).cast("tinyint")  # one byte is enough for an order
    found = sets.mapInArrow(_frequencies, "slot int, n long").groupBy("slot").agg(level.alias("level")).toArrow()
    levels = np.zeros(1 << SLOT_BITS, np.int8)
    levels[found["slot"].to_numpy()] = found["level"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, sizes, maps = [], [], np.zeros((len(batch), 64 * MAP_LONGS), bool)
            for row, raw in enumerate(batch.column(1)):
                regions = np.frombuffer(raw.as_buffer(), np.uint64)
                maps[row, mix(regions) % np.uint64(64 * MAP_LONGS)] = True
                rare = np.lexsort((regions, levels[_slots(regions)]))[: _spare(len(regions), SIMILARITY)]
                firsts.append(regions[rare].view(np.int64))
                sizes.append(len(regions))
            ends = np.concatenate(([0], np.cumsum([len(x) for x in firsts]))).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *firsts])))
            # The smaller of two texts shares at least this part of its regions with the larger.
            short = [_spare(size, 2 * SIMILARITY / (1 + SIMILARITY)) for size in sizes]
            bits = pa.array(np.packbits(maps, axis=1).view(np.int64).reshape(-1))
            held = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bits) + 1, MAP_LONGS, dtype=np.int32)), bits)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(short, pa.int32()), bands, held],
                ["node", "size", "many", "bands", "map"])

    rows = sets.select("node", "regions").mapInArrow(rarest, "node long, size int, many int, bands array<long>, map array<long>")
    each = rows.select("node", "size", "many", "map", F.posexplode("bands").alias("place", "band"))
    return each.select("band", "node", "size", (F.col("size") - F.col("place")).alias("left"), "map", (F.col("place") < F.col("many")).alias("short"))


def _may_be_alike(a: Column, b: Column) -> Column:
    """False only for texts that can't reach the similarity if this is the rarest
    region they share: all others in common are ``left`` in both, and regions of one
    on places that the map of the other leaves empty are not in the other."""
    needed = SIMILARITY / (1 + SIMILARITY) * (a["size"] + b["size"])  # regions in common
    alone = lambda x, y: sum(F.bit_count(x["map"][i].bitwiseAND(F.bitwise_not(y["map"][i]))) for i in range(MAP_LONGS))
    enough = lambda x, y: x["size"] - alone(x, y) >= needed - 1e-6
    return (F.least(a["left"], b["left"]) >= needed - 1e-6) & enough(a, b) & enough(b, a)


def _undecided(rest: DataFrame, joined: DataFrame) -> DataFrame:
    """The rows of bands whose texts are still of several components, one of
    them at least ``short``."""
    found = rest.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = found.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max("short").alias("any"))
    return found.join(split.filter("least < most and any").select("band").checkpoint(), "band").checkpoint()


def _join_rest(rest: DataFrame, compared: DataFrame, sets: DataFrame, joined: DataFrame) -> DataFrame:
    """The components once all texts are compared that are of different ones
    and share a rare region, as far as their sizes and maps allow for the similarity.

    A leader is compared with all others in its band and is then done with it.
    Only texts for which the region is ``short`` need to lead. A few lead first,
    which mostly leaves a family of near copies in one component; then all lead
    that are still in bands of several. Every round costs the driver some fifty
    stages, whatever it finds, so there are no more than these two.
    """
    for everyone in (False, True):
        rest = _undecided(rest, joined)
        one = F.struct("node", "component", "size", "left", "map")
        leaders = rest.filter("short")
        if everyone:
            leaders = leaders.select("band", one.alias("leader"))
            turn = F.struct("size", "node") > F.struct("leader.size", "leader.node")  # of two leaders, the smaller one leads
        else:
            leaders = leaders.groupBy("band", F.pmod(F.xxhash64("node"), F.lit(LEADING_GROUPS)).alias("group")).agg(
                F.min(one).alias("low"), F.max(one).alias("high"))
            leaders = leaders.select("band", F.explode(F.array_distinct(F.array("low", "high"))).alias("leader")).checkpoint()
            turn = F.col("short") | (F.col("size") >= F.col("leader.size"))
        if leaders.isEmpty():
            return joined
        other = F.struct("size", "left", "map")
        met = rest.join(leaders, "band").filter(
            (F.col("component") != F.col("leader.component")) & turn & _may_be_alike(other, F.col("leader")))
        pairs = _pairs(met.select("node", F.col("leader.node").alias("leader"))).join(compared, ["a", "b"], "left_anti").checkpoint()
        compared = compared.unionByName(pairs)
        links = _links(pairs, sets).checkpoint()
        if not links.isEmpty():
            known = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
            joined = connected_components(known.unionByName(links), "a", "b")
        if not everyone:
            led = leaders.select("band", F.col("leader.node").alias("node"))
            rest = rest.drop("component").join(led, ["band", "node"], "left_anti")
    return joined


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query as soon as it is done.

    What later rounds need is checkpointed. Without this, the files of all
    rounds stay on disk until the driver happens to collect garbage.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def near_duplicate_classes(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document: ``key``, ``digest`` of its text,
    ``class_id`` (the smallest key of the class) and ``stays``, true for one
    row of each class.

    Documents are of one class if a chain of links at a similarity of 0.8 or
    more, or of equal texts, joins them. Equal texts take part as one. The
    texts that share a band are first compared with two leaders, so a group of
    n near copies costs 2n comparisons. Texts of bands that are then still of
    several classes are sorted anew by their rarest runs of words, and more
    leaders follow in two rounds, after which every two texts that may reach the
    limit are of one class or compared.
    Texts without words, empty and null ones included, are alike only if
    equal. Every row gets its own result, repeated rows and null keys too.
    """
    with _shuffles_freed(df.sparkSession):
        return _classes(df, key, text)


def _classes(df: DataFrame, key: str, text: str) -> DataFrame:
    docs = df.select(df[key].alias("id"), df[text].alias("text"))
    rows = docs.withColumn("digest", text_digest("text")).mapInArrow(
        _sketch, f"id {df.schema[key].dataType.simpleString()}, digest binary, bands array<long>")
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    texts = rows.groupBy("digest").agg(F.min("row").alias("node")).checkpoint()
    nodes = rows.join(texts.select("node"), rows["row"] == F.col("node"), "left_semi")
    cells = nodes.select(F.col("row").alias("node"), F.explode("bands").alias("band"))
    ends = cells.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n")).filter("n > 1").checkpoint()
    pairs = _pairs(cells.join(ends, "band").select("node", F.explode(F.array("low", "high")).alias("leader"))).checkpoint()
    wanted = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    held = docs.withColumn("digest", text_digest("text")).join(wanted, "digest").select("node", "text")
    sets = held.dropDuplicates(["node"]).mapInArrow(_sets, "node long, regions binary").checkpoint()
    joined = connected_components(_links(pairs, sets), "a", "b")
    rest = cells.join(ends.filter("n > 3"), "band").filter("node != low and node != high").select("band", "node", F.lit(True).alias("short"))
    crowded = _undecided(rest, joined).select("node").distinct()
    if not crowded.isEmpty():
        crowded = sets.join(crowded, "node", "left_semi").checkpoint()
        joined = _join_rest(_rare_regions(crowded), pairs, crowded, joined)
    member = (
        rows.select("row", "id", "digest").join(texts, "digest").join(joined, "node", "left")
        .select("row", "id", "digest", F.coalesce("component", "node").alias("component"))
    )
    named = member.groupBy("component").agg(F.min("id").alias("class_id"), F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")).checkpoint()
    return member.join(named, "component").select(
        F.col("id").alias(key), "digest", "class_id", (F.col("row") == F.col("first.row")).alias("stays"))


def keep_one(df: DataFrame, classes: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of ``df`` that stay: one of each class, with all columns."""
    stay = classes.filter("stays").select(F.col(key).alias("_key"), F.col("digest").alias("_digest"))
    rows = df.select(F.struct(*df.columns).alias("row"), df[key].alias("key"), text_digest(text).alias("text"))
    found = rows.join(stay, F.col("key").eqNullSafe(F.col("_key")) & (F.col("text") == F.col("_digest")))
    repeat = F.row_number().over(Window.partitionBy("_digest", "_key").orderBy("_digest"))
    return found.withColumn("repeat", repeat).filter("repeat = 1").select("row.*")
