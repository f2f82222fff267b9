"""Toxicity grades by cumulative-link ordinal regression on sparse features.

One weight per word or word stem is shared by all grades; rising thresholds
turn the weighted sum into the chance of each grade. The model is fitted on a
bounded sample of labelled documents and applied to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.textscan import LOWER, WORD, Fingerprints, blocks

#: Labelled documents fitted on, at most, for each of the two labels.
SAMPLE = 2500
#: Features kept for the fit: those that tell the labels apart best.
FEATURES = 4096
#: Word stems taken as features next to whole words, in bytes.
STEMS = (4, 6)
#: Shares of telling words at which a toxic example counts as grade 2 and 3.
GRADE_LIMITS = (0.01, 0.03)


@dataclass
class OrdinalModel:
    """Features in order with their weights, and the rising thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, sums: np.ndarray) -> np.ndarray:
        """The chance of each grade from 1 up or a higher one, a row each."""
        return _sigmoid(sums[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For whole words and each stem length: fingerprints, their documents,
    and each document's number of words."""
    low = LOWER[data]
    edge = np.zeros(len(low) + 1, bool)
    edge[offsets] = True
    inside = WORD[low]
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    doc = np.searchsorted(offsets, starts, side="right") - 1
    marks, n = Fingerprints(low), np.bincount(doc, minlength=len(offsets) - 1)
    yield marks.of(starts, ends), doc, n
    for stem in STEMS:
        longer = np.flatnonzero(ends - starts > stem)
        yield marks.of(starts[longer], starts[longer] + stem) + np.uint64(stem), doc[longer], n


def _level(count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A feature's value: how often per thousand words, on a log scale."""
    return np.log1p(1000 * count / np.maximum(words, 1))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in blocks(batch.column(1)):
            parts = list(_features(data, offsets))
            mark, doc = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            order = np.lexsort((mark, doc))
            mark, doc = mark[order], doc[order]
            fresh = np.flatnonzero(np.concatenate(([True], (mark[1:] != mark[:-1]) | (doc[1:] != doc[:-1])))[: len(doc)])
            count = np.diff(np.append(fresh, len(doc))).astype(np.uint32)
            ends = np.searchsorted(doc[fresh], np.arange(len(offsets)))
            spans = list(zip(ends, ends[1:], strict=False))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(offsets) - 1), pa.array(parts[0][2]),
                pa.array([mark[fresh[a:b]].tobytes() for a, b in spans], pa.binary()),
                pa.array([count[a:b].tobytes() for a, b in spans], pa.binary()),
            ], ["toxic", "words", "marks", "counts"])


def fit(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> OrdinalModel:
    """Fit the model on up to ``SAMPLE`` labelled documents of each label.

    The sample is chosen by a hash of the key, so it is the same every time.
    Labels only say whether a document is toxic. The grade of a toxic example
    follows from the share of its words that occur almost only in toxic ones.
    Without examples of both labels, nothing is graded as toxic.
    """
    known = labels.filter(F.col(toxic).isin(0, 1)).select(F.col(key).alias("_key"), F.col(toxic).alias("_toxic"))
    order = F.xxhash64("_key")
    chosen = known.filter("_toxic = 1").orderBy(order).limit(SAMPLE).unionByName(
        known.filter("_toxic = 0").orderBy(order).limit(SAMPLE))
    rows = (
        df.select(df[key].alias("_key"), df[text].alias("_text")).join(F.broadcast(chosen), "_key")
        .select(F.col("_toxic").cast("long"), "_text")
        .mapInArrow(_counts, "toxic long, words long, marks binary, counts binary").collect()
    )
    y = np.array([r["toxic"] for r in rows], np.int64)
    if not 0 < y.sum() < len(y):
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.array([40.0]))
    words = np.array([r["words"] for r in rows])
    marks = [np.frombuffer(r["marks"], np.uint64) for r in rows]
    row = np.repeat(np.arange(len(rows)), [len(m) for m in marks])
    features, column = np.unique(np.concatenate(marks), return_inverse=True)
    count = np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in rows]).astype(float)
    seen = np.bincount(column, minlength=len(features))
    guilty = np.bincount(column, y[row], minlength=len(features)) / y.sum()
    innocent = (seen - guilty * y.sum()) / (len(y) - y.sum())
    score = np.abs(guilty - innocent) / np.sqrt(guilty + innocent + 1 / len(y))
    kept = np.sort(np.argsort(-np.where(seen > 2, score, -1), kind="stable")[:FEATURES])
    place = np.full(len(features), -1)
    place[kept] = np.arange(len(kept))
    telling = (innocent[column] * 50 < guilty[column]) & (seen[column] > 2)
    share = np.bincount(row[telling], count[telling], minlength=len(y)) / np.maximum(words, 1)
    grade = y * (1 + (share[:, None] >= GRADE_LIMITS).sum(axis=1))
    grade = np.unique(grade, return_inverse=True)[1]  # grades without an example are left out
    used = place[column] >= 0
    row, column = row[used], place[column[used]]
    weights, thresholds = _descend(row, column, _level(count[used], words[row]), grade, len(kept))
    heavy = np.flatnonzero(weights)
    return OrdinalModel(features[kept][heavy], weights[heavy], thresholds)


def _descend(row: np.ndarray, column: np.ndarray, value: np.ndarray, grade: np.ndarray, width: int,
             rounds: int = 200, step: float = 0.3, penalty: float = 5e-4) -> tuple[np.ndarray, np.ndarray]:
    """Adaptive gradient steps on the cumulative-link likelihood, with weights
    pulled to zero so that few words carry the model."""
    n, top = len(grade), int(grade.max())
    weights, thresholds = np.zeros(width), np.arange(1.0, top + 1)
    past, past_t = np.full(width, 1e-8), np.full(top, 1e-8)
    index = np.arange(n)
    for _ in range(rounds):
        sums = np.bincount(row, value * weights[column], minlength=n)
        bounds = np.concatenate(([-np.inf], thresholds, [np.inf]))
        upper, lower = (1 / (1 + np.exp(-np.clip(bounds[grade + i] - sums, -40, 40))) for i in (1, 0))
        chance = np.maximum(upper - lower, 1e-12)
        slope = -np.bincount(column, value * (upper + lower - 1)[row], minlength=width) / n
        past += slope**2
        rate = step / np.sqrt(past)
        weights = weights - rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        pull = np.zeros((n, top + 2))
        pull[index, grade + 1] += upper * (1 - upper) / chance
        pull[index, grade] -= lower * (1 - lower) / chance
        slope_t = -pull[:, 1:-1].mean(axis=0)
        past_t += slope_t**2
        thresholds = np.maximum.accumulate(thresholds - step * slope_t / np.sqrt(past_t) + np.arange(top) * 1e-9)
    return weights, thresholds


def grade(df: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``severity``, the expected grade from 0 up, and ``toxic``, whether
    any grade above 0 is likelier than not.

    All columns of ``df`` are kept; columns with these two names are replaced.
    Null and empty texts have no words and get the grade of clean text.
    """
    kept = [c for c in df.columns if c not in ("severity", "toxic")]
    sent = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("severity double, toxic boolean")
    def score(texts: pa.Array) -> pa.Array:
        model = sent.value
        sums = np.zeros(len(texts))
        for first, offsets, data in blocks(texts):
            for mark, doc, words in _features(data, offsets):
                if not len(model.features):
                    continue
                place = np.minimum(np.searchsorted(model.features, mark), len(model.features) - 1)
                hit = model.features[place] == mark
                pairs, count = np.unique(doc[hit] * len(model.features) + place[hit], return_counts=True)
                doc, place = np.divmod(pairs, len(model.features))
                np.add.at(sums, first + doc, _level(count, words[doc]) * model.weights[place])
        chances = model.at_least(sums)
        return pa.StructArray.from_arrays([pa.array(chances.sum(axis=1)), pa.array(chances[:, 0] > 0.5)], ["severity", "toxic"])

    found = score(F.col(text))  # only the text goes to Python, not the whole row
    return df.select(*kept, found["severity"].alias("severity"), found["toxic"].alias("toxic"))
