"""Toxicity scores from a linear classifier over character n-grams.

Each text is a set of hashed character n-grams. A feature's value is its naive Bayes
log-count ratio: how much commoner the n-gram is in toxic than in other training
texts. Logistic regression then weighs these values. Only a bounded sample of
labelled texts is needed to fit it; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.llm import text_arrays as T
from benefitlens.sources.tables import read_table

SIZES = (4, 5, 6)
FEATURE_BITS = 20
#: Largest number of training texts of each class; they are learnt from whole.
TEXTS_PER_CLASS = 1200
THRESHOLD = 0.3


def _lower_table() -> np.ndarray:
    """Each character of the basic plane in lower case, where that is one character."""
    points = np.arange(65536, dtype=np.uint32)
    for i in range(65536):
        low = chr(i).lower()
        if len(low) == 1:
            points[i] = ord(low)
    return points


_LOWER = _lower_table()


def _features(points: np.ndarray, offsets: np.ndarray,
              wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each wanted n-gram feature that a text has, once each."""
    points = np.where(points < 65536, _LOWER[np.minimum(points, 65535)], points)
    mixed = points * np.uint32(2654435761)
    mixed ^= mixed >> np.uint32(15)
    last = np.repeat(offsets[1:], np.diff(offsets))
    found = []
    for size in SIZES:
        n = len(points) - size + 1
        if n <= 0:
            continue
        codes = np.full(n, size, np.uint32)
        for i in range(size):
            codes *= np.uint32(0x01000193)
            codes += mixed[i:i + n]
        codes ^= codes >> np.uint32(16)
        codes *= np.uint32(0x85EBCA6B)
        codes >>= np.uint32(32 - FEATURE_BITS)
        at = np.flatnonzero(wanted[codes])
        at = at[at + size <= last[at]]
        doc = np.searchsorted(offsets, at, "right") - 1
        found.append(doc.astype(np.int64) << FEATURE_BITS | codes[at])
    pairs = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass
class ToxicityModel:
    """Weights by feature (0: not used) and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability, 0 to 1, that each text is toxic."""
        doc, feature = _features(*T.code_points(texts), self.weights != 0)
        sums = np.bincount(doc, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(sums + self.intercept, -30, 30)))


def fit(texts: list[str], toxic: list[int], toxic_share: float, ridge: float = 0.3,
        steps: int = 300) -> ToxicityModel:
    """Fit the classifier. ``toxic_share`` is the share of toxic rows among all labelled ones.

    With one class only, or no text, every score is that share (0 or 1 at the ends).
    """
    labels = np.array(toxic, bool)
    share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    n_features = 1 << FEATURE_BITS
    prior = float(np.log(share / (1 - share)))
    if labels.all() or not labels.any():
        return ToxicityModel(np.zeros(n_features, np.float32), prior)

    rows, columns = [], []
    every = np.ones(n_features, bool)
    for start in range(0, len(texts), 200):
        doc, feature = _features(*T.code_points(pa.array(texts[start:start + 200])), every)
        rows.append((doc + start).astype(np.int32))
        columns.append(feature.astype(np.int32))
    rows, columns = np.concatenate(rows), np.concatenate(columns)

    yes = np.bincount(columns[labels[rows]], minlength=n_features)
    no = np.bincount(columns[~labels[rows]], minlength=n_features)
    ratio = np.log((yes + 1) / (labels.sum() + 2)) - np.log((no + 1) / ((~labels).sum() + 2))
    # An n-gram seen a few times, or as often in either class, tells nothing.
    error = np.sqrt(1 / (yes + 1) + 1 / (no + 1))
    used = (yes + no >= 5) & (np.abs(ratio) > 3 * error)
    keep = used[columns]
    rows, columns = rows[keep], columns[keep]
    ids = np.cumsum(used) - 1
    columns, scale = ids[columns], ratio[used]

    # Logistic regression by accelerated gradient steps; both classes weigh the same.
    weight = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())
    values = scale[columns]
    coef = ahead = np.zeros(len(scale))
    bias = ahead_bias = 0.0
    norms = np.bincount(rows, values ** 2, minlength=len(labels)) + 1
    rate = 4 / (np.sum(weight * norms) * 4 + ridge / len(labels))
    for step in range(steps):
        margin = np.bincount(rows, values * ahead[columns], minlength=len(labels)) + ahead_bias
        slope = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        gradient = np.bincount(columns, values * slope[rows], minlength=len(scale))
        new = ahead - rate * (gradient + ridge / len(labels) * ahead)
        new_bias = ahead_bias - rate * slope.sum()
        pace = step / (step + 3)
        ahead, ahead_bias = new + pace * (new - coef), new_bias + pace * (new_bias - bias)
        coef, bias = new, new_bias
    weights = np.zeros(n_features, np.float32)
    weights[used] = coef * scale
    # Half of the way to the true share: to miss a toxic text is worse than to doubt a clean one.
    return ToxicityModel(weights, bias + prior / 2)


def train(documents: DataFrame, labels: DataFrame,
          texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit on documents (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``texts_per_class`` texts of each class are used, chosen by a hash of the id.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not counts:
        return fit([], [], 0.5)
    chosen = None
    for label in counts:
        part = marked.where(F.col("toxic") == label).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(texts_per_class)
        chosen = part if chosen is None else chosen.union(part)
    # The choice has at most 2 * texts_per_class rows.
    rows = documents.select("doc_id", "text").join(
        F.broadcast(chosen), "doc_id").where("text is not null").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"]))
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows],
               counts.get(1, 0) / sum(counts.values()))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity score of each row; a null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))],
                ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def toxicity_table(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document below ``base``, learnt from three of four folds of labels.

    Rows of the fourth fold are marked ``held_out``, so accuracy can be measured on them.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, base, "labels").where(~held_out)
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
