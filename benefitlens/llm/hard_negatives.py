"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Rows lie in an inverted multi-index. Both halves of a vector have a codebook of centres, and a pair of
centres is a cell. A query's inner product with a half is at most its product with the centre plus
its length times the radius around that centre. The sum of both bounds every score in a cell.

A query asks for the best rows in a window of scores. A bounded sample of rows tells which score its results
reach at least. A heap then walks the cells from the highest summed bound down and stops where
no cell can hold a better row, so results are exact. Only cells on that walk get the query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefitlens.llm.chunked_search import Answer, ask_chunks
from benefitlens.llm.storage import store
from benefitlens.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 10
#: Negatives score from 30 % to 90 % of their positive.
LOWEST, HIGHEST = 30, 90
#: Rows that centres and first scores are taken from, at most.
SAMPLE = 5000
#: Rows in a cell, about, and at most in a chunk of one.
CELL_ROWS = 2500
CHUNK_ROWS = 20_000
MOST_CENTRES = 64
#: Scores worked out at once.
BLOCK_SCORES = 4_000_000

_ASK = "anchor_id long, positive_id long, positive_score long, label long, other boolean, low double, high double"


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def whole_vectors(rows: DataFrame) -> DataFrame:
    """vec_id, label and vector, each component x as floor(256 * x), of the rows that take part.

    Rows with a null id or label go, and so do those with a null or empty vector or a null or
    non-finite component. Of rows with one vec_id, the smallest by label and vector stays.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                       & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long"), F.struct(
                F.col("label").cast("long").alias("label"),
                F.transform(value, lambda x: F.floor(x * 256).cast("double")).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def centres_of(rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` centres of ``rows`` by k-means, or fewer if fewer rows differ."""
    rng = np.random.default_rng(1)
    distinct = np.unique(rows, axis=0)
    centres = distinct[rng.choice(len(distinct), min(n, len(distinct)), replace=False)]
    for _ in range(10):
        near = nearest_centre(rows, centres)[0]
        for i in np.unique(near):
            centres[i] = rows[near == i].mean(0)
    return centres


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, and its distance."""
    near = np.argmax(rows @ centres.T - (centres ** 2).sum(1) / 2, axis=1)
    return near, np.linalg.norm(rows - centres[near], axis=1)


class Cells:
    """The cells of a multi-index, with what is needed to bound scores in them."""

    def __init__(self, codebooks: list[np.ndarray], radii: list[np.ndarray],
                 filled: dict[tuple[int, int], tuple[int, int]]):
        self.codebooks, self.radii, self.filled = codebooks, radii, filled

    def on_the_way(self, query: np.ndarray, low: float, high: float) -> Iterator[tuple[int, int]]:
        """First chunk and number of chunks of each cell that may hold scores from low to high."""
        halves = np.split(query, [self.codebooks[0].shape[1]])
        centre = [c @ h for c, h in zip(self.codebooks, halves, strict=True)]
        reach = [r * np.linalg.norm(h) for r, h in zip(self.radii, halves, strict=True)]
        slack = 1e-9 * (1 + sum(np.abs(c).max() + r.max() for c, r in zip(centre, reach, strict=True)))
        upper = [c + r for c, r in zip(centre, reach, strict=True)]
        order = [np.argsort(-u) for u in upper]
        heap = [(-upper[0][order[0][0]] - upper[1][order[1][0]], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if -bound + slack < low:
                return
            one, two = int(order[0][i]), int(order[1][j])
            least = centre[0][one] - reach[0][one] + centre[1][two] - reach[1][two]
            if (one, two) in self.filled and least - slack <= high:
                yield self.filled[one, two]
            # Each cell enters the heap once: down a column, and from its top cell to the next column.
            if j + 1 < len(order[1]):
                heapq.heappush(heap, (-upper[0][one] - upper[1][order[1][j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(order[0]):
                heapq.heappush(heap, (-upper[0][order[0][i + 1]] - upper[1][two], i + 1, 0))


def best_in_window(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, asks: pa.RecordBatch,
                   top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each ask, its ``top`` best rows of the wanted label in its window: ask, row and score."""
    found = []
    step = max(1, BLOCK_SCORES // max(1, len(ids)))
    for start in range(0, asks.num_rows, step):
        some = asks.slice(start, step)
        anchor, label, other, low, high = (
            some.column(c).to_numpy(zero_copy_only=False)[:, None]
            for c in ("anchor_id", "label", "other", "low", "high"))
        scores = matrix(some.column("vector")) @ rows.T
        fits = ((labels != label) == other) & (ids != anchor) & (scores >= low) & (scores <= high)
        scores[~fits] = -np.inf
        if len(ids) > top:
            fits &= scores >= np.partition(scores, -top, axis=1)[:, -top, None]
        ask, row = np.nonzero(fits)
        order = np.lexsort((ids[row], -scores[ask, row], ask))
        ask, row = ask[order], row[order]
        first = np.arange(len(ask)) - np.searchsorted(ask, ask) < top
        found.append((ask[first] + start, row[first], scores[ask[first], row[first]]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _open(top: int):
    def open_chunk(held: pa.Table) -> Answer:
        ids, labels = (held.column(c).to_numpy() for c in ("vec_id", "own_label"))
        rows = matrix(held.column("vector"))

        def answer(asks: pa.RecordBatch) -> pa.RecordBatch:
            ask, row, scores = best_in_window(ids, labels, rows, asks, top)
            kept = asks.select(["anchor_id", "positive_id", "positive_score"]).take(pa.array(ask))
            return pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(ids[row]), pa.array(labels[row]), pa.array(scores.astype(np.int64))],
                ["anchor_id", "positive_id", "positive_score", "vec_id", "own_label", "score"])

        return answer

    return open_chunk


class MultiIndex:
    """Rows (vec_id, label, vector) in cells, ready to be searched by windows of scores."""

    def __init__(self, rows: DataFrame):
        n = rows.count()
        sample = pa.Table.from_batches(
            rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().to_batches(),
            pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.float64()))]))
        self.sample = (sample.column("vec_id").to_numpy(), sample.column("label").to_numpy(),
                       matrix(sample.column("vector")) if n else np.zeros((0, 2)))
        half = self.sample[2].shape[1] // 2
        centres = int(np.clip(round((n / CELL_ROWS) ** 0.5), 1, MOST_CENTRES))
        books = [centres_of(part, centres) for part in np.split(self.sample[2], [half], axis=1)] if n else []

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    parts = np.split(matrix(batch.column("vector")), [half], axis=1)
                    near = [nearest_centre(p, b) for p, b in zip(parts, books, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, *(pa.array(c) for pair in near for c in pair)],
                        ["vec_id", "own_label", "vector", "one", "r1", "two", "r2"])

        placed = store(rows.mapInArrow(place, "vec_id long, own_label long, vector array<double>, "
                                              "one long, r1 double, two long, r2 double"))
        # At most MOST_CENTRES squared rows.
        cells = placed.groupBy("one", "two").agg(F.count("*"), F.max("r1"), F.max("r2")).orderBy(
            "one", "two").collect()
        radii, filled, self.chunks = [np.zeros(len(b)) for b in books], {}, 0
        for one, two, size, r1, r2 in cells:
            radii[0][one], radii[1][two] = max(radii[0][one], r1), max(radii[1][two], r2)
            filled[one, two] = self.chunks, -(-size // CHUNK_ROWS)
            self.chunks += filled[one, two][1]
        self.cells = Cells(books, radii, filled)
        where = rows.sparkSession.createDataFrame(
            [(*cell, *chunks) for cell, chunks in filled.items()], "one long, two long, first int, parts int")
        self.index = placed.join(where, ["one", "two"]).select(
            "vec_id", "own_label", "vector",
            (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int").alias("chunk"))

    def search(self, asks: DataFrame, top: int) -> DataFrame:
        """vec_id, own_label and score of the ``top`` best rows for each ask, with the ask's ids.

        An ask has a vector, and takes rows of its label, or of any ``other`` one, that score from low to high.
        """
        cells, sample = self.cells, self.sample

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                ask, _, scores = best_in_window(*sample, batch, top)
                low = batch.column("low").to_numpy().copy()
                last = np.flatnonzero(np.bincount(ask, minlength=len(low)) == top)
                low[last] = scores[np.searchsorted(ask, last, "right") - 1]  # Results reach this score.
                ways = [np.concatenate([[0][:0], *(np.arange(a, a + n) for a, n in
                                                   cells.on_the_way(query, least, high))]).astype(np.int32)
                        for query, least, high in zip(matrix(batch.column("vector")), low,
                                                      batch.column("high").to_numpy(), strict=True)]
                batch = batch.set_column(batch.schema.get_field_index("low"), "low", pa.array(low))
                sent = batch.take(pa.array(np.repeat(np.arange(len(low)), [len(w) for w in ways])))
                yield sent.append_column("chunk", pa.array(np.concatenate(ways)))

        sent = asks.mapInArrow(send, f"{_ASK}, vector array<double>, chunk int")
        found = ask_chunks(self.index, sent, self.chunks, _open(top),
                           "anchor_id long, positive_id long, positive_score long, vec_id long, "
                           "own_label long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Up to 10 hard negatives for each of the 5 nearest positives of each anchor.

    ``rows`` has vec_id, embedding and label; ``anchors`` holds the vec_id of some of them. Components count
    as floor(256 * x), and a score is the inner product with the anchor, a whole number that is exact
    below 2**53. Positives are the best other rows of the anchor's label. Negatives have another
    label and score from 30 % to 90 % of the positive. Ties go to the smaller vec_id.

    Rows with a null label, and those with a null, empty or non-finite vector, take no part. A repeated
    vec_id counts once. All vectors have one length. Without rows or anchors, the result is empty.
    """
    clean = store(whole_vectors(rows))
    index = MultiIndex(clean)
    none = F.lit(None).cast("long")
    asked = clean.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").select(
        F.col("vec_id").alias("anchor_id"), "label", "vector")
    any_score = [F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    positives = store(index.search(asked.select(
        "anchor_id", none.alias("positive_id"), none.alias("positive_score"), "label",
        F.lit(False).alias("other"), *any_score, "vector"), POSITIVES).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    windows = positives.where("positive_score >= 0").join(asked, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", "label", F.lit(True).alias("other"),
        F.expr(f"({LOWEST} * positive_score + 99) div 100").cast("double").alias("low"),
        F.expr(f"({HIGHEST} * positive_score) div 100").cast("double").alias("high"), "vector")
    return index.search(windows, NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives_table(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for each embedding below ``base`` whose vec_id is divisible by 100.

    Before that, rows whose vec_id is divisible by 7 move on to the next of the ten labels.
    """
    rows = read_table(spark, base, "embeddings").select("vec_id", "embedding", "label")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.withColumn("label", moved)
    return hard_negatives(rows, rows.where("vec_id % 100 = 0"))
