"""Approximate nearest neighbours by inner product, through a neighbour graph.

NN-descent starts from random neighbours and improves them in rounds: a neighbour of a
neighbour is likely a neighbour too. In each round every vector is sent to those it is linked
with, each vector compares all it received, and every vector keeps the best it was compared
with. Queries then walk the graph greedily, always on from the best vectors seen so far.

Vectors are dealt into segments of bounded size, each with a graph of its own that fits one task;
the answers from all segments are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefitlens.llm.storage import store
from benefitlens.sources.tables import read_table

NEIGHBOURS = 24
ROUNDS = 5
#: Vectors in a segment and queries answered by one task, about.
SEGMENT = 20_000
QUERIES = 1000
#: Vectors a query keeps in view, and of these goes on from in one step.
VIEW = 200
STEP = 16


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of rows that can be compared.

    Leaves out null, empty and zero vectors and those with a null or non-finite component.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), value.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray | pa.Array, kind=np.float32) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().astype(kind).reshape(len(lists), -1)


def _compare(table: pa.Table) -> pa.Table:
    """For each vector that one vector received, its best partners among the others."""
    table = table.combine_chunks()
    ids, new = table.column("vec_id").to_numpy(), table.column("new").to_numpy()
    values = _matrix(table.column("embedding"))
    scores = values @ values.T
    scores[ids[:, None] == ids[None, :]] = -np.inf
    scores[~(new[:, None] | new[None, :])] = -np.inf  # Both were here before.
    # Nothing below the worst neighbour that a vector has can improve its list.
    scores[scores <= table.column("worst").to_numpy()[:, None]] = -np.inf
    n = min(8, len(ids))
    best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    row = np.repeat(np.arange(len(ids)), n)
    column = best.ravel()
    found = scores[row, column]
    keep = found > -np.inf
    return pa.table({"vec_id": ids[row[keep]], "other": ids[column[keep]], "score": found[keep]})


def _best(edges: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("vec_id").orderBy(F.desc("score"), "other")
    return edges.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)


def _segment(column: str, segments: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(segments)).cast("int")


def build_graph(vectors: DataFrame, segments: int, neighbours: int = NEIGHBOURS,
                rounds: int = ROUNDS) -> DataFrame:
    """vec_id, other and score of the neighbours of each vector within its segment.

    ``vectors`` (vec_id, embedding) holds usable vectors only, with one row for each vec_id.
    """
    # At first, neighbours are the next ones in several random orders.
    edges = None
    ring = vectors.select("vec_id").withColumn("segment", _segment("vec_id", segments))
    for turn in range(8):
        key = F.xxhash64("vec_id", F.lit(turn))
        order = Window.partitionBy("segment", F.pmod(key, F.lit(64))).orderBy(key)
        step = ring.withColumn("other", F.lead("vec_id").over(order)).where("other is not null")
        edges = step if edges is None else edges.union(step)
    edges = store(edges.select("vec_id", "other", F.lit(-1e30).cast("float").alias("score"),
                               F.lit(True).alias("new")))
    short = store(vectors.select("vec_id", F.col("embedding").cast("array<float>")))
    for _ in range(rounds):
        worst = edges.groupBy("vec_id").agg(F.count("*").alias("n"), F.min("score").alias("low"))
        carried = short.join(worst, "vec_id", "left").select(
            F.col("vec_id"), "embedding", F.when(F.col("n") >= neighbours, F.col("low"))
            .otherwise(F.lit(-1e30).cast("float")).alias("worst"))
        back = edges.select(F.col("other").alias("vec_id"), F.col("vec_id").alias("other"),
                            "score", "new")
        # Of those that name a vector as neighbour, the best stand for all.
        links = (edges.select("vec_id", "other", "new").union(
            _best(back, neighbours).select("vec_id", "other", "new"))
            .groupBy("vec_id", "other").agg(F.max("new").alias("new")))
        links = links.union(short.select("vec_id", F.col("vec_id").alias("other"), F.lit(True)))
        met = (links.withColumnRenamed("vec_id", "at").withColumnRenamed("other", "vec_id")
               .join(carried, "vec_id"))
        found = met.groupBy("at").applyInArrow(_compare, "vec_id long, other long, score float")
        edges = store(_best(
            edges.select("vec_id", "other", "score", F.lit(False).alias("new")).where("score > -1e30")
            .union(found.withColumn("new", F.lit(True)))
            .groupBy("vec_id", "other").agg(F.max("score").alias("score"), F.min("new").alias("new")),
            neighbours).drop("place"))
    return edges.select("vec_id", "other", "score")


def walk(values: np.ndarray, links: np.ndarray, queries: np.ndarray, view: int = VIEW,
         step: int = STEP) -> np.ndarray:
    """Rows of ``values`` nearest to each query that a greedy walk along ``links`` finds, best first.

    ``links`` has the neighbours of each row, -1 where there are fewer.
    """
    n, rows = len(values), np.arange(len(queries))[:, None]
    view = min(view, n)
    start = np.unique(np.linspace(0, n - 1, max(view, n // 16)).astype(np.int64))
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True  # Stands for no neighbour.
    seen[:, start] = True
    scores = queries @ values[start].T
    order = np.argsort(-scores, axis=1)[:, :view]
    near, scores = start[order], scores[rows, order]
    done = np.zeros(near.shape, bool)
    while not done.all():
        order = np.argsort(done, axis=1, kind="stable")[:, :step]
        at = np.where(done[rows, order], n, near[rows, order])
        done[rows, order] = True
        new = links[at].reshape(len(queries), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        new[seen[rows, new]] = n
        seen[rows, new] = True
        found = np.einsum("qd,qnd->qn", queries, values[np.minimum(new, n - 1)])
        found[new == n] = -np.inf
        near, done = np.hstack([near, new]), np.hstack([done, new == n])
        scores = np.hstack([scores, found])
        order = np.argsort(-scores, axis=1, kind="stable")[:, :view]
        near, scores, done = near[rows, order], scores[rows, order], done[rows, order]
    near[np.isneginf(scores)] = n
    return near


def _search(top: int):
    def run(graph: pa.Table, queries: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()),
                            ("score", pa.float64())])
        if not graph.num_rows or not queries.num_rows:
            return schema.empty_table()
        graph = graph.sort_by("vec_id").combine_chunks()
        ids, exact = graph.column("vec_id").to_numpy(), _matrix(graph.column("embedding"), np.float64)
        lists = graph.column("others").combine_chunks()
        source = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        target = np.searchsorted(ids, lists.flatten().to_numpy())
        # Links lead both ways; a row's own neighbours come before those that name it.
        a, b = np.concatenate([source, target]), np.concatenate([target, source])
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        links = np.full((len(ids) + 1, 3 * NEIGHBOURS), len(ids))
        few = place < links.shape[1]
        links[a[few], place[few]] = b[few]

        query_ids = queries.column("query_id").to_numpy()
        asked = _matrix(queries.column("vector"), np.float64)
        found = []
        for low in range(0, len(query_ids), 100):
            some = asked[low:low + 100]
            near = walk(exact.astype(np.float32), links, some.astype(np.float32))
            for query, vector, rows in zip(query_ids[low:low + 100], some, near, strict=True):
                rows = rows[rows < len(ids)]
                rows = rows[ids[rows] != query]
                scores = exact[rows] @ vector
                best = np.lexsort((ids[rows], -scores))[:top]
                found.append((np.full(len(best), query), ids[rows][best], scores[best]))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], schema=schema)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``top`` nearest vectors found for each query.

    Both frames hold vec_id and embedding of one length; a query does not find its own vec_id.
    The score is the inner product in double precision; ties go to the smaller vec_id.
    Vectors that cannot be compared take no part, and repeated rows count once.
    """
    candidates = store(usable(vectors).dropDuplicates(["vec_id"]))
    n = candidates.count()
    segments = -(-n // SEGMENT) or 1
    asked = store(usable(queries).dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector")))
    parts = -(-asked.count() // QUERIES) or 1
    lists = build_graph(candidates, segments).groupBy("vec_id").agg(
        F.collect_list(F.struct("score", "other")).alias("o"))
    graph = candidates.join(lists, "vec_id", "left").select(
        "vec_id", "embedding",
        F.coalesce(F.expr("transform(reverse(array_sort(o)), x -> x.other)"),
                   F.expr("cast(array() as array<bigint>)")).alias("others"))
    graph = store(graph).withColumn("segment", _segment("vec_id", segments)).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.withColumn("part", _segment("query_id", parts)).withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))))
    found = graph.groupBy("segment", "part").cogroup(asked.groupBy("segment", "part")).applyInArrow(
        lambda a, b: _search(top)(a.drop_columns(["segment", "part"]), b),
        "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_table(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings to each one below ``base`` whose vec_id is divisible by 20."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
