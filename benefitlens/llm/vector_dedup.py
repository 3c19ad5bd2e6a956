"""Groups of nearly equal vectors, found with a neighbour graph that NN-descent refines.

Vectors so close to one centre that all of them must link form a ball; its centre stands for
them. However many near copies there are, they are a few balls, not a graph of all their pairs.

NN-descent links the centres. Its first neighbours stand close in a few orders by random planes. In
each round, every centre brings its neighbours together, compares them and tells each of them the best
it has met. A list that is full of links gets twice the room. Rounds go on until they find
hardly any new link and an audit, which compares a sample with all centres, finds none missing.

Last, members are compared with the balls that may hold links of theirs, in double precision. Most balls link
as a whole or not at all by their radius; only the rest are compared member by member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefitlens.llm.components import connected_components
from benefitlens.llm.hard_negatives import matrix
from benefitlens.llm.neighbour_graph import usable
from benefitlens.llm.storage import store
from benefitlens.sources.tables import read_table

COSINE = 0.9
#: Widest angle of a link. Vectors within half of it from a centre link with each other.
ANGLE = float(np.arccos(COSINE))
#: Neighbours in a list at first, and those that a meeting tells each of its centres about.
ROOM = 10
TOLD = 3
#: Orders that give the first neighbours, and centres compared with each other along them.
ORDERS = 6
BLOCK = 48
#: Rows of a bucket in which balls are looked for, about.
BUCKET = 16
#: A round ends the search when it adds less than this share of links, or rows to balls.
LITTLE = 0.01
#: Centres that an audit compares with all others, and links of theirs that must be known.
AUDITED = 500
RECALL = 0.98
#: Graph scores come from components in 8 bits; they may be off by this much.
ROUGH = 0.02

_FOUND = "vec_id long, other long, score float, touch boolean"


def _planes(turn: int, bits: int, width: int) -> np.ndarray:
    return np.random.default_rng(turn).normal(size=(width, bits))


def _sides(vectors: np.ndarray, turn: int, bits: int) -> np.ndarray:
    """On which sides of random planes each vector lies, as a number."""
    return (vectors @ _planes(turn, bits, vectors.shape[1]) > 0) @ (1 << np.arange(bits))


def _unit_rows(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("embedding"))
                vectors /= np.abs(vectors).max(1, keepdims=True)  # Squares of huge ones overflow.
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, vectors.size + 1, vectors.shape[1]), pa.int32()), vectors.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], ["vec_id", "unit"])

    return rows.mapInArrow(run, "vec_id long, unit array<double>")


def balls(units: DataFrame, n: int) -> DataFrame:
    """vec_id, unit, centre and angle (to the centre) of all ``n`` rows of ``units`` (vec_id, unit).

    In each turn, random planes deal rows into buckets. The first row of a bucket, a centre if there is
    one, takes in those that are close enough. A row alone is its own centre.
    """
    bits = max(1, round(np.log2(max(n, 1) / BUCKET)))
    pool = store(units.withColumn("leads", F.lit(False)))
    parts, turn, left = [], 0, n
    while left:
        def deal(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    key = _sides(matrix(batch.column("unit")), turn, bits)
                    yield batch.append_column("bucket", pa.array(key))

        dealt = pool.mapInArrow(deal, "vec_id long, unit array<double>, leads boolean, bucket long")
        first = F.struct(~F.col("leads"), F.xxhash64("vec_id"), "vec_id", "unit")
        firsts = dealt.groupBy("bucket").agg(F.min(first).alias("f")).select(
            "bucket", F.col("f.vec_id").alias("centre"), F.col("f.unit").alias("middle"))
        cosine = F.aggregate(F.zip_with("unit", "middle", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        near = store(dealt.join(firsts, "bucket").withColumn("angle", F.acos(F.least(cosine, F.lit(1.0))))
                     .withColumn("joins", ~F.col("leads") & (F.col("vec_id") != F.col("centre"))
                                 & (F.col("angle") <= ANGLE / 2 - 1e-6)))
        members = near.where("joins").select("vec_id", "unit", "centre", "angle")
        gained = members.count()
        parts.append(members)
        leading = members.select(F.col("centre").alias("vec_id")).distinct().withColumn("now", F.lit(True))
        pool = store(near.where("not joins").select("vec_id", "unit", "leads").join(leading, "vec_id", "left")
                     .select("vec_id", "unit", (F.col("leads") | F.col("now").isNotNull()).alias("leads")))
        turn, left = turn + 1, left - gained if gained > LITTLE * left else 0
    placed = pool.select("vec_id", "unit", F.col("vec_id").alias("centre"), F.lit(0.0).alias("angle"))
    for part in parts:
        placed = placed.union(part)
    return store(placed)


def _codes(column: pa.Array) -> np.ndarray:
    """Vectors from their components in 8 bits."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32) / 127


def _touch(scores: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether balls of these radii may hold a link, by the cosine of their centres."""
    return scores + ROUGH >= np.cos(np.minimum(ANGLE + one + other, np.pi))


def compare_lists(ids: np.ndarray, codes: np.ndarray, radii: np.ndarray, worst: np.ndarray,
                  sizes: np.ndarray) -> pa.RecordBatch:
    """Compare the centres of each list, and tell each of them which others are near.

    Lists follow each other, and ``sizes`` has their lengths. A centre hears of all others it may link with, and
    of the best few that beat the ``worst`` neighbour it has.
    """
    starts, found = np.cumsum(sizes) - sizes, []
    order = np.argsort(sizes, kind="stable")
    while len(order):
        # Lists of similar length at once, as long as their scores take little memory.
        longest = sizes[order]
        fits = np.arange(1, len(order) + 1) * longest.astype(np.int64) ** 2 <= 2_000_000
        some, order = np.split(order, [max(1, int(fits.sum()))])
        width = int(sizes[some].max())
        place = starts[some][:, None] + np.arange(width)
        real = np.arange(width) < sizes[some][:, None]
        place[~real] = 0
        vectors = codes[place]
        scores = vectors @ vectors.transpose(0, 2, 1)
        other = ids[place]
        alien = real[:, :, None] & real[:, None, :] & (other[:, :, None] != other[:, None, :])
        scores[~alien] = -2
        touch = alien & _touch(scores, radii[place][:, :, None], radii[place][:, None, :])
        keep = scores > worst[place][:, :, None]
        if width > TOLD:
            keep &= scores >= np.partition(scores, -TOLD, axis=2)[:, :, -TOLD, None]
        group, row, column = np.nonzero((keep & alien) | touch)
        found.append((other[group, row], other[group, column], scores[group, row, column],
                      touch[group, row, column]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.float32(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["vec_id", "other", "score", "touch"])


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sizes = np.diff(np.append(np.arange(0, batch.num_rows, BLOCK), batch.num_rows))
            yield compare_lists(batch.column("vec_id").to_numpy(), _codes(batch.column("code")),
                                batch.column("radius").to_numpy(), np.full(batch.num_rows, -2.0), sizes)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            lists = whole.column("met").slice(start, 1000)
            met = lists.flatten()
            ids, codes, radii, worst = (met.field(i) for i in range(4))
            yield compare_lists(ids.to_numpy(), _codes(codes), radii.to_numpy(), worst.to_numpy(),
                                lists.value_lengths().to_numpy())


def _merged(lists: DataFrame | None, found: DataFrame) -> DataFrame:
    """Neighbour lists (vec_id, near, room) with what was found, best first."""
    new = found.groupBy("vec_id").agg(F.collect_set(F.struct("score", "other", "touch")).alias("new"))
    if lists is None:
        both = new.select("vec_id", F.col("new").alias("near"), F.lit(ROOM).alias("room"))
    else:
        none = F.array().cast(lists.schema["near"].dataType)
        both = lists.join(new, "vec_id", "full").select(
            "vec_id", F.array_union(F.coalesce("near", none), F.coalesce("new", none)).alias("near"),
            F.coalesce("room", F.lit(ROOM)).alias("room"))
    # A list full of links gets room for all links it has heard of, and as much again.
    links = F.size(F.filter("near", lambda x: x.touch))
    return (both.withColumn("room", F.when(links >= F.col("room"), 2 * links).otherwise(F.col("room")))
            .select("vec_id", F.slice(F.sort_array("near", asc=False), 1, F.col("room")).alias("near"), "room"))


def neighbour_lists(centres: DataFrame, n: int) -> DataFrame:
    """vec_id and near (score, other, touch) of the ``n`` rows of ``centres`` (vec_id, unit, radius)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("unit"))
                codes = np.rint(vectors * 127).astype(np.int8)
                places = [_sides(vectors, 1000 + turn, 40) for turn in range(ORDERS)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([c.tobytes() for c in codes]), batch.column("radius"),
                     *(pa.array(p) for p in places)], ["vec_id", "code", "radius", *orders])

    orders = [f"order{turn}" for turn in range(ORDERS)]
    coded = store(centres.mapInArrow(
        encode, "vec_id long, code binary, radius double, " + ", ".join(f"{o} long" for o in orders)))
    found = None
    for place in orders:
        some = (coded.select("vec_id", "code", "radius", place).repartitionByRange(place, "vec_id")
                .sortWithinPartitions(place, "vec_id").drop(place).mapInArrow(_in_order, _FOUND))
        found = some if found is None else found.union(some)
    lists = store(_merged(None, found))
    known = lists.agg(F.sum(F.size(F.filter("near", lambda x: x.touch)))).first()[0] or 0
    while n > 1:
        worst = F.when(F.size("near") >= F.col("room"), F.element_at("near", -1).score).otherwise(F.lit(-2.0))
        carried = coded.select("vec_id", "code", "radius").join(
            lists.select("vec_id", worst.cast("double").alias("worst")), "vec_id", "left").withColumn(
                "worst", F.coalesce("worst", F.lit(-2.0)))
        ahead = lists.select("vec_id", "room", F.explode("near").alias("x")).select(
            F.col("vec_id").alias("at"), F.col("x.other").alias("vec_id"), "x.score", "room")
        # Of those that name a centre as neighbour, the best stand for all.
        best = Window.partitionBy("at").orderBy(F.desc("score"), "vec_id")
        back = ahead.select(F.col("vec_id").alias("at"), F.col("at").alias("vec_id"), "score").withColumn(
            "place", F.row_number().over(best)).where(F.col("place") <= ROOM)
        links = ahead.select("at", "vec_id").union(back.select("at", "vec_id")).union(
            coded.select(F.col("vec_id").alias("at"), "vec_id")).distinct()
        met = links.join(carried, "vec_id").groupBy("at").agg(
            F.collect_list(F.struct("vec_id", "code", "radius", "worst")).alias("met"))
        lists = store(_merged(lists, met.select("met").mapInArrow(_met, _FOUND)))
        now = lists.agg(F.sum(F.size(F.filter("near", lambda x: x.touch)))).first()[0] or 0
        if now - known <= LITTLE * known and audited_recall(coded, lists) >= RECALL:
            break
        known = now
    return lists


def audited_recall(coded: DataFrame, lists: DataFrame) -> float:
    """Share of the links of a sample of centres, found by comparing it with all, that ``lists`` has.

    Half of the sample is drawn from centres with links. It never has more than AUDITED rows.
    """
    order = F.xxhash64("vec_id")
    linked = lists.where(F.exists("near", lambda x: x.touch)).select("vec_id")
    ids = linked.orderBy(order).limit(AUDITED // 2).union(
        coded.select("vec_id").orderBy(order).limit(AUDITED // 2)).distinct()
    sample = coded.join(ids, "vec_id").select("vec_id", "code", "radius").toArrow().combine_chunks()
    if not sample.num_rows:
        return 1.0
    asked, codes, radii = (sample.column("vec_id").to_numpy(), _codes(sample.column("code")),
                           sample.column("radius").to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column("vec_id").to_numpy()
                touch = _touch(codes @ _codes(batch.column("code")).T, radii[:, None],
                               batch.column("radius").to_numpy()) & (asked[:, None] != own)
                one, other = np.nonzero(touch)
                yield pa.RecordBatch.from_arrays([pa.array(asked[one]), pa.array(own[other])],
                                                 ["vec_id", "other"])

    true = coded.select("vec_id", "code", "radius").mapInArrow(run, "vec_id long, other long")
    has = lists.select("vec_id", F.explode("near.other").alias("other"), F.lit(1).alias("has"))
    both = has.union(has.select("other", "vec_id", "has")).distinct()
    links, found = true.join(both, ["vec_id", "other"], "left").agg(F.count("*"), F.count("has")).first()
    return found / links if links else 1.0


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows of a ball each vector links with: all, none, or null where it takes a closer look."""
    for batch in batches:
        if batch.num_rows:
            cosine = np.einsum("ij,ij->i", matrix(batch.column("unit")), matrix(batch.column("middle")))
            angle, radius = np.arccos(np.clip(cosine, -1, 1)), batch.column("radius").to_numpy()
            alone = radius == 0
            whole = np.where(alone, cosine >= COSINE, angle + radius <= ANGLE - 1e-6)
            unclear = ~alone & ~whole & (angle - radius <= ANGLE + 1e-6)
            size = np.where(whole, batch.column("size").to_numpy(), 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "centre", "ball", "unit")), pa.array(size, mask=unclear)],
                ["vec_id", "centre", "ball", "unit", "links"])


def near_copies(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for each vec_id of ``vectors`` (vec_id, embedding).

    Two vectors link when their cosine is 0.9 or more. component_id is the smallest vec_id that links lead
    to, and that row is kept. Null, empty and zero vectors and those with a null or non-finite
    component link with nothing. Of repeated vec_ids the smallest vector counts; rows without
    one are left out. All vectors have one length.
    """
    units = store(_unit_rows(usable(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))))
    members = balls(units, units.count())
    shape = members.groupBy("centre").agg(F.max("angle").alias("radius"), F.count("*").alias("size"))
    centres = store(members.where("vec_id = centre").select("centre", "unit").join(shape, "centre"))
    lists = neighbour_lists(centres.select(F.col("centre").alias("vec_id"), "unit", "radius"), centres.count())

    pairs = lists.select("vec_id", F.explode("near").alias("x")).where("x.touch").select(
        F.col("vec_id").alias("centre"), F.col("x.other").alias("ball"))
    pairs = store(pairs.union(pairs.select("ball", "centre")).distinct())
    counted = store(pairs.join(members.select("vec_id", "unit", "centre"), "centre").join(
        centres.select(F.col("centre").alias("ball"), F.col("unit").alias("middle"), "radius", "size"), "ball")
        .mapInArrow(_counted, "vec_id long, centre long, ball long, unit array<double>, links long"))
    # A member counts here as a ball of its own.
    closer = counted.where("links is null").drop("links").join(members.select(
        F.col("centre").alias("ball"), F.col("unit").alias("middle"), F.lit(0.0).alias("radius"),
        F.lit(1).cast("long").alias("size")), "ball").mapInArrow(
            _counted, "vec_id long, centre long, ball long, unit array<double>, links long")
    links = store(counted.union(closer).where("links > 0").groupBy("vec_id", "centre", "ball").agg(
        F.sum("links").alias("links")))

    groups = connected_components(links.select(F.col("centre").alias("a"), F.col("ball").alias("b")).distinct())
    outside = links.groupBy("vec_id").agg(F.sum("links").alias("outside"))
    placed = (members.select("vec_id", "centre").join(shape.select("centre", "size"), "centre")
              .join(groups.withColumnRenamed("node", "centre"), "centre", "left")
              .join(outside, "vec_id", "left")
              .select("vec_id", F.coalesce("component", "centre").alias("component"),
                      (F.col("size") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links")))
    placed = store(placed)
    names = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = placed.join(names, "component").select("vec_id", "n_links", "component_id")
    every = vectors.select(F.col("vec_id").cast("long")).where("vec_id is not null").distinct()
    return every.join(named, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def near_copies_table(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each embedding below ``base`` belongs to, whatever its label."""
    return near_copies(read_table(spark, base, "embeddings").select("vec_id", "embedding"))
