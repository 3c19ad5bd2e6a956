"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. Within a source each document is
expected target / source size times. The expected copies are summed in order, one
random offset is added, and a document is emitted once for each whole number that
its stretch of the sum crosses. Documents are ordered by size first, so the
copies spread evenly over short and long ones and their words meet the target. One long document
can still count for much in a small source, so each source takes that of a few
random offsets whose words come nearest.

The running sum needs no ordered pass over a whole source: rows are sorted over all
partitions, and only the row count of each partition and source is summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefitlens.llm.storage import store
from benefitlens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
OFFSETS = 32
N_WORDS = r"cast(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0) as long)"


def source_targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS,
                   most: float = MOST_COPIES) -> list[float]:
    """Words to take from each source, in the given order of sources.

    The weights repeat over the sources and share out the sum of all sizes. No
    target exceeds ``most`` times its source; what is over goes to the others by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    rest, still_open = float(sum(sizes)), list(range(len(sizes)))
    while still_open:
        unit = rest / sum(weight[i] for i in still_open)
        full = [i for i in still_open if weight[i] * unit > most * sizes[i]]
        for i in full or still_open:
            targets[i] = float(most * sizes[i]) if full else weight[i] * unit
            rest -= targets[i]
        if not full:
            break
        still_open = [i for i in still_open if i not in set(full)]
    return targets


def copies_to_take(documents: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most: float = MOST_COPIES, seed: int = 17) -> DataFrame:
    """``documents`` with size, source_size, target and copies for each row.

    Needs doc_id, source and text; all columns but text are kept as they are, and
    text only if ``documents`` has no size yet. Sources are ordered by code point, a null
    source is one of its own and comes last. A null or empty text has size 0. The
    same rows give the same copies on every run. The list of sources is held by the
    driver, one entry each.
    """
    sized = documents if "size" in documents.columns else documents.withColumn(
        "size", F.expr(N_WORDS))
    tie = F.xxhash64(F.col("doc_id"), F.lit(seed))
    order = [F.col("source").isNull(), F.col("source"), F.col("size"), tie, F.col("doc_id")]
    placed = store(sized.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()))

    # One row for each source in each partition.
    parts = (placed.groupBy("source", F.shiftright("_place", 33).alias("_part"))
             .agg(F.min("_place").alias("_first"), F.count("*").alias("_n"),
                  F.sum("size").alias("_words")))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))

    totals = sorted(((r["source"], r["words"]) for r in parts.groupBy("source").agg(
        F.sum("_words").alias("words")).collect()),
        key=lambda x: (x[0] is None, x[0] or ""))
    targets = source_targets([words for _, words in totals], weights, most)
    goals = documents.sparkSession.createDataFrame(
        [(s, w, t) for (s, w), t in zip(totals, targets, strict=True)],
        "_source string, source_size long, target double")
    parts = parts.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("_source"), "_part", "_first", "_before", "source_size", "target")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("_place") - F.col("_first") + F.col("_before")
    same = (F.shiftright("_place", 33) == F.col("_part")) & F.col("source").eqNullSafe(
        F.col("_source"))
    ranked = placed.join(F.broadcast(parts), same)

    def copies(offset: Column) -> Column:
        return F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)

    start = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(999_983)) / 1_000_000
    offsets = [F.pmod(start + i / OFFSETS, F.lit(1.0)) for i in range(OFFSETS)]
    missed = [F.struct(F.abs(F.sum(copies(o) * F.col("size")) - F.first("target")).alias("by"),
                       F.first(o).alias("offset")) for o in offsets]
    # One row for each source, like the list of targets.
    best = ranked.groupBy(F.col("source").alias("_of")).agg(F.least(*missed)["offset"].alias("_offset"))
    return (ranked.join(F.broadcast(best), F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("copies", copies(F.col("_offset")))
            .select(*sized.columns, "source_size", "target", "copies"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS,
                    most: float = MOST_COPIES, seed: int = 17) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as it is taken."""
    columns = documents.columns
    plain = documents.drop("size", "source_size", "target", "copies") if {
        "size", "source_size", "target", "copies"} & set(columns) else documents
    taken = copies_to_take(plain, weights, most, seed)
    return (taken.where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*plain.columns))


def source_mix_table(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document below ``base`` the mix takes."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", "source", F.expr(N_WORDS).alias("size"))
    return copies_to_take(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies")
