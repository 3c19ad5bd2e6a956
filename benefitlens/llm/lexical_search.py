"""Ranked search for the words of a query, through an index by document length.

A document's length only counts through its normaliser m, so documents of equal m form a stratum. In
a stratum, what a term adds to a score depends on its number of occurrences alone: it is worked
out once for each such number, and postings are sorted by it. The highest one of each term gives a
bound for all documents of the stratum. A query visits strata from the highest bound down
and stops as soon as no other stratum can reach its results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefitlens.llm import text_arrays as T
from benefitlens.llm.chunked_search import Answer, ask_chunks
from benefitlens.llm.storage import discard, store
from benefitlens.sources.tables import read_table

TOP = 10
#: Postings in a chunk of the index, about.
CHUNK_POSTINGS = 1_000_000
#: Up to so many distinct query terms, other terms are left out of the index. With more, all are kept.
FEW_TERMS = 1_000_000

_TERM = np.zeros(256, bool)  # ASCII digits and letters, and all bytes of other characters.
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def count_terms(rows: DataFrame, key: str, only: np.ndarray | None = None) -> DataFrame:
    """``key``, n (terms of the text), and its distinct terms with their counts.

    Terms are runs of anything but ASCII punctuation, blanks and control characters, with A-Z in
    lower case, and stand here as 64-bit hashes. ``only`` (sorted) limits which are listed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.blocks(batches):
            data, offsets = T.utf8(batch.column("text"))
            data = T.lower_case(data)
            starts, ends = T.spans(_TERM[data], offsets)
            terms = T.SpanHasher(data)(starts, ends).view(np.int64)
            owner = T.owners(starts, offsets)
            n = np.bincount(owner, minlength=batch.num_rows)
            if only is not None:
                known = only[np.minimum(np.searchsorted(only, terms), len(only) - 1)] == terms \
                    if len(only) else np.zeros(len(terms), bool)
                terms, owner = terms[known], owner[known]
            order = np.lexsort((terms, owner))
            terms, owner = terms[order], owner[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            counts = np.diff(np.append(first, len(terms)))
            lists = pa.array(np.searchsorted(owner[first], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(n), pa.ListArray.from_arrays(lists, pa.array(terms[first])),
                 pa.ListArray.from_arrays(lists, pa.array(counts, pa.int32()))],
                [key, "n", "terms", "counts"])

    return rows.select(F.col(key).cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"{key} long, n long, terms array<long>, counts array<int>")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Strata:
    """Documents of one chunk, by equal normaliser m."""

    def __init__(self, held: pa.Table):
        held = held.combine_chunks()
        self.ids = held.column("doc_id").to_numpy()
        values, stratum = np.unique(held.column("m").to_numpy(), return_inverse=True)
        lists = held.column("terms").combine_chunks()
        doc = np.repeat(np.arange(len(self.ids)), lists.value_lengths().to_numpy())
        term, tf = lists.flatten().to_numpy(), held.column("counts").combine_chunks().flatten().to_numpy()
        order = np.lexsort((-tf, stratum[doc], term))
        self.doc, term, tf = doc[order], term[order], tf[order].astype(np.int64)
        where = stratum[self.doc]
        kinds, kind = np.unique(where << 32 | tf, return_inverse=True)
        often = kinds & (2**32 - 1)
        impact = 1_000_000_000 * often // (1000 * often + 8 * values[kinds >> 32])
        self.impact = impact[kind].astype(np.float64)
        # A run holds the postings of one term in one stratum, the highest impact first.
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (where[1:] != where[:-1])
        self.start = np.flatnonzero(new)
        self.end = np.append(self.start[1:], len(term))
        self.stratum = where[self.start]
        self.terms, first = np.unique(term[self.start], return_index=True)
        self.runs = np.append(first, len(self.start))
        self.n_strata = len(values)

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the ``top`` highest scores and these scores; ties go to smaller ids."""
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        at = at[known]
        runs = _ranges(self.runs[at], self.runs[at + 1])
        weight = np.repeat(weights[known], self.runs[at + 1] - self.runs[at]).astype(np.float64)
        bounds = np.bincount(self.stratum[runs], weight * self.impact[self.start[runs]],
                             minlength=self.n_strata)
        order = np.argsort(-bounds)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, 8
        while done < len(order) and bounds[order[done]] > 0 and (
                len(ids) < top or bounds[order[done]] >= scores[-1]):
            visited = (place[self.stratum[runs]] >= done) & (place[self.stratum[runs]] < done + step)
            some = runs[visited]
            postings = _ranges(self.start[some], self.end[some])
            each = np.repeat(weight[visited], self.end[some] - self.start[some])
            total = np.bincount(self.doc[postings], each * self.impact[postings])
            found = np.flatnonzero(total)
            ids, scores = np.append(ids, self.ids[found]), np.append(scores, total[found])
            first = np.lexsort((ids, -scores))[:top]
            ids, scores = ids[first], scores[first]
            done, step = done + step, 2 * step
        return ids, scores.astype(np.int64)


def _open(top: int):
    def open_chunk(held: pa.Table) -> Answer:
        strata = Strata(held)

        def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [strata.best(np.array(t, np.int64), np.array(w, np.int64), top) for t, w in
                     zip(batch.column("terms").to_pylist(), batch.column("weights").to_pylist(),
                         strict=True)]
            items = np.repeat(batch.column("item_id").to_numpy(), [len(ids) for ids, _ in found])
            return pa.RecordBatch.from_arrays(
                [pa.array(items), *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))],
                ["item_id", "doc_id", "score"])

        return answer

    return open_chunk


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents for each item.

    ``documents`` has doc_id and text, ``items`` item_id and text. Rare terms weigh more, and occurrences
    count less the more there are and the longer the document is. Documents that share no
    term with an item are no result for it; equal scores go by doc_id.

    Null and empty texts have no terms and never appear. Every row of ``documents`` counts as a
    document, repeated ones too, but rows without doc_id are left out, as are items without item_id.
    Repeated items count once; different texts of one item_id make one query.
    """
    asked = store(count_terms(items.select("item_id", "text").where("item_id is not null").distinct(),
                              "item_id"), passing=True)
    terms = asked.select("item_id", F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy(
        "item_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times"))
    vocabulary = terms.select("term").distinct()
    only = vocabulary.limit(FEW_TERMS + 1).toPandas()["term"].to_numpy(np.int64)
    only = np.sort(only) if len(only) <= FEW_TERMS else None

    index = store(count_terms(documents.where("doc_id is not null"), "doc_id", only).where("n > 0"))
    docs, length, postings = index.agg(
        F.count("*"), F.sum("n"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    chunks = -(-postings // CHUNK_POSTINGS) or 1
    spread = index.select(
        "doc_id", F.expr(f"25 + (75 * n * {docs}L) div {length or 1}L").alias("m"), "terms", "counts",
        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"))
    held_by = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * docs + 2) / (2.0 * F.col("df") + 1))) * F.col("times")
    queries = store(terms.join(held_by, "term").withColumn("weight", weight.cast("long"))
                    .where("weight > 0").groupBy("item_id")
                    .agg(F.collect_list(F.struct("term", "weight")).alias("t"))
                    .select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")))
    discard(asked)
    found = ask_chunks(spread, queries.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))),
                       chunks, _open(top), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def search_table(spark: SparkSession, base: str) -> DataFrame:
    """The 10 documents below ``base`` that match each benchmark item best."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
