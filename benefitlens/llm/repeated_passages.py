"""Remove every passage of 200 bytes or more that stands anywhere else in a corpus.

The corpus goes into a family of suffix arrays. Each new batch is sorted into an array
of its own and scanned together with the existing ones for suffixes that begin alike.
In the same pass, arrays of about equal size are merged, so there are never more
than about log2(batches) of them.

An array does not hold every suffix. Of all 64-byte strings in a 200-byte window, the one
with the smallest hash is the window's anchor, and only suffixes at anchors are indexed: one in
about 70 bytes. Equal windows have equal anchors at the same place, so none is missed. Suffixes
are ordered by the hash of their first 64 bytes, which brings equal beginnings together just as
alphabetical order does.

An entry stands for all windows that share its anchor. If their joint bytes repeat as a
whole, all these windows do. Only where entries begin alike but differ further out, mostly at the
ends of a repeated passage, are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.llm import text_arrays as T
from benefitlens.llm.sorted_runs import shared_keys
from benefitlens.llm.storage import discard, store
from benefitlens.sources.tables import read_table

PASSAGE_BYTES = 200
ANCHOR_BYTES = 64
BATCHES = 2
KEYS = ("key", "whole", "owner", "start", "n")
ENTRY = "key long, whole long, owner long, start int, n int, batch int"


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.blocks(batches):
        data, offsets = T.utf8(batch.column("text"))
        if len(data) < PASSAGE_BYTES:
            continue
        hasher = T.SpanHasher(data)
        hashes = hasher.windows(ANCHOR_BYTES)
        anchor = T.smallest_in_windows(hashes, PASSAGE_BYTES - ANCHOR_BYTES + 1)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        start = np.flatnonzero(doc[:len(anchor)] == doc[PASSAGE_BYTES - 1:])
        if not len(start):
            continue
        anchor, doc = anchor[start], doc[start]
        new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
        low, high = start[new], start[np.append(new[1:], len(start)) - 1]
        owner = batch.column("owner").to_numpy()[doc[new]]
        yield pa.RecordBatch.from_arrays(
            [T.signed(hashes[anchor[new]]), T.signed(hasher(low, high + PASSAGE_BYTES)),
             pa.array(owner), pa.array((low - offsets[doc[new]]).astype(np.int32)),
             pa.array((high - low + 1).astype(np.int32)),
             pa.array((owner.view(np.uint64) % np.uint64(BATCHES)).astype(np.int32))],
            ["key", "whole", "owner", "start", "n", "batch"])


class SuffixArrays:
    """Sorted arrays of the batches added so far, the largest first."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, entries: DataFrame) -> DataFrame:
        """Add a batch. Returns the entries, old ones too, that begin like another one.

        Arrays of up to about its size are merged with the new one in the same pass that scans them.
        """
        size, merged = entries.count(), []
        while self.levels and self.levels[-1][0] < 2 * size:
            n, level = self.levels.pop()
            size += n
            merged.append(level)
        array = entries.select(*KEYS)
        for level in merged:
            array = array.union(level.select(*KEYS))
        array = store(shared_keys(array, "key", "owner", "start", mark=True), passing=True)
        found = array.where("shared").select(*KEYS)
        for _, level in self.levels:
            found = found.union(shared_keys(
                entries.select(*KEYS).union(level.select(*KEYS)), "key", "owner", "start"))
        found = store(found)
        for level in merged:
            discard(level)
        self.levels.append((size, array))
        return found

    def close(self) -> None:
        """Delete the arrays."""
        while self.levels:
            discard(self.levels.pop()[1])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.blocks(batches):
        data, offsets = T.utf8(batch.column("text"))
        hasher, owners, starts = T.SpanHasher(data), [], []
        for i, entries in enumerate(batch.column("entries").to_pylist()):
            for entry in entries:
                starts.append(np.arange(entry["start"], entry["start"] + entry["n"]) + offsets[i])
                owners.append(np.full(entry["n"], i))
        start, doc = np.concatenate(starts), np.concatenate(owners)
        yield pa.RecordBatch.from_arrays(
            [T.signed(hasher(start, start + PASSAGE_BYTES)),
             pa.array(batch.column("owner").to_numpy()[doc]),
             pa.array((start - offsets[doc]).astype(np.int32))], ["window", "owner", "start"])


def _owned(documents: DataFrame) -> DataFrame:
    return documents.withColumn("owner", F.xxhash64(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))))


def repeated_windows(documents: DataFrame) -> DataFrame:
    """owner and its list of (start, n): n windows from start on repeat. Needs doc_id and text."""
    docs = _owned(documents).select("owner", F.col("text").cast("string"))
    entries = store(docs.mapInArrow(_entries, ENTRY), partition_by="batch", passing=True)
    index, found = SuffixArrays(), None
    for batch in range(BATCHES):
        hits = index.add(entries.where(F.col("batch") == batch))
        found = hits if found is None else found.union(hits)
    index.close()
    discard(entries)
    found = found.dropDuplicates(["owner", "start"])

    # One entry for each different whole; those that stand more than once repeat altogether.
    wholes = store(found.groupBy("key", "whole").agg(
        F.min(F.struct("owner", "start", "n")).alias("first"), F.count("*").alias("times")))
    full = found.join(wholes.where("times > 1").select("whole").distinct(), "whole", "left_semi")
    mixed = wholes.groupBy("key").count().where("count > 1").select("key")
    unlike = wholes.join(mixed, "key", "left_semi").select("first.*").groupBy("owner").agg(
        F.collect_list(F.struct("start", "n")).alias("entries"))
    windows = store(shared_keys(docs.join(unlike, "owner").mapInArrow(
        _windows, "window long, owner long, start int"), "window", "owner", "start"))
    again = windows.groupBy("window").count().where("count > 1").select("window")
    single = windows.join(again, "window", "left_semi")

    # Rows that are equal in doc_id and text repeat each other.
    twins = docs.groupBy("owner").agg(F.count("*").alias("times"), F.max(
        F.octet_length("text")).alias("size")).where(f"times > 1 and size >= {PASSAGE_BYTES}")
    spans = (full.select("owner", "start", "n")
             .union(single.select("owner", "start", F.lit(1)))
             .union(twins.select("owner", F.lit(0), F.col("size") - PASSAGE_BYTES + 1)))
    return spans.groupBy("owner").agg(F.collect_set(F.struct("start", "n")).alias("spans"))


def _kept(data: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """What is left of ``data``, and the number of removed runs."""
    if not spans:
        return data, 0
    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, [s["start"] for s in spans], 1)
    np.add.at(depth, [s["start"] + s["n"] - 1 + PASSAGE_BYTES for s in spans], -1)
    gone = np.cumsum(depth[:-1]) > 0
    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text and more) without any repeated passage.

    Every occurrence goes, also in the same document; overlaps count, and passages are
    judged on the input. Adds n_bytes, n_removed, n_spans (removed runs) and kept_sha256 (of the
    remaining bytes). A character that is cut in half goes whole from ``text``. A null text counts
    as empty; repeated rows repeat each other.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    docs = documents.drop(*added, "owner", "spans").withColumn("text", F.col("text").cast("string"))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.blocks(batches):
            texts, rows = [], []
            for text, spans in zip(batch.column("text").to_pylist(),
                                   batch.column("spans").to_pylist(), strict=True):
                data = (text or "").encode()
                kept, runs = _kept(data, spans)
                texts.append(kept.decode(errors="ignore") if runs else text)
                rows.append((len(data), len(data) - len(kept), runs,
                             hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(c) for c in zip(*rows, strict=True))], [*names, *added])

    schema = docs.schema.add("n_bytes", "long").add("n_removed", "long").add(
        "n_spans", "long").add("kept_sha256", "string")
    return (_owned(docs).join(store(repeated_windows(docs)), "owner", "left")
            .select(*names, "spans").mapInArrow(run, schema))


def repeated_passages_table(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document below ``base`` repeats elsewhere, and a hash of the rest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return without_repeats(docs).drop("text")
