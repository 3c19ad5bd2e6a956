"""Pack tokenized documents into training sequences by bounded-space best fit.

Documents are tokenized and closed with an end token. Only a document longer than a
sequence is cut. Pieces arrive longest first and each goes into the fullest open sequence
that has room. Open sequences are found through a bit set with one bit for each amount of
free space; their number is fixed, and the fullest closes when another must open.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.llm import text_arrays as T
from benefitlens.llm.storage import store
from benefitlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 20_000
END_TOKEN = 0
#: Pieces packed by one task. More pieces take more tasks, not longer ones.
PIECES_PER_TASK = 50_000
# The pattern that the byte-level vocabulary splits text with before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoders(folder: str):
    """The vocabulary in two libraries: the fast one, and the one that also knows special tokens."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={})
    return fast, Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> list[int]:
    """Token ids of ``text``; a special token written out in it becomes that token."""
    fast, full = _encoders(folder)
    if "<|" in text:
        return full.encode(text, add_special_tokens=False).ids
    return fast.encode_ordinary(text)


def cut(length: int, most: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Start and length of each piece: all of length ``most``, but for a shorter first one."""
    first = length % most or min(length, most)
    return [(0, first), *((start, most) for start in range(first, length, most))]


def best_fit(lengths: Iterable[int], size: int = SEQUENCE_TOKENS,
             most_open: int = OPEN_SEQUENCES) -> Iterator[tuple[int, int]]:
    """Sequence number and offset for each length, in the order given."""
    by_free: list[list[int]] = [[] for _ in range(size + 1)]
    bits = n_open = n_made = 0
    for length in lengths:
        fitting = bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = by_free[free].pop()
            if not by_free[free]:
                bits ^= 1 << free
            n_open -= 1
        else:
            free, sequence = size, n_made
            n_made += 1
        yield sequence, size - free
        if free > length:
            if n_open == most_open:
                fullest = (bits & -bits).bit_length() - 1
                if fullest > free - length:
                    continue
                by_free[fullest].pop()
                if not by_free[fullest]:
                    bits ^= 1 << fullest
                n_open -= 1
            by_free[free - length].append(sequence)
            bits |= 1 << (free - length)
            n_open += 1


def pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents (doc_id, text) and cut the long ones.

    Returns doc_id, piece, start, length and the CRC-32 of the piece's ids. A null or
    empty text is the end token alone. ``tokenizer_dir`` must hold the vocabulary on every
    machine; without it, the variable TOKENIZER_DIR names the folder there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        for batch in T.blocks(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").to_pylist(), strict=True):
                ids = np.array([*token_ids(text or "", folder), END_TOKEN], "<u4")
                rows += ((doc_id, i, start, n, zlib.crc32(ids[start:start + n]))
                         for i, (start, n) in enumerate(cut(len(ids))))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(),
                                                          pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every piece of every document: sequence_id and offset beside the piece's columns."""
    cut_up = store(pieces(documents, tokenizer_dir))
    tasks = -(-cut_up.count() // PIECES_PER_TASK) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def lengths():
            for batch in batches:
                waiting.append(batch)
                yield from batch.column("length").to_pylist()

        placed = best_fit(lengths())
        found = next(placed, None)
        while found:
            batch = waiting[0]
            places = [found]
            while len(places) < batch.num_rows:
                places.append(next(placed))
            waiting.pop(0)
            sequence, offset = np.array(places, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(base + sequence), pa.array(offset)],
                [*batch.schema.names, "sequence_id", "offset"])
            found = next(placed, None)

    longest_first = [F.desc("length"), F.xxhash64("doc_id", "piece"), "doc_id"]
    return cut_up.repartition(tasks).sortWithinPartitions(*longest_first).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, "
             "sequence_id long, offset long")


def packed_table(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document below ``base`` in training sequences of 2048 tokens."""
    return pack(read_table(spark, base, "documents"))
