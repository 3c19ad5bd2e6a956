"""Bring queries to an index that is cut into chunks, with one chunk in memory at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Answer = Callable[[pa.RecordBatch], pa.RecordBatch]


def ask_chunks(index: DataFrame, queries: DataFrame, chunks: int,
               open_chunk: Callable[[pa.Table], Answer], schema: str) -> DataFrame:
    """What each chunk of ``index`` answers to its ``queries``; both have an int column ``chunk``.

    Chunks are numbered from 0. A task gets the rows of one chunk first and opens them, then
    answers the chunk's queries batch by batch as they stream in. So its memory depends on the
    size of a chunk only, however many queries there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, answer = [], None
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            first = int(len(asks) - asks.sum())
            if first:
                held.append(batch.slice(0, first))
            if first < len(asks) and held:
                answer = answer or open_chunk(pa.Table.from_batches(held))
                yield answer(batch.slice(first))

    rows = index.withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return (rows.repartitionById(max(chunks, 1), "chunk").sortWithinPartitions("asks")
            .mapInArrow(run, schema))
