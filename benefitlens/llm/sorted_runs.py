"""Find rows that share a key, without gathering the rows of any key in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def shared_keys(rows: DataFrame, key: str, *spread: str, mark: bool = False) -> DataFrame:
    """Rows whose ``key`` (a bigint) stands more than once, and a few others.

    Rows are sorted over all partitions by the key and then by ``spread``, so a frequent key goes
    on over several partitions. Its rows are found by looking at neighbours. The first and last
    key of a partition may go on in the next one, so their rows are always returned.

    With ``mark``, all rows come back, sorted, and the column ``shared`` tells which ones are meant.
    """
    def chosen(table: pa.Table, keep: np.ndarray) -> list[pa.RecordBatch]:
        flags = pa.array(keep)
        table = table.append_column("shared", flags) if mark else table.filter(flags)
        return table.to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_kept, first_key = None, True, None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            values = table.column(key).to_numpy()
            if first_key is None:
                first_key = values[0]
            same = values[1:] == values[:-1]
            keep = values == first_key
            keep[0] |= held is not None and held_kept
            keep[1:] |= same
            keep[:-1] |= same
            last = len(values) - 1
            held, held_kept = table.slice(last).combine_chunks().to_batches()[0], bool(keep[last])
            yield from chosen(table.slice(0, last), keep[:last])
        if held is not None:
            yield from chosen(pa.Table.from_batches([held]), np.array([True]))

    schema = rows.select("*").schema
    return (rows.repartitionByRange(key, *spread).sortWithinPartitions(key)
            .mapInArrow(run, schema.add("shared", "boolean") if mark else schema))
