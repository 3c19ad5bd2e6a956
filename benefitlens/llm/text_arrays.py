"""Whole Arrow columns of text as NumPy arrays: bytes, characters, words, hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once. One longer text is a block of its own.
BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (and the last ends).

    A null counts as an empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts as numbers, and where each text starts."""
    column = pc.fill_null(column, "")
    lengths = pc.utf8_length(column).to_numpy(zero_copy_only=False)
    points = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), np.uint32)
    return points, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def word_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words, that is, are no ASCII white space."""
    return ~_SPACE[data]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``inside``; no run crosses an offset."""
    n = len(inside)
    edges = np.zeros(n + 1, bool)
    edges[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edges[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edges[1:n]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def owners(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of the text that each (ascending) position lies in."""
    counts = np.diff(np.searchsorted(positions, offsets, "left"))
    return np.repeat(np.arange(len(offsets) - 1), counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each offset to the next."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(which: str, base: int, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, 2 * len(_powers[which])), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps)
    return _powers[which][:n]


class SpanHasher:
    """64-bit hashes of any spans of a byte array, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        up = _power("up", _BASE, len(data) + 1)
        self._down = _power("down", pow(_BASE, -1, 2**64), len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts]
                   + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of every span of ``width`` bytes."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` neighbouring hashes, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(0xD1342543DE82EF95) + hashes[i:i + n]
    return mix(total)


def smallest_in_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash in each ``width`` neighbouring ones, the first if equal."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.int64)
    place = np.uint64(2**28 - 1)
    packed = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    packed[:n] = (hashes & ~place) | np.arange(n, dtype=np.uint64)
    rows = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n - width + 1], ahead[width - 1:n]) & place).astype(np.int64)


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the bigint column that Spark can hold."""
    return pa.array(values.view(np.int64))
