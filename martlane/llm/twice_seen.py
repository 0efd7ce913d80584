"""Filters that tell what was seen more than once anywhere in a table.

Every task marks cells of a bit table: in ``once`` the cells it has met, in
``twice`` those it has met again. Tables merge exactly: a cell is met twice if
either side says so, or if both have met it. So a hash that occurs twice in
the corpus always has all its cells in the merged ``twice``; others seldom do.

The tables are sent in compressed parts, so what is shuffled grows with the
number of marked cells. The merged ``twice`` has at most MOST_BITS bits (32
MiB), whatever the size of the corpus; on larger corpora it lets more through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BITS = 1 << 19
MOST_BITS = 1 << 28
FLUSH = 4_000_000
SCHEMA = "part int, once binary, twice binary"
EMPTY = np.zeros(PART_BITS // 8, np.uint8)


def table_bits(expected: float) -> int:
    """A power of two of at least ``expected`` bits, within bounds."""
    bits = PART_BITS
    while bits < min(expected, MOST_BITS):
        bits *= 2
    return bits


def mixed(hashes: np.ndarray, row: int) -> np.ndarray:
    """A further hash of 64-bit hashes."""
    x = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (row + 1) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def cells(hashes: np.ndarray, bits: int, rows: int, shared: bool) -> np.ndarray:
    """The ``rows`` cells of each hash, anywhere in the table if it is ``shared``
    between rows (a Bloom filter), else each in its own part (a count-min sketch)."""
    width = bits if shared else bits // rows
    shift = np.uint64(64 - (width.bit_length() - 1))
    return np.stack([(mixed(hashes, r) >> shift) + np.uint64(0 if shared else r * width) for r in range(rows)])


def _bytes(marked: np.ndarray) -> bytes:
    own = np.zeros(PART_BITS, bool)
    own[marked] = True
    return pa.compress(np.packbits(own, bitorder="little").tobytes(), codec="zstd", asbytes=True)


def marked_parts(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The parts of a task's tables that have marks; both arrays are sorted cells."""
    for part in np.unique(once // np.uint64(PART_BITS)).tolist():
        low, high = np.uint64(part * PART_BITS), np.uint64((part + 1) * PART_BITS)
        own = [x[np.searchsorted(x, low) : np.searchsorted(x, high)] - low for x in (once, twice)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), *(pa.array([_bytes(x.astype(np.int64))], pa.binary()) for x in own)],
            ["part", "once", "twice"],
        )


def counted_cells(hashes: np.ndarray, bits: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells met, and cells met by two hashes or more, of a count-min sketch."""
    found, times = np.unique(cells(hashes, bits, rows, shared=False), return_counts=True)
    return found, found[times > 1]


def bloom_cells(hashes: np.ndarray, bits: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all hashes, and of those that occur twice or more."""
    found, times = np.unique(hashes, return_counts=True)
    return np.unique(cells(found, bits, rows, shared=True)), np.unique(cells(found[times > 1], bits, rows, shared=True))


def marks(
    hashes: Iterable[np.ndarray], mark: Callable[[np.ndarray, int, int], tuple[np.ndarray, np.ndarray]], bits: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Mark the hashes of one task, a bounded number at a time."""
    held, size = [], 0
    for some in hashes:
        held.append(some)
        size += len(some)
        if size > FLUSH:
            yield from marked_parts(*mark(np.concatenate(held), bits, rows))
            held, size = [], 0
    if size:
        yield from marked_parts(*mark(np.concatenate(held), bits, rows))


def seen_twice(parts: DataFrame, bits: int) -> Broadcast:
    """Merge the tasks' tables and broadcast ``twice`` (at most MOST_BITS bits)."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = (
                    np.frombuffer(pa.decompress(x, PART_BITS // 8, codec="zstd", asbytes=True), np.uint8) for x in packed
                )
                own, again = merged.get(part, (EMPTY, EMPTY))
                merged[part] = own | once, again | twice | own & once
        for part, (_, again) in merged.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([pa.compress(again.tobytes(), codec="zstd", asbytes=True)], pa.binary())],
                ["part", "twice"],
            )

    table = np.zeros(bits // 8, np.uint8)
    for row in parts.repartition(F.col("part")).mapInArrow(merge, "part int, twice binary").toLocalIterator():
        at = row.part * (PART_BITS // 8)
        table[at : at + PART_BITS // 8] = np.frombuffer(
            pa.decompress(bytes(row.twice), PART_BITS // 8, codec="zstd", asbytes=True), np.uint8
        )
    return parts.sparkSession.sparkContext.broadcast(table)


def suspected(table: np.ndarray, hashes: np.ndarray, rows: int, shared: bool) -> np.ndarray:
    """Whether each hash may have been seen twice; never false if it was."""
    at = cells(hashes, len(table) * 8, rows, shared)
    return ((table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
