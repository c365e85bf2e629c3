"""Count-min sketches built in every partition and merged in rounds.

A sketch has a fixed number of cells that count to two, which is all it takes to tell what
may occur more than once. Hashes that share a cell add up, so a sketch says "repeated" too
often but never too seldom. Its size does not depend on the data: with many more hashes
than cells it rules out little, and what relies on it must stay right without its help.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An odd multiplier for each row of cells. They must not be small multiples of each other:
#: hashes that share a cell in one row would then mostly share one in the next.
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
ROWS = len(_FACTORS)
#: Bits of a cell's number in each row: 8 MB for a merged sketch.
CELL_BITS = 25
#: Cells that are merged together, and sketches that one task adds up in a round.
_TILE_BITS, _FAN_IN = 20, 16
_SCHEMA = "tile int, part int, once binary, more binary"


def cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of every 64-bit hash in one row."""
    return ((hashes * np.uint64(_FACTORS[row])) >> np.uint64(64 - bits)).astype(np.int64)


def merged(sketches: pa.Table) -> pa.Table:
    """The sum of sketches of one tile, as bits for cells with one entry at least and with two."""
    once = more = np.uint8(0)
    for a, b in zip(sketches["once"], sketches["more"]):
        a, b = (np.frombuffer(x.as_buffer(), np.uint8) for x in (a, b))
        once, more = once | a, more | b | (once & a)
    return pa.table({"tile": sketches["tile"][:1], "part": sketches["part"][:1], "once": [once.tobytes()], "more": [more.tobytes()]})


def maybe_repeated(rows: DataFrame, hashes_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                   bits: int = CELL_BITS) -> Callable[[np.ndarray], np.ndarray]:
    """A test for which hashes may occur more than once among all that ``hashes_of`` reads from ``rows``.

    Every task sketches its own partition. Two rounds add up sixteen neighbours each, a last one
    the rest. The merged sketch, ``ROWS * 2**bits`` bits, passes the driver and is broadcast.
    """
    tile = min(_TILE_BITS, bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((ROWS, 1 << bits), np.uint8)
        for hashes in hashes_of(batches):
            for row in range(ROWS):
                cell, seen = np.unique(cells(hashes, row, bits), return_counts=True)
                counts[row][cell] = np.minimum(counts[row][cell] + seen, 2)
        part = TaskContext.get().partitionId()
        for number, values in enumerate(counts.reshape(-1, 1 << tile)):
            if values.any():
                yield pa.RecordBatch.from_pydict({
                    "tile": pa.array([number], pa.int32()), "part": pa.array([part], pa.int32()),
                    "once": [np.packbits(values > 0).tobytes()], "more": [np.packbits(values > 1).tobytes()]})

    sketches = rows.mapInArrow(sketch, _SCHEMA)
    for _ in range(2):
        sketches = (sketches.withColumn("part", F.floor(F.col("part") / _FAN_IN).cast("int"))
                    .groupBy("tile", "part").applyInArrow(merged, _SCHEMA))
    table = np.zeros((ROWS << (bits - tile), max(1, (1 << tile) // 8)), np.uint8)
    for found in sketches.groupBy("tile").applyInArrow(merged, _SCHEMA).select("tile", "more").toLocalIterator():
        table[found["tile"]] = np.frombuffer(found["more"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(table.reshape(ROWS, -1))

    def test(hashes: np.ndarray) -> np.ndarray:
        held = np.ones(len(hashes), bool)
        for row, values in enumerate(shared.value):
            cell = cells(hashes, row, bits)
            held &= (values[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 > 0
        return held

    return test
