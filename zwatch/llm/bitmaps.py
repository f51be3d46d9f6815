"""Bitmaps of fixed size that tell tasks which of very many numbers may matter to them.

A bitmap misses no number that went in and may let a few others pass, so an
exact step must follow. The more numbers go in, the more others pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap (16 MB), and of the slices in which it is put together.
BITS, SLICE_BITS = 1 << 27, 1 << 20


def bitmap(numbers: DataFrame) -> np.ndarray:
    """A bitmap of the column ``number`` (0 or more); the slices are made by tasks and joined in the driver."""

    def join(key: tuple, table: pa.Table) -> pa.Table:
        flags = np.zeros(SLICE_BITS, np.uint8)
        flags[table["place"].to_numpy()] = 1
        return pa.table({"slice": [key[0].as_py()], "flags": [np.packbits(flags, bitorder="little").tobytes()]})

    bit = F.col("number") % BITS
    slices = (numbers.select(F.floor(bit / SLICE_BITS).alias("slice"), (bit % SLICE_BITS).alias("place")).distinct()
              .groupBy("slice").applyInArrow(join, "slice long, flags binary"))
    whole = np.zeros(BITS // 8, np.uint8)
    for row in slices.collect():
        whole[row.slice * SLICE_BITS // 8:][:SLICE_BITS // 8] = np.frombuffer(row.flags, np.uint8)
    return whole


def known(whole: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number may be in the bitmap."""
    bits = numbers.astype(np.uint64) % np.uint64(BITS)
    return (whole[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
