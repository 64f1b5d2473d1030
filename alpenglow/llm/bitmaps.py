"""Bitmaps of fixed size that tell tasks which rows may matter, so that only those travel.

A set bit may belong to another id, so a join must still decide; a clear bit is certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_BITS = 24
PART_BITS = 8 * 4096
SLICE_ROWS = 1000


def collect_bitmap(rows: DataFrame, bit: Column, bits: int) -> np.ndarray:
    """Set the ``bit`` of every row in a bitmap of 2^bits bits, merged on the executors."""
    parts = (rows.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / PART_BITS).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit") % PART_BITS).alias("bits")).collect())
    out = np.zeros(((1 << bits) // PART_BITS, 4096), np.uint8)
    for row in parts:
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def has_bit(bitmap: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def id_bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << ID_BITS))


def id_bitmap(rows: DataFrame, column: str = "doc_id") -> np.ndarray:
    return collect_bitmap(rows, id_bit(column), ID_BITS)


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hand on batches in slices of a thousand rows, which bounds what a task holds at once."""
    for batch in batches:
        for low in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(low, SLICE_ROWS)
