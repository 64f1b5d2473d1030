"""Whole-text helpers shared by the text operators: byte blocks, word and shingle hashes.

Texts arrive as Arrow string columns.  Everything here works on the column's own UTF-8
buffer with numpy, one block of whole texts at a time, so memory is bounded by the block size
or by the longest single text.  Words are runs of bytes other than space and ``\\t``..``\\r``,
with A-Z lower-cased; a word's hash is 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_CODE = mix((LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD1342543DE82EF95
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2^64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


class Block(NamedTuple):
    """Some whole texts of one Arrow column: rows first..last, their bytes, their bounds."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a block: hash, text index within the block, byte span; and words per text."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    count: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts of about ``limit`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[bounds[first]:bounds[last]],
                    bounds[first:last + 1] - bounds[first])
        first = last


def words(block: Block) -> Words:
    """Find and hash every word of a block."""
    n_texts, size = len(block.bounds) - 1, len(block.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(n_texts, np.int64))
    letter = ~IS_SPACE[block.data]
    edge = np.zeros(size + 1, bool)
    edge[block.bounds] = True
    before = np.zeros(size, bool)
    before[1:] = letter[:-1]
    start = np.flatnonzero(letter & (~before | edge[:-1]))
    after = np.zeros(size, bool)
    after[:-1] = letter[1:]
    end = np.flatnonzero(letter & (~after | edge[1:])) + 1
    up, down = powers(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_CODE[block.data] * up[:size], out=sums[1:])
    value = mix((sums[end] - sums[start]) * down[start])
    text = np.searchsorted(block.bounds, start, side="right") - 1
    return Words(value, text, start, end, np.bincount(text, minlength=n_texts))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words and the text each lies in, in text order.

    A text with fewer words gives its whole word sequence as one shingle; an empty text none.
    """
    n = len(found.hash)
    if not n:
        return found.hash, found.text
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([found.hash, np.zeros(width, np.uint64)])
    firsts = np.concatenate([[0], np.cumsum(found.count)])[:-1]
    place = np.arange(n) - firsts[found.text]
    left = found.count[found.text] - place
    keep = (left >= width) | (place == 0)
    value = np.zeros(n, np.uint64)
    for i in range(width):
        value += np.where(left > i, padded[i:n + i] * weights[i], np.uint64(i))
    return mix(value[keep]), found.text[keep]


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor
