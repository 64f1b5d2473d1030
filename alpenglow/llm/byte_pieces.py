"""Anchored pieces: a compact cover of all fixed-length strings of a text.

The anchor of a 100-byte string is the smallest hash among its 32-byte substrings, so equal
strings have equal anchors wherever they stand.  Neighbouring strings mostly share their anchor;
a piece is a run of them, about 35 strings in 135 bytes, and stands for them all.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from alpenglow.llm.words import BYTE_CODE, Block, mix, powers

LENGTH = 100
SEED = 32
SPREAD = LENGTH - SEED + 1
EXACT_CODE = mix(BYTE_CODE + np.arange(256, dtype=np.uint64))


class Pieces(NamedTuple):
    """Pieces of a block: text index, byte offset in the block, string count, anchor, content.

    ``folded`` marks pieces that hold their anchor twice, so that a string may repeat inside.
    """

    text: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    folded: np.ndarray


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def pieces(block: Block) -> Pieces:
    """Cut every text of a block into pieces; texts under 100 bytes have none."""
    size = len(block.data)
    none = np.zeros(0, np.int64)
    if size < LENGTH:
        return Pieces(none, none, none, none.astype(np.uint64), none.astype(np.uint64),
                      none.astype(bool))
    up, down = powers(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(EXACT_CODE[block.data] * up[:size], out=sums[1:])
    seeds = mix((sums[SEED:] - sums[:-SEED]) * down[:size - SEED + 1])
    anchor = sliding_minimum(seeds, SPREAD)
    n = len(anchor)
    new = np.ones(n + 1, bool)
    new[1:n] = anchor[1:] != anchor[:-1]
    new[block.bounds[block.bounds < n]] = True
    inside = np.zeros(n + 1, np.int64)
    lengths = np.diff(block.bounds)
    low = block.bounds[:-1][lengths >= LENGTH]
    high = block.bounds[1:][lengths >= LENGTH] - LENGTH + 1
    inside[low] += 1
    np.subtract.at(inside, high, 1)
    new[high] = True
    start = np.flatnonzero(new[:n])
    count = np.diff(np.r_[start, n])
    valid = np.cumsum(inside)[start] > 0
    start, count = start[valid], count[valid]
    parts = -(-count // SPREAD)
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, count = np.repeat(start, parts), np.repeat(count, parts)
    start, count = start + place * SPREAD, np.minimum(SPREAD, count - place * SPREAD)
    end = start + count + LENGTH - 1
    content = mix((sums[end] - sums[start]) * down[start] + count.astype(np.uint64))
    text = np.searchsorted(block.bounds, start, side="right") - 1
    windows = np.lib.stride_tricks.sliding_window_view(seeds, SPREAD)
    last = start + count - 1
    folded = start + windows[start].argmin(axis=1) \
        != last + SPREAD - 1 - windows[last][:, ::-1].argmin(axis=1)
    return Pieces(text, start, count, mix(anchor[start]), content, folded)
