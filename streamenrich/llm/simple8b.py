"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many values share its other 60 bits.
Few values of a text are wide, so most words hold many. A value too wide to
share a word escapes into a word of its own. Values are coded in blocks of
``BLOCK``; a block starts a new word, and its offset lets whole arrays be
decoded at once, or one block alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``values`` (unsigned, below 2**60), and the first word of each block."""
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint64)
    padded.reshape(-1)[_cells(np.arange(len(values)))] = values
    narrowest = np.zeros(padded.shape, np.uint8)
    for width in WIDTHS[:-1]:
        narrowest += padded >= np.uint64(1 << int(width))
    choice = np.full((blocks, BLOCK), len(COUNTS) - 1, np.uint8)
    widest = {1: narrowest}  # of so many values from here on
    while 2 * (span := max(widest)) <= COUNTS[0]:
        longer = widest[span].copy()
        np.maximum(longer[:, :-span], widest[span][:, span:], out=longer[:, :-span])
        widest[2 * span] = longer
    for selector in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[selector])
        span = 1 << (count.bit_length() - 1)
        fits = np.maximum(widest[span][:, :BLOCK], widest[span][:, count - span : count - span + BLOCK]) <= selector
        choice[fits] = selector
    # All blocks step from word to word together.
    step = COUNTS[choice].reshape(-1)
    ends = np.minimum(np.arange(1, blocks + 1) * BLOCK, len(values))
    at, starts = np.arange(blocks) * BLOCK, []
    while len(at):
        starts.append(at)
        at = at + step[at]
        inside = at < ends
        at, ends = at[inside], ends[inside]
    starts = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    selectors = choice.reshape(-1)[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    flat = padded.reshape(-1)
    for selector in np.unique(selectors):
        chosen = np.flatnonzero(selectors == selector)
        cells = _cells(starts[chosen])
        for i in range(COUNTS[selector]):
            # Past a block's end the padding is zero.
            words[chosen] |= flat[cells + i] << np.uint64(i * int(WIDTHS[selector]))
    return words, np.searchsorted(starts, np.arange(blocks) * BLOCK).astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` values that :func:`pack` coded."""
    values = np.zeros((len(offsets), BLOCK + COUNTS[0]), np.uint64).reshape(-1)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    firsts = ends - COUNTS[selectors]
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    cells = firsts - firsts[offsets][block] + block * (BLOCK + COUNTS[0])
    for selector in np.unique(selectors):
        chosen = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        for i in range(COUNTS[selector]):
            values[cells[chosen] + i] = (words[chosen] >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    return values.reshape(-1, BLOCK + COUNTS[0])[:, :BLOCK].reshape(-1)[:length]


def _cells(positions: np.ndarray) -> np.ndarray:
    """Where values stand among blocks that are each followed by padding."""
    return positions + positions // BLOCK * COUNTS[0]
