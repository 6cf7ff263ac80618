"""Static binary-fuse filters: membership of 64-bit keys in about nine bits each.

Every key selects three slots in neighbouring segments; the bytes there add up
(exclusive or) to a short print of the key. A key outside the set passes with
probability 1/256. A filter is built once from a fixed set and never changed.
"""

from __future__ import annotations

import math

import numpy as np

HEAD = np.dtype([("seed", "<u8"), ("segments", "<u4"), ("segment", "<u4")])


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    mixed = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(33))


def _slots(keys: np.ndarray, head: np.void) -> tuple[np.ndarray, np.ndarray]:
    """Three slots (a row each) and the print of every key."""
    mixed, segment = _mix(keys, int(head["seed"])), int(head["segment"])
    inside = np.uint64(segment - 1)
    first = ((mixed >> np.uint64(32)) * np.uint64(int(head["segments"]) * segment)) >> np.uint64(32)
    second = (first + np.uint64(segment)) ^ ((mixed >> np.uint64(18)) & inside)
    third = (first + np.uint64(2 * segment)) ^ (mixed & inside)
    return np.stack([first, second, third]).astype(np.int64), (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of distinct unsigned 64-bit ``keys``."""
    count = max(len(keys), 2)
    segment = 1 << min(18, max(2, int(math.log(count) / math.log(3.33) + 2.25)))
    room = count * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(count))
    segments = max(1, math.ceil(room / segment) - 2)
    seed = 1
    while True:
        head = np.array((seed, segments, segment), HEAD)[()]
        slots, prints = _slots(keys, head)
        size = (segments + 2) * segment
        order = _peel(slots, size)
        if order is not None:
            break
        seed += 1
        segments += seed // 8  # a little more room if many seeds fail
    values = np.zeros(size, np.uint8)
    for found, own in reversed(order):
        # The own slot is still zero, so all three slots together give the other two.
        values[own] = prints[found] ^ np.bitwise_xor.reduce(values[slots[:, found]])
    return head.tobytes() + values.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Waves of keys that are alone in one of their slots once earlier waves are gone; None if some never are."""
    used = np.bincount(slots.reshape(-1), minlength=size)
    holder = np.zeros(size, np.int64)  # sum of the keys in a slot: the key itself when it is alone
    for row in slots:
        np.add.at(holder, row, np.arange(len(row)))
    waves, left = [], slots.shape[1]
    single = np.flatnonzero(used == 1)
    while left:
        found, at = np.unique(holder[single], return_index=True)
        if not len(found):
            return None
        waves.append((found, single[at]))
        left -= len(found)
        touched = slots[:, found]
        for row in touched:
            np.subtract.at(used, row, 1)
            np.subtract.at(holder, row, found)
        touched = np.unique(touched)
        single = touched[used[touched] == 1]
    return waves


def contains(fuse: bytes, keys: np.ndarray) -> np.ndarray:
    head = np.frombuffer(fuse, HEAD, 1)[0]
    slots, prints = _slots(keys, head)
    return np.bitwise_xor.reduce(np.frombuffer(fuse, np.uint8, offset=HEAD.itemsize)[slots]) == prints
