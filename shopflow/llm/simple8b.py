"""Simple-8b: whole numbers packed into 64-bit words.

The low 4 bits of a word, its selector, say how many numbers of which width share the other 60.
Numbers of more than 60 bits follow their word raw; selector 0 announces that. Every
``BLOCK`` numbers begin a new word, and the word count of each such block is kept, so that all
blocks can be read at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Numbers in a word by selector; 0 announces a raw word.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, *(60 // COUNTS[1:])])


def _bit_lengths(numbers: np.ndarray) -> np.ndarray:
    """Bits that each number needs, 1 at least."""
    high = numbers >> np.uint64(32)
    part = np.where(high > 0, high, numbers)
    # Below 2^32, the exponent of a double is exact.
    return np.maximum(np.frexp(part.astype(np.float64))[1] + np.where(high > 0, 32, 0), 1)


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words, and how many of them each block of numbers takes."""
    numbers = numbers.astype(np.uint64)
    n = len(numbers)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    bits = np.append(_bit_lengths(numbers), np.zeros(BLOCK, np.int64))
    at = np.arange(0, n, BLOCK)
    to = np.minimum(at + BLOCK, n)
    starts, selectors = [], []
    while len(at):
        # The widest word fits one number; try to share it among more and more.
        selector = np.where(bits[at] > 60, 0, len(COUNTS) - 1)
        trying, widest, taken = np.flatnonzero(selector), bits[at[selector > 0]], 1
        for candidate in range(len(COUNTS) - 2, 0, -1):
            for k in range(taken, COUNTS[candidate]):
                ahead = at[trying] + k
                widest = np.maximum(widest, np.where(ahead < to[trying], bits[np.minimum(ahead, n)], 0))
            taken = COUNTS[candidate]
            fits = (widest <= WIDTHS[candidate]) & (at[trying] + COUNTS[candidate + 1] < to[trying])
            trying, widest = trying[fits], widest[fits]
            if not len(trying):
                break
            selector[trying] = candidate
        starts.append(at)
        selectors.append(selector)
        at = at + COUNTS[selector]
        at, to = at[at < to], to[at < to]
    start, selector = np.concatenate(starts), np.concatenate(selectors)
    order = np.argsort(start)
    start, selector = start[order], selector[order]
    ends = np.minimum((start // BLOCK + 1) * BLOCK, n)
    slot = np.arange(len(start)) + np.concatenate([[0], np.cumsum(selector == 0)[:-1]])
    words = np.zeros(len(start) + int((selector == 0).sum()), dtype=np.uint64)
    words[slot] = selector.astype(np.uint64)
    words[slot[selector == 0] + 1] = numbers[start[selector == 0]]
    for k in range(1, len(COUNTS)):
        of = np.flatnonzero(selector == k)
        for place in range(COUNTS[k]):
            here = of[start[of] + place < ends[of]]
            words[slot[here]] |= numbers[start[here] + place] << np.uint64(4 + place * WIDTHS[k])
    sizes = np.bincount(start // BLOCK, weights=1 + (selector == 0), minlength=-(-n // BLOCK))
    return words, sizes.astype(np.int32)


def decode(words: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers behind the words."""
    numbers = np.zeros(n, dtype=np.uint64)
    if not n:
        return numbers
    selector = (words & np.uint64(15)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for k in np.flatnonzero(selector == 0):
        if not raw[k]:
            raw[k + 1] = True
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    block = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.where(raw, 0, COUNTS[np.where(raw, 0, selector)])
    before = np.cumsum(counts) - counts
    start = before - before[first][block] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n)
    escaped = np.flatnonzero(~raw & (selector == 0))
    numbers[start[escaped]] = words[escaped + 1]
    for k in range(1, len(COUNTS)):
        of = np.flatnonzero((selector == k) & ~raw)
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        for place in range(COUNTS[k]):
            here = of[start[of] + place < end[of]]
            numbers[start[here] + place] = (words[here] >> np.uint64(4 + place * WIDTHS[k])) & mask
    return numbers
