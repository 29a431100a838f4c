"""Simple-8b: unsigned integers packed into 64-bit words, many small ones to a word.

The top 4 bits of a word select how many values it holds and how wide they
are.  Values of 2**60 or more are escaped: the word only marks their place and
they follow in a list of their own.  Values are packed in blocks, each of which
starts with a new word, so blocks are found by their offsets and any number of
them is decoded at once with array operations.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
#: Selector -> values per word and bits per value; selector 0 marks an escaped value.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_ESCAPE = 0
BLOCK = 4096


def _run_lengths(values: np.ndarray) -> np.ndarray:
    """Selector of the word that packs the most values from each position on."""
    n, selector = len(values), np.full(len(values), 14, np.uint8)
    most, width = values.copy(), 1  # the greatest of the next `width` values
    for s in range(13, 0, -1):
        while width < COUNTS[s]:
            step = min(width, COUNTS[s] - width)
            if step < n:
                np.maximum(most[:-step], most[step:], out=most[:-step])
            width += step
        fits = most < (1 << int(BITS[s]))
        if not fits.any():
            break  # wider runs hold narrower values still
        selector[fits] = s
    return selector


def encode(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack blocks values[bounds[i]:bounds[i+1]].

    Returns the words, each block's first word (one more than blocks), and the escaped values in order.
    """
    escaped = values[values >= _U(1 << 60)].astype(_U) if values.dtype == _U else np.empty(0, _U)
    selector = _run_lengths(values)
    if len(escaped):
        selector[values >= _U(1 << 60)] = _ESCAPE
    stops = np.repeat(bounds[1:], np.diff(bounds))
    after = np.minimum(np.arange(len(values)) + COUNTS[selector], stops)
    leads = np.zeros(len(values), bool)  # values that a word starts with
    step, ends = bounds[:-1], bounds[1:]
    while len(step):  # all blocks advance together, a word at a time
        going = step < ends
        if not going.all():
            step, ends = step[going], ends[going]
        leads[step] = True
        step = after[step]
    at = np.flatnonzero(leads)
    kind = selector[at]
    room = stops[at] - at
    words = kind.astype(_U) << _U(60)
    padded = np.concatenate([values, np.zeros(60, values.dtype)])
    for s in np.unique(kind):
        if s != _ESCAPE:
            rows = np.flatnonzero(kind == s)
            first, left, packed = at[rows], room[rows], words[rows]
            for k in range(COUNTS[s]):
                value = padded[first + k].astype(_U)
                if k:
                    value[left <= k] = 0
                packed |= value << _U(k * int(BITS[s]))
            words[rows] = packed
    return words, np.searchsorted(at, bounds), escaped


def decode(words: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """All values of the blocks that start at words `offsets` (one more than blocks) and hold `sizes` values."""
    kind = (words >> _U(60)).astype(np.int64)
    counts = COUNTS[kind]
    filled = np.cumsum(counts)
    ends = np.cumsum(sizes)
    per_block = np.diff(offsets)
    before = np.concatenate([[0], filled])[offsets[:-1]]
    position = filled - counts - np.repeat(before, per_block) + np.repeat(ends - sizes, per_block)
    limit = np.repeat(ends, per_block)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, _U)
    for s in np.unique(kind):
        rows = np.flatnonzero(kind == s)
        if s == _ESCAPE:
            out[position[rows]] = escaped
            continue
        word, first, stop, mask = words[rows], position[rows], limit[rows], _U((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            inside = first + k < stop
            values = (word >> _U(k * int(BITS[s]))) & mask
            if inside.all():
                out[first + k] = values
            else:
                out[first[inside] + k] = values[inside]
    return out
