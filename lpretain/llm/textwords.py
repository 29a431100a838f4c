"""Words, word hashes and windows of whole Arrow batches of texts.

A text's words are its maximal runs of bytes other than the ASCII white space
characters 0x09-0x0D and 0x20.  Everything here works on the UTF-8 buffer of
many texts at once, in numpy, so that no Python code runs per word.

Hashes are 64-bit polynomial (Rabin-Karp) hashes modulo 2**64 over randomly
drawn byte codes, so the hash of any byte or word range comes from two prefix
sums.  They are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_U = np.uint64
_SPACES = np.array([9, 10, 11, 12, 13, 32])
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SPACES] = False

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
FOLDED_CODES = CODES.copy()
FOLDED_CODES[ord("A") : ord("Z") + 1] = CODES[ord("a") : ord("z") + 1]

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 17

_powers = np.ones(1, _U)
_inverse_powers = np.ones(1, _U)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, _U)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps = np.full(size, _INVERSE, _U)
        steps[0] = 1
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers[:n], _inverse_powers[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair, equal for equal ranges wherever they lie."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, _U)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Texts(NamedTuple):
    """Some rows of a batch: their bytes and where each text starts (one more offset than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int | None = None) -> Iterator[Texts]:
    """The texts of an Arrow column in slices of bounded size; a null counts as an empty text."""
    limit = slice_bytes or SLICE_BYTES
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Byte range of every word, and the index of each text's first word (one more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Index of the text that each word lies in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: Texts) -> Words:
    inside = _IS_WORD[texts.data]
    return runs(inside, texts)


def runs(inside: np.ndarray, texts: Texts) -> Words:
    """Maximal runs of marked bytes; none crosses from one text into the next."""
    n = len(inside)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = texts.offsets[:-1]
    edges = edges[edges < n]
    begins[edges] = inside[edges]  # texts touch in the buffer, words never do
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = edges[edges > 0] - 1
    stops[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each word; fold_case reads A-Z as a-z."""
    codes = (FOLDED_CODES if fold_case else CODES)[texts.data]
    return range_hashes(codes, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` consecutive words of one text.

    Returns the index of each run's first word, ascending, and its hash.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64), np.empty(0, _U)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    starts = np.flatnonzero(left >= width)
    return starts, range_hashes(hashes, starts, starts + width)


def arrow_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary cells values[bounds[i]:bounds[i+1]]."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
