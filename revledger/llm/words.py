"""Words of many texts at once, as numbers, from the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Rows are handled in slices of about so many bytes, which bounds the memory of a task.
SLICE = 1 << 20
#: Bytes that are split into words together. A text can be longer.
PART = 1 << 22
RATIO = 0x9E3779B97F4A7C17
CODES = np.random.default_rng(7).integers(1 << 62, 1 << 63, 256, np.uint64)
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32  # A to Z in lower case
#: Every byte but space, tab, line feed, vertical tab, form feed and carriage return.
UNBROKEN = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])


@dataclass
class Words:
    """Words in order: a hash of 64 bits, the row, the places of the first byte and after the last."""

    data: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def row_slices(column: pa.Array, fold: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bytes of consecutive rows: first row, bytes, where each row starts and the last ends.

    ``fold`` puts A to Z in lower case. Null counts as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        part = data[offsets[first] : offsets[last]]
        yield first, FOLD[part] if fold else part, offsets[first : last + 1] - offsets[first]
        first = last


def split(data: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> Words:
    """The runs of ``kept`` bytes within each row.

    The bytes are read in parts, so beside the words themselves only one part is worked on. A
    word that goes on in the next part is put together there.
    """
    sums, starts, ends = [], [], []
    for first in range(0, len(data), PART):
        inside = bounds[np.searchsorted(bounds, first) : np.searchsorted(bounds, min(first + PART, len(data)))] - first
        found, start, end = _runs(data[first : first + PART], inside, kept)
        start, end = start + first, end + first
        if starts and len(start) and start[0] == first == ends[-1][-1] and 0 not in inside:
            begun = int(ends[-1][-1] - starts[-1][-1])
            found[:1] = sums[-1][-1:] + found[:1] * np.uint64(pow(RATIO, begun, 1 << 64))
            start[0] = starts[-1][-1]
            sums[-1], starts[-1], ends[-1] = sums[-1][:-1], starts[-1][:-1], ends[-1][:-1]
        if len(start):
            sums.append(found)
            starts.append(start)
            ends.append(end)
    if not starts:
        none = np.zeros(0, np.int64)
        return Words(data, none.astype(np.uint64), none, none, none)
    start = np.concatenate(starts)
    return Words(data, mixed(np.concatenate(sums)), np.searchsorted(bounds, start, "right") - 1, start, np.concatenate(ends))


def _runs(data: np.ndarray, edges: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The polynomial sum, the first byte and the end of every run of kept bytes; runs end at the edges too."""
    inside = kept[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    if not len(start):
        return np.zeros(0, np.uint64), start, start
    total = np.concatenate(([0], np.cumsum(inside)))
    end = start + np.diff(np.append(total[start], total[-1]))
    place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
    powers = np.full(int((end - start).max()) + 1, RATIO, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    terms = CODES[data[start[0] :]] * powers[np.minimum(place, len(powers) - 1)] * inside[start[0] :]
    return np.add.reduceat(terms, start - start[0]), start, end


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits, scrambled so that every bit depends on all."""
    numbers = (numbers ^ numbers >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ numbers >> np.uint64(29)


def hash_of(word: str, kept: np.ndarray = UNBROKEN) -> int:
    """The hash that ``split`` gives a single word."""
    data = FOLD[np.frombuffer(word.encode(), np.uint8)]
    return int(split(data, np.array([0, len(data)]), kept).hashes[0])
