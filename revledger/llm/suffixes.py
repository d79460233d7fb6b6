"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them."""

from __future__ import annotations

import numpy as np

#: So many bits hold the number of a leftmost smaller suffix, which bounds the text to twice 2 ** BITS bytes.
BITS = 21


def suffix_array(text: np.ndarray, reach: int) -> np.ndarray:
    """The places of the text's bytes, in the order of the suffixes that start there.

    Suffixes are put in order by their first ``reach`` bytes at least. Each is larger or
    smaller than the next one. Smaller ones that follow a larger one, the leftmost smaller
    ones, are sorted by themselves, and the order of all others follows from theirs.
    """
    smaller = _smaller_than_next(text)
    codes = text.astype(np.uint16) * 2 + smaller
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        order = _induced(codes, leftmost)
        number = np.full(len(text), -1, np.int64)
        number[leftmost] = np.arange(len(leftmost))
        order = number[order]
        leftmost = leftmost[_sorted_by_names(text, leftmost, order[order >= 0], reach)]
    return _induced(codes, leftmost)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it. Equal bytes leave that to the next ones."""
    if not len(text):
        return np.zeros(0, bool)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _induced(codes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in theirs.

    ``codes`` has every byte, doubled, plus one for a smaller suffix. A suffix stands in the
    part of its first byte, larger ones first. Reading the parts upwards meets the suffix
    after each larger one before it, and reading them downwards does so for smaller ones. So
    one pass each way puts every suffix behind those of its part that are already there.
    """
    if not len(codes):
        return np.zeros(0, np.int64)
    parts: list[list[np.ndarray]] = [[] for _ in range(512)]
    _deal(codes, np.array([len(codes) - 1]), parts)
    by_byte: list[list[np.ndarray]] = [[] for _ in range(512)]
    _deal(codes, seeds, by_byte)
    larger = [_part(codes, 2 * byte, parts, by_byte[2 * byte + 1]) for byte in range(256)]
    smaller = [_part(codes, 2 * byte + 1, parts, [larger[byte][::-1]])[::-1] for byte in range(255, -1, -1)][::-1]
    return np.concatenate([part for both in zip(larger, smaller, strict=True) for part in both])


def _part(codes: np.ndarray, code: int, parts: list[list[np.ndarray]], after: list[np.ndarray]) -> np.ndarray:
    """One part in the order in which it is read, dealing out the suffixes before its own and before those ``after`` it."""
    own, before = [], []
    waiting = parts[code]
    while waiting:
        now = np.concatenate(waiting) if len(waiting) > 1 else waiting[0]
        own.append(now)
        now = now[now > 0] - 1
        found = codes[now]
        before.append(now[(found != code) & (found & 1 == code & 1)])
        now = now[found == code]
        waiting = [now] if len(now) else []
    for now in after:
        now = now[now > 0] - 1
        before.append(now[codes[now] & 1 == code & 1])
    if before:
        _deal(codes, np.concatenate(before), parts)
    return np.concatenate(own) if own else np.zeros(0, np.int64)


def _deal(codes: np.ndarray, places: np.ndarray, parts: list[list[np.ndarray]]) -> None:
    """Put places into the parts of their codes, in order."""
    if not len(places):
        return
    found = codes[places]
    order = np.argsort(found, kind="stable")
    found = found[order]
    cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
    for code, part in zip(found[np.append(0, cuts)].tolist(), np.split(places[order], cuts), strict=True):
        parts[code].append(part)


def _sorted_by_names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray, reach: int) -> np.ndarray:
    """The order of the leftmost smaller suffixes, from that of the strings between them.

    Equal strings get equal names, rising with the order. The suffixes are then sequences of
    names, sorted by one name, by two, by four, until ``reach`` bytes are told apart.
    """
    count = len(leftmost)
    size = np.append(np.diff(leftmost) + 1, len(text) - leftmost[-1])
    a, b = order[:-1], order[1:]
    same = size[a] == size[b]
    same[same] = common_prefixes(text, leftmost[a[same]], leftmost[b[same]], size[a[same]]) == size[a[same]]
    names = np.zeros(count, np.int64)
    names[order] = np.cumsum(np.append(True, ~same))
    step, index = 1, np.arange(count)
    while names.max() < count and step < count and (leftmost[step:] - leftmost[:-step]).min() < reach:
        second = np.append(names[step:], np.zeros(step, np.int64))
        packed = np.sort((names << 2 * BITS | second << BITS | index).view(np.uint64)).view(np.int64)
        order, keys = packed & (1 << BITS) - 1, packed >> BITS
        names[order] = np.cumsum(np.append(True, keys[1:] != keys[:-1]))
        step *= 2
    return order


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``most`` and the end of the text."""
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    most = np.minimum(most, len(text) - np.maximum(a, b))
    found, left = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
    while len(left):
        differ = words[a[left] + found[left]] ^ words[b[left] + found[left]]
        found[left] += np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3)
        left = left[(differ == 0) & (found[left] < most[left])]
    return np.minimum(found, most)


def prefixes_shared(text: np.ndarray, order: np.ndarray, reach: int, begins: np.ndarray) -> np.ndarray:
    """For every place, the bytes that its suffix shares with the one before it in the suffix array.

    Permuted like this, from one place to the next they shrink by one byte at most. Where the
    bytes before both suffixes are equal they do shrink by one, so only the other places are
    compared, and those in ``begins``. Counting stops at ``reach`` bytes.
    """
    previous = np.empty(len(text), np.int64)
    previous[order[0]] = -1
    previous[order[1:]] = order[:-1]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (previous[1:] <= 0) | (text[:-1] != text[previous[1:] - 1])
    fresh[begins] = True
    at = np.flatnonzero(fresh & (previous >= 0))
    shared = np.zeros(len(text), np.int64)
    shared[at] = common_prefixes(text, at, previous[at], np.full(len(at), reach))
    places = np.arange(len(text))
    return np.maximum.accumulate(np.where(fresh, shared + places, 0)) - places
