"""Suffix arrays by induced sorting, and the places where a long string comes again.

A suffix is *small* if it is smaller than the suffix one place to its right.
A small suffix after a large one is leftmost-small.  Sorting the substrings
between leftmost-small places, by recursion where some are equal, sorts those
suffixes; two linear scans then induce the order of all others (Nong, Zhang
and Chan, 2009).
"""

from __future__ import annotations

import numpy as np

from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)

#: A byte that no UTF-8 text has.
CLOSING = 0xFF


def _small_suffixes(s: np.ndarray) -> np.ndarray:
    """For each place whether its suffix is smaller than the next one; the last one counts as small."""
    step = np.sign(np.diff(s, append=s[-1] + 1))
    # Inside a run of equal letters the first different letter after it decides.
    decides = np.where(step != 0, np.arange(len(s)), len(s))
    return step[np.minimum.accumulate(decides[::-1])[::-1]] > 0


def _induced(s: np.ndarray, small: np.ndarray, starts: np.ndarray, ends: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes that follows from ``leftmost``, the leftmost-small ones in order.

    ``starts`` and ``ends`` bound each letter's part of the result.  One scan
    upwards places the large suffixes, one downwards the small ones: each
    suffix just read places the one to its left at the free end of its letter.
    """
    s, flags, ends_, order = s.tolist(), small.tobytes(), ends.tolist(), [-1] * len(s)
    free = ends_.copy()
    for i in leftmost[::-1].tolist():
        free[s[i]] = at = free[s[i]] - 1
        order[at] = i
    free = starts.tolist()
    for i in order:  # grows ahead of this loop
        if i > 0 and not flags[i - 1]:
            c = s[i - 1]
            order[free[c]] = i - 1
            free[c] += 1
    free = ends_
    for k in range(len(s) - 1, -1, -1):
        i = order[k]
        if i > 0 and flags[i - 1]:
            c = s[i - 1]
            free[c] = at = free[c] - 1
            order[at] = i - 1
    return np.array(order)


def _induced_by_letter(s: np.ndarray, small: np.ndarray, starts: np.ndarray, ends: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The same as ``_induced``, in whole-array steps: quick where letters are few and seldom repeat at once."""
    order, letters = np.zeros(len(s), np.int64), len(starts)
    leftmost = leftmost[np.argsort(s[leftmost].astype(np.uint16), kind="stable")]
    own = np.bincount(s[leftmost], minlength=letters)
    order[np.arange(len(leftmost)) + np.repeat(ends - np.cumsum(own), own)] = leftmost
    large = np.bincount(s[~small], minlength=letters)

    def place(read: np.ndarray, free: np.ndarray, upwards: bool) -> None:
        left = read[read > 0] - 1
        left = left[small[left] != upwards]
        if len(left):
            letter = s[left].astype(np.uint16)
            by = np.argsort(letter, kind="stable")
            new = np.bincount(letter, minlength=letters)
            rank = np.arange(len(left)) - np.repeat(np.cumsum(new) - new, new)
            at = np.repeat(free, new)
            order[at + rank if upwards else at - 1 - rank] = left[by]
            free += new if upwards else -new

    free = starts.copy()
    for c in range(letters):
        at = starts[c]
        while at < free[c]:
            at, read = free[c], order[at:free[c]]
            place(read, free, True)
        place(order[ends[c] - own[c]:ends[c]], free, True)
    free = ends.copy()
    order[0], free[0] = len(s) - 1, 0
    for c in reversed(range(letters)):
        at = ends[c]
        while at > free[c]:
            at, read = free[c], order[free[c]:at][::-1]
            place(read, free, False)
        place(order[starts[c]:starts[c] + large[c]][::-1], free, False)
    return order


def _differ(s: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each substring (``start``, ``size``) after the first whether it differs from the one before."""
    differ = size[1:] != size[:-1]
    left = np.flatnonzero(~differ)
    for k in range(32):
        unlike = s[start[left] + k] != s[start[left + 1] + k]
        differ[left[unlike]] = True
        left = left[~unlike & (size[left] > k + 1)]
    for i in left.tolist():  # the few long ones
        a, b, n = start[i], start[i + 1], size[i]
        differ[i] = not np.array_equal(s[a:a + n], s[b:b + n])
    return differ


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order; ``letters`` must end with its only 0."""
    small = _small_suffixes(letters)
    places = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    counts = np.bincount(letters)
    ends = np.cumsum(counts)
    changes = np.flatnonzero(np.diff(letters, prepend=-1, append=-1))
    by_letter = len(letters) > 5000 and len(counts) < 300 and np.diff(changes).max() < 1000
    induced = _induced_by_letter if by_letter else _induced
    if len(places) < 2:
        return induced(letters, small, ends - counts, ends, np.array([len(letters) - 1]))

    # The first pass orders the substrings from one leftmost-small place to the next.
    order = induced(letters, small, ends - counts, ends, places)
    size = np.zeros(len(letters), np.int64)
    size[places] = np.append(places[1:] + 1, len(letters)) - places
    start = order[size[order] > 0]
    names = np.cumsum(np.append(False, _differ(letters, start, size[start])))
    if names[-1] + 1 < len(places):
        named = np.zeros(len(letters), np.int64)
        named[start] = names
        start = places[suffix_array(named[places])]
    return induced(letters, small, ends - counts, ends, start)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``data``: how many bytes its suffix shares with the one before it in ``order``.

    Where the letters to the left are equal too, the length is one less than
    at the place before; only the other places are compared (Kärkkäinen,
    Manzini and Puglisi, 2009), eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    left = np.concatenate([[-1], data[:-1].astype(np.int64)])
    fresh = (before <= 0) | (left != left[before])
    fresh[0] = True
    place = np.flatnonzero(fresh)
    length = np.zeros(n, np.int64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((n,), "<u8", padded, strides=(1,))
    place = place[before[place] >= 0]
    while len(place):
        a, b = place + length[place], before[place] + length[place]
        inside = np.maximum(a, b) < n
        place, a, b = place[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        equal = np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3)
        length[place] += np.minimum(equal, n - np.maximum(a, b))
        place = place[equal == 8]
    source = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return length[source] - (np.arange(n) - source)


def repeated_places(parts: list[bytes], length: int) -> np.ndarray:
    """Starts, in the joined ``parts``, of strings of ``length`` bytes that also start earlier; none crosses parts."""
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    # A closing letter of its own after each part, and the smallest one at the end.
    text = np.insert(data.astype(np.int64) + 2, np.cumsum(sizes), 1)
    order = suffix_array(np.append(text, 0))[1:]
    shared = common_prefixes(np.insert(data, np.cumsum(sizes), CLOSING), order)[order]
    groups = np.flatnonzero(shared < length)
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff([*groups, len(order)]))
    again = np.sort(order[order != first])
    part = np.searchsorted(np.cumsum(sizes + 1), again, side="right")
    return (again - part)[again + length <= np.cumsum(sizes + 1)[part] - 1]
