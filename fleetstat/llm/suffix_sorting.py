"""Suffix arrays by grouping, without renaming or recursion.

Grouping itself takes linear time; the symbols and the members of each group are sorted first.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_array(symbols: np.ndarray) -> list[int]:
    """Start positions of all suffixes in order; the last symbol must be smaller than all others.

    First, suffixes are grouped by their longest Lyndon prefix. Groups are handled from the
    highest down: each suffix points to the nearest earlier one of a lower group, and those
    pointed to move up within their group, further the more pointers they get. Then the order
    inside the groups follows from the order of what comes after the shared prefix.
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    group = np.empty(size, np.int64)
    group[order] = np.repeat(starts, np.diff(np.append(starts, size)))
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    order, group, place = order.tolist(), group.tolist(), place.tolist()
    ends = dict(zip(starts.tolist(), [*starts[1:].tolist(), size]))
    smaller = [-1] * size

    end = size
    while end:
        start = group[order[end - 1]]
        pointed = []
        for at in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            before = at - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[at] = before
            if before >= 0:
                pointed.append(before)
        end = start
        if len(pointed) == 1:
            levels = [pointed]
        else:
            times = Counter(pointed)
            levels = [[p for p in times if times[p] == n] for n in sorted(set(times.values()), reverse=True)]
        for level in levels:
            split = {}
            for at in level:
                old = group[at]
                top = ends[old] - 1
                split.setdefault(old, top + 1)
                other, here = order[top], place[at]
                order[here], order[top] = other, at
                place[other], place[at] = here, top
                ends[old] = top
            for old, top in split.items():
                new = ends[old]
                for at in order[new:top]:
                    group[at] = new
                ends[new] = top

    free = dict.fromkeys(group, 0)
    done = [False] * size
    out = [size - 1] * size
    done[size - 1] = True
    for at in out:
        at -= 1
        while at >= 0 and not done[at]:
            first = group[at]
            out[first + free[first]] = at
            free[first] += 1
            done[at] = True
            at = smaller[at]
    return out
