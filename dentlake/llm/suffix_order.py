"""Linear suffix sorting by groups of equal Lyndon prefixes.

The Lyndon prefix of a suffix reaches to the next smaller suffix.  Suffixes with
the same one form a group.  Groups are found from the greatest to the smallest:
each member of a finished group extends the prefix of the nearest earlier suffix
of a smaller group, which then moves to a greater group of its own kind.  Within
a group, suffixes are in the order of the next smaller suffixes behind their
prefixes, so one pass from the smallest suffix up puts all in place.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``symbols`` (whole numbers) in lexicographic order."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    firsts = np.concatenate([[True], symbols[order[1:]] != symbols[order[:-1]]]) if n else np.zeros(0, bool)
    starts = np.nonzero(firsts)[0]
    of = np.empty(n, "i8")
    of[order] = np.repeat(starts, np.diff(np.append(starts, n)))
    group = of.tolist()  # of each suffix: the first place of its group in the order
    ends = [0] * n  # by group: the end of its places
    for start, end in zip(starts.tolist(), np.append(starts[1:], n).tolist()):
        ends[start] = end
    members: dict[int, list[int]] = {s: part.tolist() for s, part in zip(starts.tolist(), np.split(order, starts[1:]))}
    length, smaller = [1] * n, [-1] * n
    for start in range(n - 1, -1, -1):
        if not ends[start]:
            continue
        pointed: dict[int, int] = {}
        here = sorted([s for s in members.pop(start) if group[s] == start])
        for s in here:
            before = s - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[s] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        if not pointed:
            continue
        extent = length[here[0]]
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in pointed.items():
            moves.setdefault((times, group[p]), []).append(p)
            length[p] += times * extent
        for (_, old), moved in sorted(moves.items(), reverse=True) if len(moves) > 1 else moves.items():
            new = ends[old] - len(moved)
            if new > old:
                ends[new], ends[old] = ends[old], new
                for p in moved:
                    group[p] = new
                members[new] = moved
    # From the smallest suffix up: those whose prefix ends where it starts come next in their groups.
    behind: list[list[int] | None] = [None] * (n + 1)
    for s in range(n):
        end = s + length[s]
        if behind[end] is None:
            behind[end] = [s]
        else:
            behind[end].append(s)
    places, free = [0] * n, list(range(n))
    for s in behind[n] or ():
        places[free[group[s]]] = s
        free[group[s]] += 1
    for i in range(n):
        for s in behind[places[i]] or ():
            places[free[group[s]]] = s
            free[group[s]] += 1
    return np.array(places, "i8")
