"""Suffix sorting by Lyndon groups, in linear time and without renaming."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an integer text in lexicographic order.

    Suffixes start in groups of equal first symbol, kept as neighbouring
    stretches of one array. Groups are taken from the largest down. Every
    member points to the closest earlier suffix of a smaller group; those
    suffixes have the taken group's prefix next in their own, so they move up,
    into a new group behind their old one, the higher the more members point to
    them. In the end a group's members share their Lyndon prefix. The order
    within groups then follows from one pass over the sorted suffixes: the
    suffixes that end at a placed one are themselves placed next in their
    groups.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    ranked = np.asarray(text)[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, n))
    group = np.empty(n, np.int64)
    group[order] = np.repeat(first, sizes)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    sa, place, group = order.tolist(), place.tolist(), group.tolist()
    end_of = dict(zip(first.tolist(), (first + sizes).tolist(), strict=True))
    smaller = [-1] * n

    top = n
    while top:
        start = group[sa[top - 1]]
        pointed: dict[int, int] = {}
        for s in sorted(sa[start:top]):
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        top = start
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in pointed.items():
            moves.setdefault((-times, group[p]), []).append(p)
        for (_, old), members in sorted(moves.items()):
            end = end_of[old]
            if end - old == len(members):
                continue  # the whole group moves up: nothing changes
            new = end
            for p in members:
                new -= 1
                other, at = sa[new], place[p]
                sa[at], place[other] = other, at
                sa[new], place[p] = p, new
            for p in members:
                group[p] = new
            end_of[old], end_of[new] = new, end

    ranks = [0] * n  # members placed so far, by group start
    placed = [False] * n
    out = [0] * n
    s = n - 1  # the end of the text is smaller than everything
    for i in range(-1, n):
        if i >= 0:
            s = out[i] - 1
        while s >= 0 and not placed[s]:
            at = group[s]
            out[at + ranks[at]] = s
            ranks[at] += 1
            placed[s] = True
            s = smaller[s]
    return np.array(out, np.int64)
