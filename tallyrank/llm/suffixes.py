"""Suffix sorting of an integer sequence by grouping suffixes under their Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order, in linear time.

    A suffix that is a prefix of another one sorts first. Suffixes are first put
    into groups that share the longest Lyndon word they start with. Groups are
    settled from the greatest down: each member looks for the nearest earlier
    suffix in a lesser group (its *previous smaller*), and those suffixes, whose
    Lyndon prefix is thereby seen to go on, move into new groups just above their
    old one. Then one ascending pass fills every group: settling a suffix settles
    the place of the suffixes whose Lyndon prefix ends where it starts, which are
    found along the same pointers. Nothing is renamed and sorted again.
    """
    n = len(text)
    members: list[list[int]] = []
    group = [0] * (n + 1)  # positions count from 1; 0 stands for "none"
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(text, 1):
        by_symbol.setdefault(symbol, []).append(i)
    for symbol in sorted(by_symbol):
        for i in by_symbol[symbol]:
            group[i] = len(members)
        members.append(by_symbol[symbol])
    size = [len(m) for m in members]
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))

    smaller = [0] * (n + 1)
    settled = bytearray(n + 1)
    descending = []
    top = len(members) - 1
    while top >= 0:
        if size[top] == 0:
            top = below[top]
            continue
        own = members[top]
        if len(own) > size[top]:
            own = members[top] = [i for i in own if group[i] == top]
        runs: list[list[int]] = []  # [earlier suffix, how many members point to it]
        for i in own:
            j = i - 1
            while settled[j]:
                j = smaller[j]
            smaller[i] = j
            settled[i] = 1
            if j:
                if runs and runs[-1][0] == j:
                    runs[-1][1] += 1
                else:
                    runs.append([j, 1])
        if len(runs) > 1:
            runs.sort(key=lambda run: -run[1])
        made: dict[tuple[int, int], int] = {}
        for j, times in runs:
            old = group[j]
            new = made.get((old, times))
            if new is None and size[old] == 1:
                continue  # alone in its group, it is in order already
            if new is None:
                new = made[old, times] = len(members)
                members.append([])
                size.append(0)
                over = above[old]
                below.append(old)
                above.append(over)
                above[old] = new
                if over < len(below):
                    below[over] = new
            members[new].append(j)
            size[new] += 1
            size[old] -= 1
            group[j] = new
        descending.append(top)
        top = below[top]

    slot = [0] * len(members)
    filled = 0
    for g in reversed(descending):
        slot[g] = filled
        filled += len(members[g])
    order = [0] * n
    placed = bytearray(n + 1)
    placed[0] = 1
    settle = n + 1
    for r in range(n + 1):
        j = settle - 1
        while not placed[j]:
            g = group[j]
            order[slot[g]] = j
            slot[g] += 1
            placed[j] = 1
            j = smaller[j]
        if r < n:
            settle = order[r]
    return [i - 1 for i in order]
