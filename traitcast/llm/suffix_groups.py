"""Suffix array of a symbol sequence by linear grouping.

Every suffix is put in the group of its longest Lyndon prefix. Groups are processed from the highest
to the lowest: each member points to the previous position whose suffix is smaller, and the positions
pointed to grow their own prefix by the group's word and move to a new, higher group. Once the groups
stand, the order inside them follows from the suffixes that come right after the Lyndon prefixes, in
one pass from the smallest suffix up; nothing is renamed or sorted again.
"""

from __future__ import annotations


def lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int], list[list[int]]]:
    """Group of every position, length of its longest Lyndon prefix, and the groups in ascending order.

    The last symbol must be the only smallest one."""
    n = len(symbols)
    length = [1] * n
    alphabet = sorted(set(symbols))
    number = {c: k for k, c in enumerate(alphabet)}
    group_of = [number[c] for c in symbols]
    members: list[list[int]] = [[] for _ in alphabet]
    for i, g in enumerate(group_of):
        members[g].append(i)
    below = list(range(-1, len(alphabet) - 1))
    above = list(range(1, len(alphabet) + 1))
    above[-1] = -1
    # left[i + 1]: where the search for the previous smaller suffix goes on, shifted by one so that 0 ends it
    left = list(range(n + 1))
    current = len(alphabet) - 1
    final: list[list[int]] = []
    while current >= 0:
        own = [i for i in members[current] if group_of[i] == current]
        members[current] = []
        if own:
            final.append(own)
            word = length[own[0]]
            for i in own:
                left[i + 1] = i
            pointed: dict[int, int] = {}
            for i in own:
                p = i
                while left[p] != p:
                    left[p] = p = left[left[p]]
                left[i + 1] = p
                if p:
                    pointed[p - 1] = pointed.get(p - 1, 0) + 1
            moved: dict[tuple[int, int], list[int]] = {}
            for p, times in pointed.items():
                length[p] += times * word
                key = (times, group_of[p])
                if key in moved:
                    moved[key].append(p)
                else:
                    moved[key] = [p]
            for key in sorted(moved, reverse=True) if len(moved) > 1 else moved:
                old, new = key[1], len(members)
                members.append(moved[key])
                for p in moved[key]:
                    group_of[p] = new
                up = above[old]
                below.append(old)
                above.append(up)
                above[old] = new
                if up >= 0:
                    below[up] = new
        current = below[current]
    final.reverse()
    return group_of, length, final


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of the suffixes in ascending order; the last symbol must be the only smallest one."""
    n = len(symbols)
    group_of, length, groups = lyndon_groups(symbols)
    free = [0] * (max(group_of) + 1)
    at = 0
    for own in groups:
        free[group_of[own[0]]] = at
        at += len(own)
    # positions whose Lyndon prefix ends where suffix s starts, as linked lists
    first, after = [-1] * (n + 1), [-1] * n
    for i in range(n - 1):
        s = i + length[i]
        after[i] = first[s]
        first[s] = i
    order = [0] * n
    order[0] = n - 1
    for k in range(n):
        i = first[order[k]]
        while i >= 0:
            g = group_of[i]
            order[free[g]] = i
            free[g] += 1
            i = after[i]
    return order
