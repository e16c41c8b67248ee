"""Deep-shallow sorting of byte strings that start at given places of a buffer.

A multikey quicksort orders them by their first bytes, eight at a time, for all groups of equal
beginnings at once. Groups that are still together at the shallow depth have long common prefixes,
which comparing would read again and again; a blind trie orders each of those, and reads one whole
string per string that it takes in.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 4
WORD = 8


def _trie_order(members: list[int], values: list[int]) -> tuple[list[int], list[bool]]:
    """``members`` by their big-endian ``values``, and whether each differs from the one before it.

    An inner node is [bit, below, above]: all strings under it agree before that bit. A leaf is [-1, value, members].
    """
    root = [-1, values[0], [members[0]]]
    for member, value in zip(members[1:], values[1:]):
        node = root
        while node[0] >= 0:
            node = node[1 + (value >> node[0] & 1)]
        differs = node[1] ^ value
        if not differs:
            node[2].append(member)
            continue
        bit = differs.bit_length() - 1
        above, node = None, root
        while node[0] > bit:
            side = 1 + (value >> node[0] & 1)
            above, node = (node, side), node[side]
        leaf = [-1, value, [member]]
        fork = [bit, node, leaf] if value >> bit & 1 else [bit, leaf, node]
        if above:
            above[0][above[1]] = fork
        else:
            root = fork
    order, new, stack = [], [], [root]
    while stack:
        node = stack.pop()
        if node[0] >= 0:
            stack += node[2], node[1]
        else:
            order += node[2]
            new += [True] + [False] * (len(node[2]) - 1)
    return order, new


def deep_shallow_sort(buffer: bytes, starts: np.ndarray, length: int, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the ``length`` bytes from each of ``starts``, and where in it a new string begins.

    Strings are ordered within their ``groups`` (numbers that rise along ``starts``).
    """
    shallow = min(SHALLOW_WORDS, length // WORD)
    words = np.ndarray((max(len(buffer) - WORD + 1, 0),), ">u8", buffer, strides=(1,))
    order, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    head = np.r_[True, groups[1:] != groups[:-1]][:len(starts)]
    alone = head & np.r_[head[1:], True][:len(starts)]
    slot = np.flatnonzero(~alone) if shallow else order[:0]
    while len(slot):
        own, deep = order[slot], depth[slot]
        first = np.flatnonzero(head[slot])
        size = np.diff(np.r_[first, len(slot)])
        group = np.repeat(np.arange(len(first)), size)
        word = words[starts[own] + WORD * deep].astype(np.uint64)
        pivot = word[first + size // 2][group]
        part = 3 * group + (word > pivot) + (word >= pivot)
        turn = np.argsort(part, kind="stable")
        part = part[turn]
        order[slot], depth[slot] = own[turn], deep[turn] + (part % 3 == 1)
        new = np.r_[True, part[1:] != part[:-1]]
        head[slot] = new
        slot = slot[~(new & np.r_[new[1:], True]) & (depth[slot] < shallow)]
    begins = np.flatnonzero(head)
    ends = np.r_[begins[1:], len(starts)]
    left = ends - begins > 1
    for begin, end in zip(begins[left].tolist(), ends[left].tolist()):
        members = order[begin:end].tolist()
        values = [int.from_bytes(buffer[s + WORD * shallow:s + length], "big") for s in starts[order[begin:end]].tolist()]
        order[begin:end], head[begin:end] = _trie_order(members, values)
    return order, head
