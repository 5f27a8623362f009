"""Deep-shallow suffix sorting of byte strings, to a fixed depth."""

from __future__ import annotations

import numpy as np

_SHALLOW_WORDS = 4


class BlindTrie:
    """A trie that stores only where its strings differ.

    A string follows its own bytes at those places to some leaf, is compared with
    that leaf once, and branches off where they first differ. Equal strings share a leaf.
    """

    def __init__(self) -> None:
        self._root: list | None = None  # [depth, {byte: node}] or [-1, string, members]

    def add(self, string: bytes, member: int) -> None:
        if self._root is None:
            self._root = [-1, string, [member]]
            return
        node = self._root
        while node[0] >= 0:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[1] == string:
            node[2].append(member)
            return
        both = np.frombuffer(node[1], np.uint8) != np.frombuffer(string, np.uint8)
        depth, known = int(both.argmax()), node[1]
        leaf, parent, node = [-1, string, [member]], None, self._root
        while 0 <= node[0] < depth:
            parent, node = node, node[1][string[node[0]]]
        if node[0] == depth:
            node[1][string[depth]] = leaf
            return
        branch = [depth, {known[depth]: node, string[depth]: leaf}]
        if parent is None:
            self._root = branch
        else:
            parent[1][string[parent[0]]] = branch

    def in_order(self) -> list[list[int]]:
        """Members of each leaf, leaves in byte order."""
        leaves, stack = [], [self._root] if self._root else []
        while stack:
            node = stack.pop()
            if node[0] < 0:
                leaves.append(node[2])
            else:
                stack += [child for _, child in sorted(node[1].items(), reverse=True)]
        return leaves


def _words_at(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Eight bytes from each place as one number that sorts like them."""
    value = np.zeros(len(places), np.uint64)
    for i in range(8):
        value = (value << np.uint64(8)) | data[places + i].astype(np.uint64)
    return value


def sort_to_depth(data: np.ndarray, places: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``depth`` bytes.

    Returns the order of ``places`` and, in that order, whether each suffix equals
    the one before it to that depth. ``depth`` must be over 32, and as many bytes
    must follow each place. Multikey quicksort compares eight bytes at a time and
    splits off groups that differ, down to 32 bytes. Groups that are still together
    have long common prefixes: pairs are compared directly, larger groups go
    through a blind trie.
    """
    order = np.arange(len(places))
    group = np.zeros(len(places), np.int64)
    active = np.arange(len(places)) if len(places) > 1 else np.empty(0, np.int64)
    for step in range(_SHALLOW_WORDS):
        if not len(active):
            break
        keys = _words_at(data, places[order[active]] + 8 * step)
        turn = np.lexsort((keys, group[active]))
        order[active], keys = order[active][turn], keys[turn]
        old = group[active]
        fresh = np.ones(len(active), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (old[1:] != old[:-1])
        group[active] = active[np.maximum.accumulate(np.where(fresh, np.arange(len(active)), 0))]
        alone = fresh & np.append(fresh[1:], True)
        active = active[~alone]
    equal = np.zeros(len(places), bool)
    if not len(active):
        return order, equal
    firsts = np.flatnonzero(np.diff(group[active], prepend=-1))
    sizes = np.diff(np.append(firsts, len(active)))
    pairs = active[firsts[sizes == 2]]
    same = np.ones(len(pairs), bool)
    decided = np.zeros(len(pairs), bool)
    for at in [*range(32, depth - 7, 8), depth - 8]:
        left, right = (_words_at(data, places[order[pairs + i]] + at) for i in (0, 1))
        swap = ~decided & (left > right)
        order[pairs[swap]], order[pairs[swap] + 1] = order[pairs[swap] + 1], order[pairs[swap]]
        decided |= left != right
        same &= left == right
        if decided.all():
            break
    equal[pairs[same] + 1] = True
    text = data.tobytes()
    for first, size in zip(active[firsts[sizes > 2]].tolist(), sizes[sizes > 2].tolist(), strict=True):
        trie = BlindTrie()
        for member in order[first:first + size].tolist():
            start = int(places[member])
            trie.add(text[start:start + depth], member)
        for members in trie.in_order():
            order[first:first + len(members)] = members
            equal[first + 1:first + len(members)] = True
            first += len(members)
    return order, equal
