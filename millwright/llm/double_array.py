"""A double-array trie (Aoe, 1989) with vectorized search from every position in a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class DoubleArrayTrie(NamedTuple):
    """A trie where node ``n`` moves to ``base[n] + c`` on byte ``c`` if ``check`` there is ``n``.

    The root is node 0, and ``value`` is -1 for non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        transitions = defaultdict(set)
        for key in entries:
            for depth, byte in enumerate(key):
                transitions[key[:depth]].add(byte)
        bases = _place(transitions)
        size = max(bases.values(), default=0) + 256
        base, check, value = (
            np.full(size, fill_value, np.int32) for fill_value in (0, -1, -1)
        )

        def get_node(prefix: bytes) -> int:
            return bases[prefix[:-1]] + prefix[-1] if prefix else 0

        for prefix, next_bytes in transitions.items():
            base[parent := get_node(prefix)] = bases[prefix]
            for byte in next_bytes:
                check[bases[prefix] + byte] = parent
        value[[get_node(key) for key in entries]] = list(entries.values())
        return cls(base, check, value)

    def find_all(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of each match in ``data`` with ``end <= limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        matches = [(starts[:0], starts[:0], nodes[:0])]
        depth = 0
        while len(starts):
            children = self.base[nodes] + data[starts + depth]
            has_child = self.check[children] == nodes
            starts = starts[has_child]
            nodes = children[has_child]
            depth = depth + 1
            is_key = self.value[nodes] >= 0
            matches.append(
                (starts[is_key], starts[is_key] + depth, self.value[nodes[is_key]])
            )
            in_bounds = starts + depth < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(map(np.concatenate, zip(*matches)))


def _place(transitions: Mapping[bytes, set[int]]) -> dict[bytes, int]:
    """Assign each node a base offset that maps its children to free slots, highest fanout first."""
    occupied = bytearray(b"\1" + bytes(512))
    bases, fanout, slot = {}, 0, 0
    for prefix, next_bytes in sorted(
        transitions.items(), key=lambda item: -len(item[1])
    ):
        min_byte = min(next_bytes)
        if len(next_bytes) != fanout:
            # Restart the scan, since nodes with fewer children may fit in earlier gaps.
            fanout, slot = len(next_bytes), 256
        slot = occupied.find(0, slot)
        while any(occupied[slot - min_byte + byte] for byte in next_bytes):
            slot = occupied.find(0, slot + 1)
        bases[prefix] = slot - min_byte
        for byte in next_bytes:
            occupied[slot - min_byte + byte] = 1
        occupied.extend(bytes(max(slot + 513 - len(occupied), 0)))
    return bases
