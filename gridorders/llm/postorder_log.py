"""A Merkle tree stored as a log of nodes in postorder, the order in which they are completed.

With fan-out k, node j on level l covers the leaves starting at j * k**l. Before leaf e is appended,
e // k**m subtrees of each height m are complete, and the nodes ending at that leaf follow it
bottom-up. Node positions can therefore be computed without reading the log, builders starting at a
multiple of k**l can write independently, and a proof's siblings can be fetched by position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import count


@dataclass(frozen=True)
class TreeShape:
    """Layout of a tree with `fan_out` children per parent; a level's last parent may have fewer."""

    n_leaves: int
    fan_out: int

    @cached_property
    def height(self) -> int:
        """The level of the root. Leaves are at level 0."""
        return next(level for level in count() if self.width(level) <= 1)

    def width(self, level: int) -> int:
        """Return the number of nodes on `level`."""
        return -(-self.n_leaves // self.fan_out**level)

    def position(self, level: int, node: int) -> int:
        """Return a node's zero-based position in the log."""
        n_subtrees = min((node + 1) * self.fan_out**level, self.n_leaves) - 1
        position = level
        while n_subtrees:
            position += n_subtrees
            n_subtrees //= self.fan_out
        return position

    def siblings(self, level: int, node: int) -> tuple[list[int], list[int]]:
        """Return the log positions of a node's left siblings and right siblings."""
        first = node - node % self.fan_out
        indices = range(first, min(first + self.fan_out, self.width(level)))
        positions = [self.position(level, i) for i in indices]
        return positions[: node - first], positions[node - first + 1 :]

    def path(self, level: int, node: int) -> Iterator[tuple[int, int]]:
        """Yield (level, index) for a node and each of its ancestors, excluding the root."""
        for ancestor_level in range(level, self.height):
            yield ancestor_level, node // self.fan_out ** (ancestor_level - level)


def completed_nodes(
    shape: TreeShape, base_level: int, top_level: int, nodes: Iterable[tuple[int, str]]
) -> Iterator[tuple[int, int, str]]:
    """Yield (level, index, digest) for each node up to `top_level` as it is completed.

    `nodes` contains the (index, digest) pairs on `base_level` in ascending order and must cover
    whole subtrees of height `top_level`. These input nodes are yielded too. At most one incomplete
    group of siblings is buffered per level.
    """
    pending: dict[int, list[str]] = {
        level: [] for level in range(base_level, min(top_level, shape.height))
    }
    for node, digest in nodes:
        yield base_level, node, digest
        for level, siblings in pending.items():
            siblings.append(digest)
            if len(siblings) < shape.fan_out and node + 1 < shape.width(level):
                break
            node = node // shape.fan_out
            digest = sha256("".join(siblings).encode()).hexdigest()
            siblings.clear()
            yield level + 1, node, digest
