"""Hash-consed segment trees over count vectors, with memoized pairwise traversals."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Two node ids and a tree-pair id are packed into one 64-bit key.
_NODE_BITS = 26
_NODE_MASK = (1 << _NODE_BITS) - 1

CostFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class _Memo(NamedTuple):
    """One traversal level: ``values`` per distinct node pair, and ``entries`` mapping each visited pair to its index.

    The pairs visited at a level are the two children of each distinct pair in the level above, in order.
    """

    entries: np.ndarray
    values: np.ndarray


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each key's index into them, using a single hash table pass."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


class CountTrees:
    """One binary tree per row of ``counts``, whose columns are term ids; the rows are padded with zeros.

    Leaves hold counts and internal nodes hold two children. Identical subtrees are deduplicated across all trees and
    positions, so the long tail of rare terms compresses to a small number of nodes.
    """

    def __init__(self, counts: np.ndarray):
        n_trees, n_terms = counts.shape
        padded = np.pad(
            counts, ((0, 0), (0, (1 << max(n_terms - 1, 0).bit_length()) - n_terms))
        )
        if padded.size >> _NODE_BITS or n_trees >> 63 - 2 * _NODE_BITS:
            raise ValueError(
                f"{n_trees:,} trees over {n_terms:,} terms are too many to number their nodes"
            )
        self.leaves, nodes = _factorize(padded.ravel())
        self.levels: list[np.ndarray] = []
        while len(nodes) > n_trees:
            keys, nodes = _factorize(nodes[::2] << _NODE_BITS | nodes[1::2])
            self.levels.append(np.column_stack([keys >> _NODE_BITS, keys & _NODE_MASK]))
        self.roots = nodes

    @property
    def n_nodes(self) -> int:
        return len(self.leaves) + sum(map(len, self.levels))

    def pair_sums(
        self, tree: int, others: np.ndarray, cost_fn: CostFunction
    ) -> np.ndarray:
        """For each of ``others``, sum ``cost_fn(other, tree_count, other_count)`` over all terms."""
        entries, values = self._traverse(tree, others, cost_fn, np.add)[0]
        return values[entries]

    def dearest_terms(
        self, tree: int, other: int, cost_fn: CostFunction, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and costs of the top ``k`` terms by cost, including ties and excluding negative costs."""
        positions = frontier = np.zeros(1, np.int64)
        for memo in self._traverse(tree, np.array([other]), cost_fn, np.maximum):
            entries = memo.entries[frontier]
            costs = memo.values[entries]
            # A subtree's cost is the maximum over its terms, so subtrees outside the top k can be pruned.
            is_top_k = costs >= np.sort(np.pad(costs, (0, k)))[-k]
            result = positions[is_top_k], costs[is_top_k]
            positions, frontier = (
                (2 * indices[is_top_k, None] + [0, 1]).ravel()
                for indices in (positions, entries)
            )
        return result

    def _traverse(
        self, tree: int, others: np.ndarray, cost_fn: CostFunction, combine: np.ufunc
    ) -> list[_Memo]:
        """Traverse ``tree`` against each of ``others`` level by level, and return the memos from the roots down.

        Each distinct node pair is expanded and evaluated once, and its other occurrences reuse that value.
        """

        def visit(
            height: int, other: np.ndarray, nodes: np.ndarray, other_nodes: np.ndarray
        ) -> list[_Memo]:
            keys, entries = _factorize(
                (other << _NODE_BITS | nodes) << _NODE_BITS | other_nodes
            )
            other = keys >> 2 * _NODE_BITS
            nodes = keys >> _NODE_BITS & _NODE_MASK
            other_nodes = keys & _NODE_MASK
            if not height:
                return [
                    _Memo(
                        entries,
                        cost_fn(other, self.leaves[nodes], self.leaves[other_nodes]),
                    )
                ]
            children = self.levels[height - 1]
            child_memos = visit(
                height - 1,
                other.repeat(2),
                children[nodes].ravel(),
                children[other_nodes].ravel(),
            )
            child_values = child_memos[0].values[child_memos[0].entries]
            return [
                _Memo(entries, combine(child_values[::2], child_values[1::2])),
                *child_memos,
            ]

        return visit(
            len(self.levels),
            others,
            np.full(len(others), self.roots[tree]),
            self.roots[others],
        )
