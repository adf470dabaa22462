"""Hash-consed segment trees of counts for the small set of groups and terms in a single task.

A tree's leaves are one group's counts, ordered by term id. Each internal node is identified by its
two children and interned in a hash table. Identical subtrees therefore share one node regardless of
group or position, and long runs of zeros in a sparse group need no extra storage.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from oddsmith.llm.hashing import factorize

# Maps (tree pair indices, counts in the first tree, counts in the second tree) to leaf costs.
LeafCostFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CountTrees:
    """The deduplicated nodes of a set of trees, by level. Node 0 is always the all-zero subtree.

    ``counts`` holds the leaf values, ``children`` the left and right child ids for each higher
    level, and ``roots`` each tree's node id in the top level.
    """

    counts: np.ndarray
    children: tuple[np.ndarray, ...]
    roots: np.ndarray

    @classmethod
    def build(
        cls,
        tree_ids: np.ndarray,
        positions: np.ndarray,
        counts: np.ndarray,
        n_trees: int,
        height: int,
    ) -> Self:
        """Build trees of ``2 ** height`` leaves from sparse counts. Unspecified leaves are 0."""
        slots = tree_ids.astype(np.int64) << height | positions
        leaves, node_ids = _intern(counts)
        n_nodes, children = len(leaves), []
        for _ in range(height):
            parent_slots, parent_idx = factorize(pa.array(slots >> 1))
            child_ids = np.zeros((len(parent_slots), 2), np.int64)
            child_ids[parent_idx, slots & 1] = node_ids
            distinct, node_ids = _intern(child_ids[:, 0] * n_nodes + child_ids[:, 1])
            children.append(np.column_stack(np.divmod(distinct, n_nodes)))
            slots = parent_slots.to_numpy()
            n_nodes = len(distinct)
        roots = np.zeros(n_trees, np.int64)
        roots[slots] = node_ids
        return cls(leaves, tuple(children), roots)

    def summed_prices(
        self, first: np.ndarray, second: np.ndarray, cost_fn: LeafCostFn
    ) -> np.ndarray:
        """Sum ``cost_fn`` over corresponding leaves for each pair of ``first`` and ``second`` trees.

        Both trees are traversed in lockstep. Costs are memoized per tree pair, so each distinct
        pair of nodes is evaluated only once.
        """

        def sum_costs(
            level: int, pair_ids: np.ndarray, a: np.ndarray, b: np.ndarray
        ) -> np.ndarray:
            nodes = self.children[level - 1] if level else self.counts
            shape = (len(first), len(nodes), len(nodes))
            unique_keys, inverse = factorize(
                pa.array(np.ravel_multi_index((pair_ids, a, b), shape))
            )
            pair_ids, a, b = np.unravel_index(unique_keys.to_numpy(), shape)
            if not level:
                return cost_fn(pair_ids, nodes[a], nodes[b])[inverse]
            child_costs = sum_costs(
                level - 1, pair_ids.repeat(2), nodes[a].ravel(), nodes[b].ravel()
            )
            return (child_costs[::2] + child_costs[1::2])[inverse]

        all_pair_ids = np.arange(len(first))
        return sum_costs(
            len(self.children), all_pair_ids, self.roots[first], self.roots[second]
        )


def _intern(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values, always starting with 0, and the node id of each input value."""
    distinct, node_ids = factorize(pa.array(np.append(np.int64(0), values)))
    return distinct.to_numpy(), node_ids[1:]
