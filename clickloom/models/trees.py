"""A decision tree or random forest stored as flat arrays for vectorized batch inference."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickloom.models.encoding import Encoding, iter_blocks
from clickloom.schemas import MODEL_INPUTS

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("slot", np.int32),
        ("threshold", np.float64),
        ("low_child", np.int32),
        ("high_child", np.int32),
        ("click_rate", np.float64),
    ]
)
# Traversal batch sizes, small enough to keep the feature vectors and nodes in the CPU cache.
ROWS_PER_BATCH = 512
TREES_PER_BATCH = 16


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.ravel()[indices]`` using the fastest NumPy equivalent."""
    return values.take(indices, mode="wrap")


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble that scores a row as the mean click rate of the leaves it reaches.

    ``nodes`` concatenates the nodes of all trees, and ``roots`` holds each tree's start offset. Child indices are
    relative to their tree. A row goes to the low child when its slot's value is at most the threshold.
    """

    name: str
    encoding: Encoding
    tree_ids: np.ndarray
    roots: np.ndarray
    nodes: np.ndarray

    @classmethod
    def from_table(cls, name: str, encoding: Encoding, trees: pa.Table) -> "TreeModel":
        """Build the model from rows of a ``saved_trees`` table."""
        trees = trees.sort_by("tree_id")
        node_lists = trees["nodes"].combine_chunks()
        sizes = node_lists.value_lengths().to_numpy()
        structs = node_lists.flatten()
        nodes = np.rec.fromarrays(
            [structs.field(field).to_numpy() for field in NODE_DTYPE.names], NODE_DTYPE
        )
        return cls(
            name,
            encoding,
            trees["tree_id"].to_numpy(),
            sizes.cumsum() - sizes,
            np.asarray(nodes),
        )

    def to_table(self) -> pa.Table:
        """Serialize the model as rows of a ``saved_trees`` table."""
        structs = pa.StructArray.from_arrays(
            [self.nodes[field].copy() for field in NODE_DTYPE.names], NODE_DTYPE.names
        )
        node_lists = pa.ListArray.from_arrays(
            pa.array([*self.roots, len(self.nodes)], pa.int32()), structs
        )
        return pa.table(
            {
                "tree_id": self.tree_ids,
                "model_name": [self.name] * len(self.roots),
                "nodes": node_lists,
            }
        )

    def tree_of_nodes(self) -> np.ndarray:
        """Return the tree index of each node."""
        return np.repeat(
            np.arange(len(self.roots)), np.diff(self.roots, append=len(self.nodes))
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict the click probability of each encoded row."""
        rates = self.nodes["click_rate"].copy()
        return np.concatenate(
            [sum(gather(rates, leaves)) for leaves in self.walk(rows)]
        ) / len(self.roots)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches, with shape (trees, rows)."""
        return np.hstack(list(self.walk(rows)))

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Attribute each row's score to the twelve inputs by averaging click rate changes over its decision paths."""
        inputs = self.encoding.input_of_slots()
        children = self._children()
        rates = self.nodes["click_rate"]
        attributions = np.zeros((len(self.nodes), len(MODEL_INPUTS)))
        for parents in self._splits_by_depth(children):
            for child_ids in children[parents].T:
                attributions[child_ids] = attributions[parents]
                attributions[child_ids, inputs[self.nodes["slot"][parents]]] += (
                    rates[child_ids] - rates[parents]
                )
        totals = [
            sum(attributions.take(leaf_ids, axis=0) for leaf_ids in leaves)
            for leaves in self.walk(rows)
        ]
        return np.concatenate(totals) / len(self.roots)

    def walk(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse the trees level by level for each batch of rows, and yield the leaves reached in each tree."""
        children = self._children()
        depth = sum(1 for _ in self._splits_by_depth(children))
        # Node n has two entries: 2n for the low branch and 2n + 1 for the high branch.
        next_entry = 2 * children.ravel()
        # Limit the feature vectors to the numeric slots and those referenced by a node.
        is_used = np.zeros(self.encoding.width, bool)
        is_used[self.nodes["slot"]] = is_used[self.encoding.number_slots] = True
        slots = (is_used.cumsum() - 1)[self.nodes["slot"]].repeat(2)
        thresholds = self.nodes["threshold"].repeat(2)

        def find_leaves(vectors: np.ndarray, roots: np.ndarray) -> np.ndarray:
            row_offsets = np.tile(
                np.arange(0, vectors.size, vectors.shape[1]), len(roots)
            )
            entries = np.repeat(2 * roots, len(vectors))
            for _ in range(depth):
                entries += gather(
                    vectors, gather(slots, entries) + row_offsets
                ) > gather(thresholds, entries)
                entries = gather(next_entry, entries)
            return (entries >> 1).reshape(len(roots), -1)

        for block in iter_blocks(rows, ROWS_PER_BATCH):
            vectors = self.encoding.vectors(block, np.flatnonzero(is_used))
            yield np.concatenate(
                [
                    find_leaves(vectors, roots)
                    for roots in iter_blocks(self.roots, TREES_PER_BATCH)
                ]
            )

    def _children(self) -> np.ndarray:
        """Return each node's low and high child as indices into ``nodes``. A leaf points to itself."""
        offsets = np.column_stack([self.nodes["low_child"], self.nodes["high_child"]])
        is_leaf = self.nodes["slot"][:, None] == LEAF
        return np.where(
            is_leaf,
            np.arange(len(self.nodes))[:, None],
            offsets + self.roots[self.tree_of_nodes(), None],
        )

    def _splits_by_depth(self, children: np.ndarray) -> Iterator[np.ndarray]:
        level = self.roots
        while len(level := level[self.nodes["slot"][level] != LEAF]):
            yield level
            level = children[level].ravel()
