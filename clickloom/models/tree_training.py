"""Gini decision trees and random forests, trained level by level from distributed histograms (Panda et al., 2009).

Each level takes one pass over the cached training set, shared by all trees. Map tasks count labels per node, slot
and bin. The counts are shuffled by tree and summed. The driver collects each node's best split and, on large
inputs, a coarse histogram that lets the next pass skip most rows through histogram subtraction.

MLlib's tree classifiers do not suit click data: they merge sibling leaves that predict the same class, so the tree
collapses to a single leaf when clicks are the minority class everywhere. Its forest regressor avoids this, but is
several times slower at this scale, and its output depends on how the rows are partitioned.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from clickloom.models.binning import Bins, choose_thresholds, sample_numbers
from clickloom.models.encoding import Encoding, rebatch
from clickloom.models.training_set import Examples, TrainingSet, even_training_set
from clickloom.models.tree_levels import Level, Splits
from clickloom.models.tree_siblings import (
    SiblingLevel,
    coarse_slots,
    subtracting_levels,
)
from clickloom.models.tree_slabs import Slab, slab_rows
from clickloom.models.trees import LEAF, NODE_DTYPE, TreeModel
from clickloom.schemas import MODEL_INPUTS, SEED

MAX_NODES = 2**23
THRESHOLD_SAMPLE_ROWS = 2**16


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a decision tree or random forest.

    A single tree uses all rows and slots. In a forest, each tree uses a bootstrap sample and each split considers a
    random subset of sqrt(n) of the n slots.

    The root evaluates up to ``root_bins`` thresholds per numeric input: all distinct values if they fit, otherwise
    quantiles. Each level doubles the nodes and halves the threshold limit, down to ``min_bins``.
    """

    name: str
    max_depth: int
    min_leaf_rows: int
    tree_count: int = 1
    root_bins: int = 2**14
    min_bins: int = 128

    def __post_init__(self) -> None:
        if (
            min(
                self.max_depth,
                self.min_leaf_rows,
                self.tree_count,
                self.root_bins,
                self.min_bins,
            )
            < 1
        ):
            raise ValueError(
                "Depth, rows per leaf and the numbers of trees and bins must be positive."
            )
        if self.tree_count * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise ValueError(
                f"{self.tree_count} trees of depth {self.max_depth} could exceed {MAX_NODES:,} nodes."
            )

    def bins_at(self, depth: int) -> int:
        """Return the maximum number of candidate thresholds per numeric input for a node at ``depth``."""
        return max(self.root_bins >> depth, self.min_bins)


DECISION_TREE = TreeSettings("decision_tree", max_depth=8, min_leaf_rows=50)
RANDOM_FOREST = TreeSettings(
    "random_forest", max_depth=10, min_leaf_rows=20, tree_count=150, root_bins=1024
)


class FrontierLevel(NamedTuple):
    """A level to aggregate, its parents' coarse histograms, and whether to retain its own for the next level."""

    level: Level
    parents: np.ndarray | None = None
    keeps_histograms: bool = False


class TrainedTree:
    """A tree with training row and click counts for each node. Arrays are indexed by node number."""

    def __init__(
        self,
        settings: TreeSettings,
        bins: Bins,
        level_bins: Mapping[int, Bins],
        rng: np.random.Generator,
        row_count: int,
    ):
        size = 2 ** (settings.max_depth + 1)
        self._settings = settings
        self._bins = bins
        self._level_bins = level_bins
        self._random = rng
        self._bootstrap_seed = (
            int(rng.integers(2**64, dtype=np.uint64))
            if settings.tree_count > 1
            else None
        )
        self._splits = np.full(size, LEAF, np.int32)
        self._rows = np.zeros(size)
        self._clicks = np.zeros(size)
        self._gains = np.zeros(size)
        self._is_coarse = coarse_slots(bins, level_bins.values())
        subtraction_depth = subtracting_levels(
            bins.sizes[self._is_coarse].sum(), settings.tree_count, row_count
        )
        self._subtracting_levels = min(subtraction_depth, settings.max_depth)
        # The root's histogram is computed in full, so its parent entry is only a placeholder.
        self._histograms = {0: np.zeros((1, 2), np.int8)}

    def open_level(self, depth: int) -> FrontierLevel | None:
        """Return the nodes at ``depth`` that are impure and large enough to split, or None if there are none."""
        histograms, self._histograms = self._histograms, {}
        if depth >= self._settings.max_depth:
            return None
        rows = self._rows[: 2 ** (depth + 1)]
        clicks = self._clicks[: 2 ** (depth + 1)]
        can_split = (
            (rows >= 2 * self._settings.min_leaf_rows) & (clicks > 0) & (clicks < rows)
        )
        is_open = (can_split | (depth == 0)) & (np.arange(len(rows)) >= 2**depth)
        if not is_open.any():
            return None
        level = Level(
            grid=self._bins,
            bins=self._level_bins[self._settings.bins_at(depth)],
            depth=depth,
            splits=self._splits[: 2**depth],
            is_open=is_open,
            candidates=self._draw_candidates(int(is_open.sum())),
            min_leaf_rows=self._settings.min_leaf_rows,
            bootstrap_seed=self._bootstrap_seed,
        )
        if depth >= self._subtracting_levels:
            return FrontierLevel(level)
        parents = np.unique(np.flatnonzero(is_open) // 2)
        smaller_children = 2 * parents + (rows[2 * parents + 1] <= rows[2 * parents])
        return FrontierLevel(
            SiblingLevel(
                **vars(level), is_coarse=self._is_coarse, smaller=smaller_children
            ),
            parents=np.array([histograms[parent] for parent in parents.tolist()]),
            keeps_histograms=depth + 1 < self._subtracting_levels,
        )

    def split_level(self, level: Level, best: Splits, histograms: np.ndarray) -> None:
        """Split every open node of ``level`` with a positive gain. Bin indices in ``best`` refer to the grid.

        ``histograms`` holds the coarse histogram of each open node, or is empty if the next level needs none.
        """
        nodes = np.flatnonzero(level.is_open)
        if histograms.size:
            downcast_histograms = histograms.astype(
                np.min_scalar_type(-1 - int(best.rows.max()))
            )
            self._histograms = dict(
                zip(nodes.tolist(), downcast_histograms.reshape(len(nodes), -1, 2))
            )
        self._rows[nodes], self._clicks[nodes], self._gains[nodes] = (
            best.rows,
            best.clicks,
            best.gain,
        )
        has_gain = best.gain > 0
        nodes = nodes[has_gain]
        self._splits[nodes] = best.bin[has_gain]
        for counts, low_counts in (
            (self._rows, best.low_rows[has_gain]),
            (self._clicks, best.low_clicks[has_gain]),
        ):
            counts[2 * nodes], counts[2 * nodes + 1] = (
                low_counts,
                counts[nodes] - low_counts,
            )

    def nodes(self, max_depth: int) -> np.ndarray:
        """Return the ``NODE_DTYPE`` records down to ``max_depth``, root first."""
        exists = self._rows[: 2 ** (max_depth + 1)] > 0
        node_ids = np.flatnonzero(exists)
        positions = exists.cumsum() - 1
        nodes = np.full(len(node_ids), np.array((LEAF, 0, LEAF, LEAF, 0), NODE_DTYPE))
        nodes["click_rate"] = self._clicks[node_ids] / self._rows[node_ids]
        is_split = (self._splits[node_ids] != LEAF) & (node_ids < 2**max_depth)
        parents = node_ids[is_split]
        nodes["slot"][is_split] = self._bins.slots[self._splits[parents]]
        nodes["threshold"][is_split] = self._bins.thresholds[self._splits[parents]]
        nodes["low_child"][is_split] = positions[2 * parents]
        nodes["high_child"][is_split] = positions[2 * parents + 1]
        return nodes

    def rules(self) -> Iterator[dict]:
        """Yield one rule per node. Rows at or below ``threshold`` go to child 2n, rows in ``category`` to 2n + 1."""
        for node in np.flatnonzero(self._rows).tolist():
            rule = {
                "node_no": node,
                "row_count": int(self._rows[node]),
                "click_count": int(self._clicks[node]),
            }
            if (split := self._splits[node]) != LEAF:
                slot = self._bins.encoding.slots[self._bins.slots[split]]
                rule["input_name"] = slot.input_name
                if self._bins.is_indicator[split]:
                    rule["category"] = slot.category
                else:
                    rule["threshold"] = float(self._bins.thresholds[split])
            yield rule

    def split_shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each split's input index and its share of the tree's total impurity decrease."""
        is_split = self._splits != LEAF
        return (
            self._bins.inputs[self._splits[is_split]],
            self._gains[is_split] / self._gains.sum(),
        )

    def _draw_candidates(self, node_count: int) -> np.ndarray:
        """Return one row of candidate slots per node: all slots for a single tree, a random subset for a forest."""
        width = self._bins.encoding.width
        if self._settings.tree_count == 1:
            return np.tile(np.arange(width, dtype=np.int32), (node_count, 1))
        slots = np.sort(
            self._random.integers(
                width, size=(node_count, math.isqrt(width)), dtype=np.int32
            )
        )
        while (is_duplicate := np.diff(slots, prepend=-1) == 0).any():
            slots[is_duplicate] = self._random.integers(width, size=is_duplicate.sum())
            slots.sort()
        return slots


@dataclass(frozen=True)
class TreeEnsemble:
    """The trained trees of one model."""

    settings: TreeSettings
    encoding: Encoding
    trees: list[TrainedTree]

    def model(self, max_depth: int | None = None) -> TreeModel:
        """Build the click model. Truncating at ``max_depth`` is equivalent to training only to that depth."""
        depth = self.settings.max_depth if max_depth is None else max_depth
        # A bootstrap sample of a tiny dataset can be empty, which produces a tree with no nodes.
        trees = [nodes for tree in self.trees if len(nodes := tree.nodes(depth))]
        roots = np.cumsum([0, *map(len, trees[:-1])])
        return TreeModel(
            self.settings.name,
            self.encoding,
            np.arange(len(trees)) + 1,
            roots,
            np.concatenate(trees),
        )

    def importances(self) -> list[dict]:
        """Rank inputs by descending ``importance``: their share of a tree's impurity decrease, averaged over trees."""
        inputs, shares = map(
            np.concatenate, zip(*(tree.split_shares() for tree in self.trees))
        )
        importance = np.bincount(
            inputs, shares / shares.sum(), minlength=len(MODEL_INPUTS)
        )
        split_counts = np.bincount(inputs, minlength=len(MODEL_INPUTS))
        return [
            {
                "importance_rank": rank,
                "input_name": MODEL_INPUTS[index],
                "importance": float(importance[index]),
                "split_count": int(split_counts[index]),
            }
            for rank, index in enumerate(
                np.argsort(-importance, kind="stable"), start=1
            )
        ]


def train_tree_ensembles(
    examples: Examples,
    settings: Sequence[TreeSettings],
    seed: int = SEED,
    sample_rows: int = THRESHOLD_SAMPLE_ROWS,
) -> list[TreeEnsemble]:
    """Train one ensemble per entry in ``settings``, sharing the passes over the data.

    Candidate thresholds are values from a key-based sample of about ``sample_rows`` rows. Splits are evaluated on
    all rows.
    """
    if examples.row_count == 0:
        raise ValueError("There are no rows to train on.")
    encoding = examples.encoding
    sample = sample_numbers(examples, sample_rows)
    bin_limits = {
        config.bins_at(depth)
        for config in settings
        for depth in range(config.max_depth)
    }
    thresholds = {
        limit: [choose_thresholds(values, limit) for values in sample]
        for limit in bin_limits
    }
    level_bins = {
        limit: Bins(encoding, level_thresholds)
        for limit, level_thresholds in thresholds.items()
    }
    grid = Bins(
        encoding,
        [
            np.unique(np.concatenate(bin_edges))
            for bin_edges in zip(*thresholds.values())
        ],
    )
    grid_indices = {bins: grid.covering(bins) for bins in level_bins.values()}

    def init_ensemble(config: TreeSettings) -> TreeEnsemble:
        rngs = np.random.default_rng(seed).spawn(config.tree_count)
        trees = [
            TrainedTree(config, grid, level_bins, rng, examples.row_count)
            for rng in rngs
        ]
        return TreeEnsemble(config, encoding, trees)

    ensembles = [init_ensemble(config) for config in settings]
    trees, depth = [tree for ensemble in ensembles for tree in ensemble.trees], 0
    with even_training_set(examples, grid.binned) as training:
        while levels := {
            tree: level for tree in trees if (level := tree.open_level(depth))
        }:
            split_results = _find_splits(training, grid, list(levels.values()))
            for (tree, (level, _, _)), (best, histograms) in zip(
                levels.items(), split_results
            ):
                tree.split_level(
                    level,
                    best._replace(
                        bin=grid_indices[level.bins][best.bin.astype(np.intp)]
                    ),
                    histograms,
                )
            depth += 1
    return ensembles


def fit_tree_models(
    examples: Examples, settings: Sequence[TreeSettings], seed: int = SEED
) -> list[TreeModel]:
    """Run ``train_tree_ensembles`` and return the click model of each ensemble."""
    return (
        [
            ensemble.model()
            for ensemble in train_tree_ensembles(examples, settings, seed)
        ]
        if settings
        else []
    )


def count_levels(
    grid: Bins, levels: Sequence[Level], blocks: Iterator[np.ndarray]
) -> list[np.ndarray]:
    """Compute each level's histograms from blocks of rows binned on ``grid``."""
    histograms = [np.zeros(level.length, np.int64) for level in levels]
    splits = np.unique(np.concatenate([level.top_splits for level in levels]))
    level_bins = {level.bins for level in levels}
    node_count = max(len(part.candidates) for level in levels for part in level.parts)
    for rows in rebatch(blocks, slab_rows(len(splits))):
        slab = Slab(rows, grid, level_bins, splits, node_count, len(levels))
        for level, counts in zip(levels, histograms):
            counts += level.count(slab)
        del slab
    return histograms


def _find_splits(
    training: TrainingSet, grid: Bins, opened: Sequence[FrontierLevel]
) -> list[tuple[Splits, np.ndarray]]:
    def select_splits(index: int, counts: np.ndarray) -> np.ndarray:
        level, parent_histograms, keeps_histograms = opened[index]
        counts, histograms = (
            (counts, [])
            if parent_histograms is None
            else level.complete(counts, parent_histograms)
        )
        return np.concatenate(
            [*level.best_splits(counts), histograms if keeps_histograms else []],
            axis=None,
        )

    levels = [frontier.level for frontier in opened]
    field_count = len(Splits._fields)
    results = training.totals(
        partial(count_levels, grid, levels),
        [level.length for level in levels],
        select_splits,
    )
    unpacked = (
        np.split(result, [field_count * len(level.candidates)])
        for level, result in zip(levels, results)
    )
    return [
        (Splits(*columns.reshape(field_count, -1)), histograms)
        for columns, histograms in unpacked
    ]
