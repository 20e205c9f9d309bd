"""Exact nearest-neighbour search in low dimensions, without comparing all pairs.

A k-d tree partitions the space into cells with roughly equal target counts. Each query point searches its own cell to
bound the distance to its neighbours, and then every cell within that bound. Query points are deduplicated first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.functions.sql import named_columns
from clickloom.runtime import materialize, scratch_tables

TARGETS_PER_CELL = 1024
MAX_SAMPLE_TARGETS = 2**19
SAMPLES_PER_CELL = 32
POINTS_PER_TASK = 2**14
DISTANCES_PER_BATCH = 2**17


@dataclass(frozen=True)
class Cut:
    """A k-d tree node that splits on ``axis``. Each child is either another split or a leaf cell id."""

    axis: int
    at: float
    low: "Cut | int"
    high: "Cut | int"


def mean_nearest_distances(
    points: DataFrame, targets: DataFrame, k: int, cell_targets: int = TARGETS_PER_CELL
) -> DataFrame:
    """Compute each distinct ``point``'s mean Euclidean ``distance`` to its ``k`` nearest targets, or to all if fewer.

    Both tables must have an array column ``point`` of finite numbers. Duplicate targets count separately.
    """
    with scratch_tables(points.sparkSession, "neighbours") as store:
        distinct_targets = store(
            targets.groupBy("point").agg(
                *named_columns(copies=f"least(count(*), {k})", radius="0D")
            )
        )
        if not (target_count := distinct_targets.count()):
            return points.limit(0).selectExpr("point", "0D AS distance")
        sample_size = min(
            math.ceil(target_count / cell_targets) * SAMPLES_PER_CELL,
            MAX_SAMPLE_TARGETS,
            target_count,
        )
        sample = _to_point_matrix(
            distinct_targets.filter(
                f"pmod(xxhash64(point), {target_count}) < {sample_size}"
            ).toArrow()
        )
        tree = _build_kd_tree(
            sample, max(cell_targets * sample_size // target_count, 2 * k), k
        )
        indexed_targets = store(_explode_candidate_cells(distinct_targets, tree))
        indexed_queries = store(
            _explode_candidate_cells(
                points.select("point").distinct().selectExpr("point", "0D AS radius"),
                tree,
            )
        )
        search_radii = _find_nearest_in_cells(
            indexed_queries, indexed_targets, k
        ).selectExpr("point", "array_max(nearest) AS radius")
        candidates = _find_nearest_in_cells(
            store(_explode_candidate_cells(search_radii, tree)), indexed_targets, k
        )
        nearest_expr = f"slice(sort_array(flatten(collect_list(nearest))), 1, {k})"
        merged = candidates.groupBy("point").agg(*named_columns(nearest=nearest_expr))
        mean_expr = (
            "aggregate(nearest, 0D, (total, next) -> total + next) / size(nearest)"
        )
        return materialize(
            merged.selectExpr("point", f"{mean_expr} AS distance"),
            "neighbour-distances",
        )


def _build_kd_tree(
    sample: np.ndarray, cell_size: int, k: int, first_cell_id: int = 0
) -> Cut | int:
    """Recursively split a sample near the median of its highest-variance axis, keeping at least ``k`` targets per cell."""
    if len(sample) > cell_size:
        for axis in np.argsort(-sample.std(axis=0)).tolist():
            values, counts = np.unique(sample[:, axis], return_counts=True)
            split_value = float(
                values[np.abs(counts.cumsum() - len(sample) / 2).argmin()]
            )
            low = sample[sample[:, axis] <= split_value]
            high = sample[sample[:, axis] > split_value]
            if min(len(low), len(high)) >= k:
                children = _build_kd_tree(
                    low, cell_size, k, first_cell_id
                ), _build_kd_tree(high, cell_size, k, first_cell_id + len(low))
                return Cut(axis, split_value, *children)
    return first_cell_id


def _explode_candidate_cells(points: DataFrame, tree: Cut | int) -> DataFrame:
    """Emit each row once for every ``cell`` that may lie within its ``radius``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            coordinates = _to_point_matrix(pa.table(batch))
            radii = batch["radius"].to_numpy()
            pending = [(tree, np.arange(batch.num_rows))]
            assignments = []
            while pending:
                node, indices = pending.pop()
                if not isinstance(node, Cut):
                    assignments.append(np.stack([indices, np.full(len(indices), node)]))
                elif len(indices):
                    offsets = coordinates[indices, node.axis] - node.at
                    pending += [
                        (node.low, indices[offsets <= radii[indices]]),
                        (node.high, indices[offsets > -radii[indices]]),
                    ]
            indices, cells = np.hstack(assignments)
            yield batch.take(indices).append_column("cell", pa.array(cells))

    return points.mapInArrow(
        assign_cells, points.schema.toNullable().add("cell", "long")
    )


def _find_nearest_in_cells(queries: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Find each query row's distances to the ``k`` nearest targets in its cell. Hot cells are salted to limit skew."""

    def compute_nearest_distances(
        query_table: pa.Table, target_table: pa.Table
    ) -> pa.Table:
        query_matrix = _to_point_matrix(query_table)
        target_matrix = (
            _to_point_matrix(target_table)
            .repeat(target_table["copies"].to_numpy(), axis=0)
            .T.copy()
        )
        neighbour_count = min(k, target_matrix.shape[1])
        nearest = []
        for block in np.array_split(
            query_matrix,
            math.ceil(len(query_matrix) * target_matrix.shape[1] / DISTANCES_PER_BATCH),
        ):
            squared_distances = sum(
                (query_coords[:, None] - target_coords) ** 2
                for query_coords, target_coords in zip(block.T, target_matrix)
            )
            nearest.append(
                np.sqrt(
                    np.partition(squared_distances, neighbour_count - 1)[
                        :, :neighbour_count
                    ]
                )
            )
        distance_lists = pa.ListArray.from_arrays(
            np.arange(len(query_matrix) + 1) * neighbour_count,
            np.concatenate(nearest, axis=None),
        )
        return pa.table({"point": query_table["point"], "nearest": distance_lists})

    salt_counts = queries.groupBy("cell").agg(
        *named_columns(lanes=f"ceil(count(*) / {POINTS_PER_TASK})")
    )
    salted_queries = queries.join(salt_counts, "cell").selectExpr(
        "cell", "pmod(xxhash64(point), lanes) AS lane", "point"
    )
    replicated_targets = targets.join(salt_counts, "cell").selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS lane"
    )
    cogrouped = salted_queries.groupBy("cell", "lane").cogroup(
        replicated_targets.groupBy("cell", "lane")
    )
    return cogrouped.applyInArrow(
        compute_nearest_distances, "point array<double>, nearest array<double>"
    )


def _to_point_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1 if table.num_rows else 0)
    )
