"""User segments: k-means on profiles scaled to unit variance."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.draws import uniform
from clickloom.functions.sql import array, double, is_finite, with_expressions
from clickloom.operators.array_sums import sum_over_partitions
from clickloom.operators.scaling import fit_unit_variance
from clickloom.runtime import create_small_df
from clickloom.schemas import PROFILE_MEASURES, SEED, TABLE_SCHEMAS

SEGMENT_COUNT = 4
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
INIT_SAMPLE_USERS = 2**14
INIT_ATTEMPTS = 4

_IS_FINITE = " AND ".join(is_finite(measure) for measure in PROFILE_MEASURES)


def filter_finite_profiles(profiles: DataFrame) -> DataFrame:
    """Keep finite profiles so that distances are defined. One infinite session makes a user's mean infinite."""
    return profiles.filter(_IS_FINITE)


def squared_distance(point: Sequence[float]) -> str:
    """Build a SQL expression for the squared distance from a user's scaled profile to ``point``."""
    coordinates = zip(SegmentModel.SCALED_COLUMNS, point)
    return " + ".join(
        f"pow({column} - {double(value)}, 2)" for column, value in coordinates
    )


@dataclass(frozen=True)
class SegmentModel:
    """A fitted k-means model: the scaling divisors and each segment's cluster center in scaled units."""

    SCALED_COLUMNS: ClassVar[tuple[str, ...]] = tuple(
        f"scaled_{measure}" for measure in PROFILE_MEASURES
    )

    divisors: tuple[float, ...]
    centers: dict[int, tuple[float, ...]]

    def with_nearest_center(self, profiles: DataFrame) -> DataFrame:
        """Add ``SCALED_COLUMNS``, ``segment`` and ``squared_distance`` to finite profiles. Ties go to the lowest ID."""
        measures = zip(self.SCALED_COLUMNS, PROFILE_MEASURES, self.divisors)
        # Non-nullable columns avoid a null check in every distance term, which keeps the generated code small.
        scaled = {
            column: f"coalesce({name} / {double(divisor)}, double('nan'))"
            for column, name, divisor in measures
        }
        candidates = array(
            f"struct({squared_distance(center)} AS squared_distance, {segment}L AS segment)"
            for segment, center in self.centers.items()
        )
        nearest_df = with_expressions(
            with_expressions(profiles, **scaled), _nearest=f"array_min({candidates})"
        )
        return nearest_df.selectExpr(
            "* EXCEPT (_nearest)", "_nearest.segment", "_nearest.squared_distance"
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the nearest center's ``segment`` and ``squared_distance``. Both are null for non-finite profiles."""
        nearest_df = self.with_nearest_center(profiles).drop(*self.SCALED_COLUMNS)
        output_cols = ("segment", "squared_distance")
        return with_expressions(
            nearest_df,
            **{name: f"IF({_IS_FINITE}, {name}, NULL)" for name in output_cols},
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a ``saved_centers`` table."""
        records = (
            {"segment": segment, "center": center, "divisors": self.divisors}
            for segment, center in self.centers.items()
        )
        return create_small_df(spark, records, TABLE_SCHEMAS["saved_centers"])


def fit_segments(
    profiles: DataFrame,
    k_values: Sequence[int],
    seed: int = SEED,
    sample_size: int = INIT_SAMPLE_USERS,
) -> list[SegmentModel]:
    """Fit one k-means model per value in ``k_values`` on materialized, finite profiles, sharing passes over the data.

    Lloyd's algorithm runs on all users. It is initialized from the best of several fits to a weighted sample of about
    ``sample_size`` users that oversamples outliers (Bachem, Lucic and Krause, 2018). Users are sampled by a hash of
    their ID, so, unlike with MLlib, the result does not depend on partitioning, row order or Spark cluster size.
    """
    scaler = fit_unit_variance(profiles, centered=True)
    if scaler.row_count == 0:
        raise ValueError("There are no user profiles to cluster.")
    moments = zip(PROFILE_MEASURES, scaler.centers, scaler.spreads)
    squared_norm = " + ".join(
        f"pow(({name} - {double(mean)}) / {double(std)}, 2)"
        for name, mean, std in moments
    )
    half_fraction = double(sample_size / scaler.row_count / 2)
    sample_prob = (
        f"least((1 + ({squared_norm}) / {len(PROFILE_MEASURES)}) * {half_fraction}, 1)"
    )
    sampled_df = with_expressions(profiles, chance=sample_prob).filter(
        f"{uniform('user_id', 'start', seed)} < chance"
    )
    sample = (
        sampled_df.select("user_id", "chance", *PROFILE_MEASURES)
        .toArrow()
        .sort_by("user_id")
    )
    points = _scale_profiles(sample, scaler.spreads)
    weights = 1 / sample["chance"].to_numpy()
    initial_models = [
        SegmentModel(
            scaler.spreads,
            _centers_by_segment(range(k), _init_centers(points, weights, k, seed)),
        )
        for k in k_values
    ]
    return [
        result.model for result in _refine_all(profiles, initial_models, MAX_ITERATIONS)
    ]


class RefinementResult(NamedTuple):
    """A refined model, its iteration count and the user count per segment in the final iteration."""

    model: SegmentModel
    iterations: int
    user_counts: dict[int, int]


def refine_segments(
    profiles: DataFrame, model: SegmentModel, max_iterations: int = MAX_ITERATIONS
) -> RefinementResult:
    """Run Lloyd's algorithm on finite profiles, warm-started from the model's centers to keep segment IDs stable.

    Each iteration is one pass over the materialized profiles. Empty clusters keep their previous center.
    """
    return _refine_all(profiles, [model], max_iterations)[0]


def _refine_all(
    profiles: DataFrame, models: Sequence[SegmentModel], max_iterations: int
) -> list[RefinementResult]:
    """Refine models that share the same divisors. Each model is excluded from further passes once it converges."""
    measures_df = profiles.select(*PROFILE_MEASURES)
    divisors = models[0].divisors
    num_partitions = measures_df.rdd.getNumPartitions()
    results = [RefinementResult(model, 0, {}) for model in models]
    active = {
        index: np.array([center for _, center in sorted(model.centers.items())])
        for index, model in enumerate(models)
    }

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        sums = [np.zeros(centers.size + len(centers)) for centers in active.values()]
        for points in (_scale_profiles(batch, divisors) for batch in batches):
            for total, centers in zip(sums, active.values()):
                total += _cluster_sums(points, np.ones(points.shape[1]), centers)
        return sums

    for iteration in range(1, max_iterations + 1):
        lengths = [centers.size + len(centers) for centers in active.values()]
        for index, sums in zip(
            list(active),
            sum_over_partitions(measures_df, num_partitions, sum_partition, lengths),
        ):
            active[index], converged = _update_centers(active[index], sums)
            segments = sorted(models[index].centers)
            model = replace(
                models[index], centers=_centers_by_segment(segments, active[index])
            )
            results[index] = RefinementResult(
                model, iteration, dict(zip(segments, map(int, sums)))
            )
            if converged:
                del active[index]
        if not active:
            break
    return results


def _init_centers(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best of several k-means++ fits to a sample. Fewer than ``k`` distinct points yield fewer centers."""
    candidates = []
    for rng in np.random.default_rng(seed).spawn(INIT_ATTEMPTS):
        centers, costs = np.empty((0, len(points))), weights
        while len(centers) < k and costs.any():
            centers = np.vstack(
                [centers, points[:, rng.choice(len(costs), p=costs / costs.sum())]]
            )
            costs = weights * _squared_distances(points, centers).min(axis=0)
        for _ in range(2 * MAX_ITERATIONS):
            centers, converged = _update_centers(
                centers, _cluster_sums(points, weights, centers)
            )
            if converged:
                break
        candidates.append(centers)
    return min(
        candidates,
        key=lambda centers: np.float32(
            weights @ _squared_distances(points, centers).min(axis=0)
        ),
    )


def _scale_profiles(
    profiles: pa.Table | pa.RecordBatch, divisors: Sequence[float]
) -> np.ndarray:
    """Return the scaled profiles as an array with one row per measure."""
    return np.array(
        [
            profiles[name].to_numpy() / divisor
            for name, divisor in zip(PROFILE_MEASURES, divisors)
        ]
    )


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.array(
        [
            sum((values - coord) ** 2 for values, coord in zip(points, center))
            for center in centers
        ]
    )


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return a flat array of per-cluster total weights, followed by per-cluster weighted sums for each measure."""
    labels = _squared_distances(points, centers).argmin(axis=0)
    return np.concatenate(
        [
            np.bincount(labels, values, len(centers))
            for values in (weights, *(points * weights))
        ]
    )


def _update_centers(centers: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the new cluster means and whether all centers have converged within ``TOLERANCE``."""
    weights, totals = np.split(sums.reshape(-1, len(centers)).T, [1], axis=1)
    means = np.divide(totals, weights, centers.copy(), where=weights > 0)
    return means, np.linalg.norm(means - centers, axis=1).max() <= TOLERANCE


def _centers_by_segment(
    segments: Sequence[int], centers: np.ndarray
) -> dict[int, tuple[float, ...]]:
    return dict(zip(segments, map(tuple, centers.tolist())))
