"""Tests for clustering and cluster quality metrics against brute-force implementations."""

import numpy as np
import pandas as pd
import pytest

from clickloom.jobs.segmentation import segment_users
from clickloom.models.segments import (
    SegmentModel,
    filter_finite_profiles,
    fit_segments,
    refine_segments,
)
from clickloom.operators.segments import segment_silhouettes
from clickloom.plans import inputs, segments
from clickloom.runtime import materialize, create_small_df
from clickloom.schemas import PROFILE_MEASURES
from clickloom.sources.model_store import load_segment_model
from tests.builders import cluster_of


def create_profiles_df(spark, points):
    records = (
        {"user_id": user_id, **dict(zip(PROFILE_MEASURES, point))}
        for user_id, point in enumerate(points)
    )
    return create_small_df(
        spark,
        records,
        "user_id bigint, " + ", ".join(f"{name} double" for name in PROFILE_MEASURES),
    )


def compute_squared_distances(points, other_points):
    return sum((x[:, None] - y) ** 2 for x, y in zip(points.T, other_points.T))


def compute_pairwise_silhouettes(points, labels):
    distances = compute_squared_distances(points, points)
    segment_ids = np.unique(labels)
    is_member = labels[:, None] == segment_ids
    with np.errstate(invalid="ignore"):
        mean_distances = distances @ is_member / (is_member.sum(axis=0) - is_member)
        intra_dist = mean_distances[is_member]
        inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=1)
        return np.nan_to_num(
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
        )


def load_points_and_centers(spark, data_dir):
    model = load_segment_model(spark, data_dir)
    profiles_pdf = filter_finite_profiles(
        inputs.load_profiles(spark, data_dir)
    ).toPandas()[list(PROFILE_MEASURES)]
    return (
        profiles_pdf.to_numpy() / model.divisors,
        np.array(list(model.centers.values())),
        model.divisors,
    )


def validate_and_score_assignment(
    scaled_pdf: pd.DataFrame, assignment: pd.DataFrame, k: int
) -> float:
    """Validate an assignment of all users to k segments and return the fraction of variance unexplained."""
    assert sorted(assignment.user_id) == sorted(scaled_pdf.index) and set(
        assignment.segment
    ) == set(range(k))
    points = scaled_pdf.loc[assignment.user_id].to_numpy()
    labels = assignment.segment.to_numpy()
    centers = np.array([points[labels == segment].mean(axis=0) for segment in range(k)])
    assert (
        compute_squared_distances(points, centers).argmin(axis=1) == labels
    ).mean() >= 0.9
    assert list(assignment.silhouette.unique()) == pytest.approx(
        [compute_pairwise_silhouettes(points, labels).mean()]
    )
    return ((points - centers[labels]) ** 2).sum() / (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.fixture(scope="module")
def scaled(spark, medium_dir):
    return (
        segments.scale_user_profiles(spark, medium_dir).toPandas().set_index("user_id")
    )


def test_four_segments_keep_unexplained_variance_within_threshold(
    spark, medium_dir, scaled
):
    assert (
        validate_and_score_assignment(
            scaled, segments.segment_users_job(spark, medium_dir).toPandas(), 4
        )
        <= 0.72
    )


def test_selects_segment_count_with_highest_silhouette(spark, medium_dir, scaled):
    actual_pdf = segments.choose_segment_count(spark, medium_dir).toPandas()
    unexplained_var = {
        k: validate_and_score_assignment(scaled, assignment, k)
        for k, assignment in actual_pdf.groupby("k")
    }
    assert (
        list(unexplained_var) == list(range(2, 9))
        and unexplained_var[8] < unexplained_var[4] < unexplained_var[2]
    )
    assert actual_pdf.is_best.equals(
        actual_pdf.k == actual_pdf.groupby("k").silhouette.first().idxmax()
    )


def test_segments_are_independent_of_core_count_and_partitioning(spark):
    profiles_df = create_profiles_df(
        spark, np.random.default_rng(0).exponential(size=(40_000, 6))
    )
    models = []
    for cores in (1, 5):
        with cluster_of(spark, cores):
            models += fit_segments(
                materialize(profiles_df.repartition(cores, "observed_ctr"), "profiles"),
                [4],
            )
    first, second = models
    np.testing.assert_allclose(
        list(first.centers.values()), list(second.centers.values())
    )


def test_recovers_synthetic_clusters_and_reloaded_model_matches(spark, tmp_path):
    true_labels = np.arange(90) % 3
    points = np.random.default_rng(0).normal(
        10 * true_labels[:, None], 0.1, (90, 6)
    ) * [1, 1, 500, 1, 0, 1]
    profiles_df = create_profiles_df(spark, [*points, [1, 1, -np.inf, 1, 1, 1]])
    profiles_df.write.parquet(f"{tmp_path}/profiles")
    result = segment_users(spark, f"{tmp_path}/profiles", str(tmp_path), k=3)
    segment_by_user = dict(spark.read.parquet(f"{tmp_path}/user_segments").collect())
    assert (
        result.silhouette > 0.99
        and len(
            {
                (true_labels[user_id], segment)
                for user_id, segment in segment_by_user.items()
            }
        )
        == 3
    )
    reloaded = load_segment_model(spark, f"{tmp_path}/segment_model")
    assert dict(
        reloaded.assign(profiles_df).select("user_id", "segment").collect()
    ) == segment_by_user | {90: None}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_saved_segment_silhouettes_match_pairwise_computation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points, centers, _ = load_points_and_centers(spark, data_dir)
    labels = compute_squared_distances(points, centers).argmin(axis=1)
    scores = compute_pairwise_silhouettes(points, labels)
    expected = [
        (label, (labels == label).sum(), scores[labels == label].mean(), scores.mean())
        for label in set(labels)
    ]
    np.testing.assert_allclose(
        sorted(segments.saved_segment_silhouette(spark, data_dir).collect()),
        sorted(expected),
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refined_centers_match_reference_lloyd_iterations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points, centers, divisors = load_points_and_centers(spark, data_dir)
    iterations, max_shift = 0, np.inf
    while iterations < 20 and max_shift > 1e-4:
        clusters = [
            points[compute_squared_distances(points, centers).argmin(axis=1) == segment]
            for segment in range(4)
        ]
        means = np.array(
            [
                members.mean(axis=0) if len(members) else center
                for members, center in zip(clusters, centers)
            ]
        )
        iterations, max_shift, centers = (
            iterations + 1,
            np.linalg.norm(means - centers, axis=1).max(),
            means,
        )
    expected = [
        (segment, iterations, len(clusters[segment]), *centers[segment] * divisors)
        for segment in range(4)
    ]
    np.testing.assert_allclose(
        sorted(segments.refine_segment_centers(spark, data_dir).collect()), expected
    )


def test_ties_resolve_to_lowest_segment_id_and_empty_segment_keeps_center(spark):
    model = SegmentModel((1.0,) * 6, {5: (2.0,) * 6, 3: (0.0,) * 6})
    profiles_df = create_profiles_df(spark, [[1.0] * 6] * 2)
    refined = refine_segments(profiles_df, model)
    assert (refined.model.centers, refined.user_counts) == (
        {3: (1.0,) * 6, 5: (2.0,) * 6},
        {3: 2, 5: 0},
    )
    assert segment_silhouettes(profiles_df, model) == [
        {"segment": 3, "user_count": 2, "silhouette": None, "overall_silhouette": None}
    ]
