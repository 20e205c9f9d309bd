"""Tests that point-in-time profiles and nearest neighbours match brute-force results."""

import numpy as np
import pandas as pd
import pytest

from clickloom.jobs.audiences import build_audience
from clickloom.operators.history import profiles_as_of
from clickloom.operators.neighbours import mean_nearest_distances
from clickloom.plans import inputs, segments
from clickloom.runtime import create_small_df


def compute_mean_knn_distance_brute_force(points, targets):
    return np.sort(np.linalg.norm(points[:, None] - targets, axis=2))[:, :5].mean(
        axis=1
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_point_in_time_profiles_aggregate_only_prior_rows_per_user(
    spark, request, folder
):
    features_df = inputs.feature_rows(spark, request.getfixturevalue(folder))
    rows = features_df.toPandas()
    profiles = profiles_as_of(features_df).collect()
    assert sorted(row.impression_id for row in profiles) == sorted(rows.impression_id)
    for row in profiles:
        versions = rows[rows.impression_id == row.impression_id]
        assert row.as_of == pd.concat([versions.shown_at, versions.received_at]).min()
        history = rows[(rows.user_id == row.user_id) & (rows.received_at < row.as_of)]
        means = [
            history[name].mean()
            for name in (
                "historical_ctr",
                "clicked",
                "session_length_sec",
                "is_peak_hour",
            )
        ]
        expected = [*means[:3], len(history), history.ad_category.nunique(), means[3]]
        np.testing.assert_allclose(np.array(row[4:], float), expected)


@pytest.mark.parametrize("target_count", [0, 3, 900])
def test_nearest_neighbours_are_exact_across_cells_and_tasks(
    spark, monkeypatch, target_count
):
    monkeypatch.setattr("clickloom.operators.neighbours.POINTS_PER_TASK", 40)
    rng = np.random.default_rng(0)
    points, targets = (
        np.round(rng.standard_cauchy((count, 3)) * [1, 1, 3])
        for count in (400, target_count)
    )
    dfs = [
        create_small_df(
            spark, ({"point": row} for row in vectors), "point array<double>"
        )
        for vectors in (points, targets)
    ]
    actual = {
        tuple(row.point): row.distance
        for row in mean_nearest_distances(*dfs, 5, cell_targets=50).collect()
    }
    expected = (
        dict(
            zip(
                map(tuple, points),
                compute_mean_knn_distance_brute_force(points, targets),
            )
        )
        if target_count
        else {}
    )
    assert actual == pytest.approx(expected)


def test_lookalike_audience_is_nearest_decile_of_non_clickers(spark, medium_dir):
    scaled = (
        segments.scale_user_profiles(spark, medium_dir).toPandas().set_index("user_id")
    )
    clicks = (
        inputs.feature_rows(spark, medium_dir)
        .where("ad_category = 'gaming' AND clicked = 1")
        .toPandas()
    )
    actual = (
        segments.lookalike_audience_job(spark, medium_dir)
        .toPandas()
        .sort_values(["distance", "user_id"])
    )
    assert set(actual.user_id) == set(scaled.index) - set(clicks.user_id)
    expected = compute_mean_knn_distance_brute_force(
        scaled.loc[actual.user_id].to_numpy(), scaled.drop(actual.user_id).to_numpy()
    )
    np.testing.assert_allclose(actual.distance, expected, atol=1e-9)
    assert list(actual.in_audience) == [
        rank < len(actual) / 10 for rank in range(len(actual))
    ]


def test_audience_is_empty_without_clickers(spark, small_dir, tmp_path):
    inputs.load_profiles(spark, small_dir).write.parquet(f"{tmp_path}/profiles")
    paths = (
        inputs.feature_path(spark, small_dir),
        f"{tmp_path}/profiles",
        f"{tmp_path}/audience",
    )
    assert (
        build_audience(spark, *paths, "no such category").count()
        == spark.read.parquet(paths[2]).count()
        == 0
    )
