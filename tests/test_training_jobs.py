"""Tests that trained models outperform the historical CTR baseline on held-out data."""

import math
from datetime import timedelta

import numpy as np
import pytest
from clickloom.jobs.validation import backtest_weekly
from clickloom.operators.features import build_features
from clickloom.plans import etl_sql, inputs, preparation, training
from clickloom.schemas import MODEL_INPUTS
from tests.builders import (
    NOON,
    make_model_rows,
    make_learnable_impressions,
    pairwise_auc,
    make_table,
)
from tests.comparing import assert_same_rows, connect


@pytest.fixture(scope="module")
def rows(spark, medium_dir):
    return inputs.load_model_rows(spark, medium_dir).toPandas()


@pytest.fixture(scope="module")
def history_auc(rows):
    return pairwise_auc(rows.clicked, rows.historical_ctr)


@pytest.fixture(scope="module")
def with_inputs(spark, medium_dir, rows):
    """Join scored rows to their inputs, checking that the split is standard and equal inputs get equal scores."""
    expected_split = preparation.stratified_split(spark, medium_dir).toArrow()

    def validate_and_join(scored_df):
        assert_same_rows(
            scored_df.select(expected_split.column_names).toArrow(), expected_split
        )
        joined = scored_df.toPandas().merge(rows.drop_duplicates())
        assert joined.score.between(0, 1).all()
        assert (
            joined.groupby(list(MODEL_INPUTS), dropna=False).score.nunique().eq(1).all()
        )
        return joined[~joined.is_test], joined[joined.is_test]

    return validate_and_join


def log_loss(labels, scores):
    return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()


def compute_auc_gain_over_historical_ctr(test):
    return pairwise_auc(test.clicked, test.score) - pairwise_auc(
        test.clicked, test.historical_ctr
    )


def test_tree_scores_equal_leaf_training_ctr(spark, medium_dir, with_inputs):
    train, test = with_inputs(training.decision_tree_scores(spark, medium_dir))
    leaf_stats = train.groupby("leaf_id").clicked.agg(["mean", "size"])
    assert 20 <= len(leaf_stats) <= 256 and leaf_stats["size"].min() >= 50
    for split in (train, test):
        np.testing.assert_allclose(split.score, leaf_stats["mean"][split.leaf_id])
    assert compute_auc_gain_over_historical_ctr(test) > 0


@pytest.mark.parametrize(
    "query", [training.random_forest_scores, training.network_scores]
)
def test_forest_and_network_scores_are_calibrated_and_beat_historical_ctr(
    spark, medium_dir, with_inputs, query
):
    train, test = with_inputs(query(spark, medium_dir))
    assert train.score.mean() == pytest.approx(train.clicked.mean(), abs=0.01)
    assert compute_auc_gain_over_historical_ctr(test) > 0.02
    assert log_loss(test.clicked, test.score) < log_loss(
        test.clicked, train.clicked.mean()
    )


def test_tree_model_with_higher_auc_is_marked_best(
    spark, medium_dir, rows, history_auc
):
    tree, forest = sorted(training.train_tree_models_job(spark, medium_dir).collect())
    assert (tree.test_rows, tree.train_rows + tree.test_rows) == (
        math.ceil(len(rows) / 5),
        len(rows),
    )
    assert (
        forest.roc_auc > tree.roc_auc > history_auc
        and forest.is_best
        and not tree.is_best
    )


def test_network_training_loss_decreases(spark, medium_dir, history_auc):
    epochs = sorted(training.train_network_job(spark, medium_dir).collect())
    assert [row.epoch for row in epochs] == list(range(1, 9))
    assert (
        epochs[-1].train_loss < epochs[0].train_loss and epochs[0].roc_auc > history_auc
    )


def test_all_three_models_rank_above_base_rate(spark, medium_dir, history_auc):
    metrics = (
        training.compare_three_models(spark, medium_dir)
        .toPandas()
        .sort_values("auc_rank")
        .set_index("model_name")
    )
    assert (
        metrics.roc_auc.is_monotonic_decreasing
        and (metrics.roc_auc[:3] > history_auc).all()
    )
    assert (
        metrics.auc_rank["base_rate"],
        metrics.roc_auc["base_rate"],
        metrics.test_clicks.nunique(),
    ) == (4, 0.5, 1)
    assert (
        metrics.log_loss[["random_forest", "neural_net"]].max()
        < metrics.log_loss["base_rate"]
    )


def test_saved_best_model_scores_every_valid_request(spark, medium_dir, rows):
    requests = inputs.load_valid_requests(spark, medium_dir).toPandas()
    scored = (
        training.train_and_serve_job(spark, medium_dir)
        .toPandas()
        .merge(requests, how="outer", validate="1:1")
    )
    assert len(scored) == len(requests) and set(scored.model_used) == {"random_forest"}
    assert scored.click_probability.mean() == pytest.approx(
        rows.clicked.mean(), abs=0.05
    )
    low_ctr_score, high_ctr_score = scored.groupby(
        scored.historical_ctr > scored.historical_ctr.median()
    ).click_probability.mean()
    assert low_ctr_score < high_ctr_score


def test_cross_validation_selects_depth_with_highest_mean_auc(
    spark, medium_dir, rows, history_auc
):
    metrics = (
        training.cross_validate_tree(spark, medium_dir).toPandas().sort_values("fold")
    )
    for _, folds in metrics.groupby("max_depth"):
        assert list(folds.test_clicks) == [
            (rows.clicked.sum() + 2 - fold) // 3 for fold in range(3)
        ]
        assert folds.test_rows.sum() == len(rows) and list(
            folds.mean_auc
        ) == pytest.approx([folds.roc_auc.mean()] * 3)
    mean_aucs = metrics.groupby("max_depth").mean_auc.first()
    assert metrics.is_best.equals(
        metrics.max_depth == mean_aucs.idxmax()
    ) and mean_aucs.max() > max(mean_aucs[2], history_auc)


def test_backtest_trains_on_all_earlier_weeks(spark, medium_dir, rows):
    weeks = rows.received_at.dt.to_period("W").dt.start_time.dt.date
    metrics = sorted(training.weekly_backtest(spark, medium_dir).collect())
    assert [row[:4] for row in metrics] == [
        (
            week,
            (weeks < week).sum(),
            (weeks == week).sum(),
            rows.clicked[weeks == week].sum(),
        )
        for week in sorted(set(weeks))[1:]
    ]
    last_week_rows = rows[weeks == weeks.max()]
    assert metrics[-1].roc_auc > pairwise_auc(
        last_week_rows.clicked, last_week_rows.historical_ctr
    )
    assert metrics[-1].mean_score == pytest.approx(
        last_week_rows.clicked.mean(), abs=0.04
    )


def test_backtest_does_not_leak_future_data(spark):
    weeks = [
        [
            row | {"received_at": NOON + timedelta(weeks=2 * week)}
            for row in make_learnable_impressions(300, seed=week)
        ]
        for week in range(3)
    ]
    partial_run, full_run = (
        backtest_weekly(make_model_rows(spark, sum(weeks[:count], []))).collect()
        for count in (2, 3)
    )
    assert (
        len(full_run) == 2
        and full_run[0][:4] == partial_run[0][:4]
        and full_run[0][4:] == pytest.approx(partial_run[0][4:])
    )


def test_end_to_end_job_row_counts_reconcile(spark, medium_dir):
    (summary,) = training.end_to_end_job(spark, medium_dir).collect()
    conn = connect(medium_dir)
    features = conn.sql(etl_sql.CSV_FEATURE_ROWS).df()
    trainable_count = (
        features.clicked.isin([0, 1]) & features.session_length_log.notna()
    ).sum()
    assert summary[:3] == (
        len(conn.sql(etl_sql.CSV_IMPRESSIONS).df()),
        len(features),
        features.user_id.nunique(),
    )
    assert (summary.train_rows + summary.test_rows, summary.test_rows) == (
        trainable_count,
        math.ceil(trainable_count / 5),
    )
    assert summary.silhouette > 0 and summary.best_model == "random_forest"
    assert min(summary.forest_auc, summary.network_auc) > pairwise_auc(
        features.clicked, features.historical_ctr
    )
