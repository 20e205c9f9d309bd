"""Tests for neural network numerics, distributed training and the logistic regression baseline."""

from dataclasses import replace

import numpy as np
import pytest

from clickloom.jobs import refresh
from clickloom.models.inference import score
from clickloom.models.network import Network, sigmoid
from clickloom.operators.features import build_features
from clickloom.plans import inputs, training
from clickloom.schemas import CATEGORICAL_INPUTS
from clickloom.sources.journal import Journal
from clickloom.sources.model_store import load_model, save_model
from tests.builders import (
    Stopped,
    make_model_rows,
    impression,
    make_table,
)


def load_features_and_labels(spark, data_dir):
    pdf = inputs.load_model_rows(spark, data_dir).toPandas()
    columns = [
        ((pdf[name] == category if name in CATEGORICAL_INPUTS else pdf[name]) - center)
        / scale
        for _, name, category, center, scale in sorted(
            inputs.load_table(spark, data_dir, "model_inputs").collect()
        )
    ]
    return np.column_stack(columns), pdf.clicked.to_numpy()


@pytest.mark.parametrize("dropout", [False, True])
def test_gradients_match_finite_differences(dropout):
    rng = np.random.default_rng(0)
    network = Network.untrained(width=5, click_rate=0.2, seed=1)
    batch = (
        rng.normal(size=(16, 5)),
        rng.integers(2, size=16),
        (rng.random((16, 64)) > 0.2) / 0.8,
    )
    batch = batch if dropout else batch[:2]

    def perturbed_loss(delta):
        return replace(
            network, parameters=network.parameters + delta
        ).loss_and_gradient(*batch)[0]

    expected = [
        (perturbed_loss(delta) - perturbed_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.parameters))
    ]
    np.testing.assert_allclose(
        network.loss_and_gradient(*batch)[1], expected, atol=1e-6
    )


def test_network_load_save_round_trip_preserves_tables(spark, small_dir, tmp_path):
    version_dir = save_model(
        spark, load_model(spark, small_dir, "neural_net"), str(tmp_path)
    )
    for name in ("saved_network", "model_inputs"):
        original, saved = (
            sorted(inputs.load_table(spark, path, name).collect())
            for path in (small_dir, version_dir)
        )
        assert saved == original


def test_identical_inputs_get_identical_scores_across_batches(spark, small_dir):
    df = (
        make_model_rows(spark, [impression()] * 1003)
        .repartition(3)
        .union(make_model_rows(spark, [impression()]))
    )
    assert (
        df.select(score(load_model(spark, small_dir, "neural_net"))).distinct().count()
        == 1
    )


def test_fine_tuning_matches_single_node_adam(spark, small_dir):
    features, labels = load_features_and_labels(spark, small_dir)
    network, moment1, moment2, expected = (
        load_model(spark, small_dir, "neural_net").network,
        0,
        0,
        [],
    )
    for step in range(9):
        loss, gradient = (
            total / len(labels) for total in network.loss_and_gradient(features, labels)
        )
        expected.append(
            (step, len(labels), loss, np.sqrt((network.parameters**2).sum()))
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        update = (
            0.001
            * (moment1 / (1 - 0.9 ** (step + 1)))
            / (np.sqrt(moment2 / (1 - 0.999 ** (step + 1))) + 1e-8)
        )
        network = replace(network, parameters=network.parameters - update)
    np.testing.assert_allclose(
        training.fine_tune_saved_network(spark, small_dir).collect(),
        expected,
        rtol=1e-9,
    )


def test_fine_tuning_resumes_from_last_completed_step(
    spark, odd_dir, tmp_path, monkeypatch
):
    df = inputs.load_model_rows(spark, odd_dir)
    original_record = Journal.record
    recorded_steps = []
    uninterrupted = refresh.fine_tune_network(
        df, odd_dir, f"{tmp_path}/whole", steps=4
    ).collect()

    def record_and_fail_after_step_two(journal, step, entry):
        original_record(journal, step, entry)
        recorded_steps.append(step)
        if step == 2:
            raise Stopped

    monkeypatch.setattr(Journal, "record", record_and_fail_after_step_two)
    with pytest.raises(Stopped):
        refresh.fine_tune_network(df, odd_dir, f"{tmp_path}/resumed", steps=4)
    with pytest.raises(ValueError, match="other rows"):
        refresh.fine_tune_network(
            df.where("clicked = 1"), odd_dir, f"{tmp_path}/resumed", steps=4
        )
    resumed = refresh.fine_tune_network(
        df.repartition(3), odd_dir, f"{tmp_path}/resumed", steps=4
    ).collect()
    np.testing.assert_allclose(resumed, uninterrupted)
    assert recorded_steps[:-1] == [1, 2, 3, 4] and recorded_steps[-1].startswith(
        "version-"
    )
    saved_parameters = load_model(spark, f"{tmp_path}/resumed").network.parameters
    assert np.linalg.norm(saved_parameters) == pytest.approx(
        uninterrupted[-1].weight_norm
    )


def test_logistic_baseline_converges_to_optimum(spark, medium_dir):
    features, labels = load_features_and_labels(spark, medium_dir)
    design = np.column_stack([np.ones(len(labels)), features])
    penalties = np.array([0] + [0.0005] * 31)

    def objective(weights):
        return (
            np.mean(np.logaddexp(0, design @ weights) - labels * (design @ weights))
            + penalties @ weights**2
        )

    optimum = np.zeros(32)
    for _ in range(20):
        probs = sigmoid(design @ optimum)
        hessian = design.T * (probs * (1 - probs)) @ design / len(labels) + np.diag(
            2 * penalties
        )
        optimum -= np.linalg.solve(
            hessian, design.T @ (probs - labels) / len(labels) + 2 * penalties * optimum
        )
    actual_pdf = (
        training.logistic_baseline(spark, medium_dir).toPandas().sort_values("slot")
    )
    assert list(actual_pdf.slot) == list(range(-1, 31)) and set(
        actual_pdf.row_count
    ) == {len(labels)}
    assert [
        objective(actual_pdf.weight.to_numpy()),
        objective(optimum),
    ] == pytest.approx([actual_pdf.objective[0]] * 2, abs=1e-9)
