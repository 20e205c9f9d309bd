"""Tests for metrics and calibration against hand-computed and brute-force results."""

import math

import numpy as np
import pytest

from clickloom.operators.calibration import isotonic_calibration
from clickloom.operators.metrics import binary_metrics
from clickloom.plans import evaluation, inputs
from clickloom.schemas import METRICS
from tests.builders import pairwise_auc, make_scored_labels


def create_model_scores_df(spark, labels, **scores_by_model):
    first_df, second_df = (
        make_scored_labels(spark, labels, scores).replace("trial", name, "model_name")
        for name, scores in scores_by_model.items()
    )
    return first_df.union(second_df)


@pytest.mark.parametrize(
    ("labels", "scores", "expected"),
    [
        ([0, 1, 1], [0.1, 0.9, 0.9], (1, 1, 1, 1, 1, -math.log(0.9))),
        (
            [0, 1, 0, 1],
            [0.2, 0.5, 0.5, 0.8],
            (0.75, 2 / 3, 1, 0.8, 0.875, -math.log(0.4) / 2),
        ),
        ([0, 1], [0.25, 0.25], (0.5, 0, 0, 0, 0.5, -math.log(0.1875) / 2)),
        ([0, 0], [1.0, 0.0], (0.5, 0, 0, 0, None, 26 * math.log(2))),
    ],
    ids=[
        "perfect",
        "tie at the threshold",
        "no click predicted",
        "one label and certain scores",
    ],
)
def test_metrics_match_hand_computed_values(spark, labels, scores, expected):
    assert binary_metrics(make_scored_labels(spark, labels, scores)).select(
        *METRICS
    ).first() == pytest.approx(expected)


def test_ungrouped_metrics_with_custom_threshold_match_brute_force(spark):
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(3000) < 0.4, 0.15, rng.beta(2, 9, 3000).round(3))
    labels = (rng.random(3000) < scores).astype(int)
    metrics = binary_metrics(
        make_scored_labels(spark, labels, scores), by=(), threshold=0.15
    ).first()
    assert metrics.roc_auc == pytest.approx(pairwise_auc(labels, scores), abs=1e-12)
    assert metrics.precision == pytest.approx(labels[scores >= 0.15].mean())


@pytest.mark.parametrize("many_levels", [False, True])
def test_isotonic_blocks_match_min_max_formula(spark, odd_dir, many_levels):
    scores_df = inputs.load_scores(spark, odd_dir)
    if many_levels:
        calibration_df = isotonic_calibration(scores_df, ranges_per_merge=3)
    else:
        calibration_df = evaluation.isotonic_calibration(spark, odd_dir)
    blocks_pdf = calibration_df.toPandas().sort_values("block_no")
    for name, model_scores_pdf in scores_df.toPandas().groupby("model_name"):
        counts_pdf = (
            model_scores_pdf.groupby("score").label.agg(["size", "sum"]).reset_index()
        )
        cum_rows, cum_clicks = (
            np.append(0, counts_pdf[column].cumsum()) for column in ("size", "sum")
        )
        counts_pdf["fitted"] = [
            max(
                (
                    (cum_clicks[i + 1 :] - cum_clicks[j])
                    / (cum_rows[i + 1 :] - cum_rows[j])
                ).min()
                for j in range(i + 1)
            )
            for i in counts_pdf.index
        ]
        expected = [
            (
                name,
                block_no,
                block.score.min(),
                block.score.max(),
                block["size"].sum(),
                block["sum"].sum(),
                fitted,
            )
            for block_no, (fitted, block) in enumerate(
                counts_pdf.groupby("fitted"), start=1
            )
        ]
        assert (
            list(blocks_pdf[blocks_pdf.model_name == name].itertuples(index=False))
            == expected
        )
