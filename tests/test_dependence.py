"""Tests for tree partial dependence against brute-force scoring of modified requests."""

from types import SimpleNamespace

import pytest

from clickloom.models import dependence
from clickloom.models.tree_training import TreeSettings, fit_tree_models
from tests.builders import (
    make_model_rows,
    make_examples,
    impression,
    make_learnable_impressions,
    stop,
    make_table,
)
from tests.comparing import assert_same_rows


def generate_varied_impressions(count, seed):
    return [
        row | {"day_of_week": i % 7, "session_length_sec": float(i % 11 * 30)}
        for i, row in enumerate(make_learnable_impressions(count, seed))
    ]


REQUESTS = {
    "varied": generate_varied_impressions(200, seed=1),
    "unseen and missing": [
        impression(device_type="watch"),
        impression(hour_of_day=None),
        *[impression()] * 2,
    ],
    "no base score": [impression(historical_ctr=None)],
    "none": [],
}


@pytest.fixture(scope="module")
def forest(spark):
    examples = make_examples(
        make_model_rows(spark, generate_varied_impressions(2000, seed=0))
    )
    return fit_tree_models(
        examples, [TreeSettings("forest", max_depth=5, min_leaf_rows=5, tree_count=10)]
    )[0]


@pytest.mark.parametrize("case", REQUESTS)
def test_tree_partial_dependence_matches_brute_force_without_rescoring(
    spark, forest, monkeypatch, case
):
    requests_df = make_table(spark, "impressions", REQUESTS[case]).repartition(2)
    black_box_model = SimpleNamespace(encoding=forest.encoding, predict=forest.predict)
    expected = dependence.partial_dependence(requests_df, black_box_model).toArrow()
    monkeypatch.setattr(dependence, "with_scores", stop)
    assert_same_rows(
        dependence.partial_dependence(requests_df, forest).toArrow(), expected
    )
    assert set(expected["request_count"].to_pylist()) == {len(REQUESTS[case])} - {0}
