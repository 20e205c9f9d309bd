"""Tests for model selection, promotion and serving across model types. The invalid request lines are synthetic."""

import json

import pytest

from clickloom.jobs import promotion
from clickloom.jobs.scoring import read_line_responses, score_json_lines, score_requests
from clickloom.models.tree_training import TreeSettings
from clickloom.plans import inputs, training
from clickloom.runtime import session_settings
from clickloom.sources.model_store import ModelNotFoundError, load_model, save_model
from clickloom.streaming.scoring import start_line_scoring, start_scoring
from clickloom.streaming.stream_setup import StreamSetup
from tests.builders import body, pairwise_auc, request, make_table

STUMP_SETTINGS = TreeSettings("stump", max_depth=1, min_leaf_rows=1)


def test_all_classifiers_beat_baseline_and_highest_auc_model_is_served(
    spark, medium_dir
):
    pdf = inputs.load_model_rows(spark, medium_dir).toPandas()
    predictions_pdf = training.serve_any_classifier_job(spark, medium_dir).toPandas()
    model_names = [
        "decision_tree",
        "logistic_regression",
        "boosted_trees",
        "neural_net",
    ]
    aucs = predictions_pdf.filter(like="_auc").to_numpy()[0]
    assert aucs.min() > pairwise_auc(pdf.clicked, pdf.historical_ctr)
    assert (
        set(predictions_pdf.model_used) == {model_names[aucs.argmax()]}
        and predictions_pdf.click_probability.nunique() >= 20
    )
    assert predictions_pdf.click_probability.mean(skipna=False) == pytest.approx(
        pdf.clicked.mean(), abs=0.05
    )


def test_better_challenger_is_promoted(spark, medium_dir):
    pdf = inputs.load_model_rows(spark, medium_dir).toPandas()
    (outcome,) = training.promote_model_job(spark, medium_dir).collect()
    test_pdf = pdf[
        (pdf.received_at.max().normalize() - pdf.received_at.dt.normalize()).dt.days < 7
    ]
    assert (outcome.test_rows, outcome.train_rows) == (
        len(test_pdf),
        len(pdf) - len(test_pdf),
    )
    assert (
        outcome.is_promoted
        and outcome.served_auc == outcome.challenger_auc > outcome.incumbent_auc
    )
    assert (
        outcome.challenger_auc
        > pairwise_auc(test_pdf.clicked, test_pdf.historical_ctr) + 0.02
    )


@pytest.mark.parametrize("folder", ["medium_dir", "empty_dir"])
def test_incumbent_is_retained_when_challenger_is_worse_or_missing(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    save_model(spark, load_model(spark, data_dir, "random_forest"), str(tmp_path))
    single_leaf_settings = TreeSettings("lone_leaf", max_depth=1, min_leaf_rows=10**6)
    outcome = promotion.promote_model(
        spark, inputs.feature_path(spark, data_dir), str(tmp_path), single_leaf_settings
    )
    assert not outcome.is_promoted and outcome.served_auc == outcome.incumbent_auc
    assert json.loads((tmp_path / "promotion.json").read_text()) == vars(outcome)
    assert load_model(spark, str(tmp_path)).name == "random_forest"


def test_line_numbers_are_preserved_across_file_splits_in_batch_and_streaming(
    spark, small_dir, tmp_path
):
    errors = {
        body(): "",
        "": None,
        "  ": None,
        '{"cut": ': "body:malformed",
        body(hour_of_day=30): "hour_of_day:range",
    }
    files = {"long.jsonl": list(errors) * 60, "short.jsonl": ["", body()]}
    setup = StreamSetup.under(str(tmp_path))
    (tmp_path / "landing").mkdir()
    for name, lines in files.items():
        (tmp_path / "landing" / name).write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        batch_df = score_json_lines(
            spark, setup.landing, small_dir, f"{tmp_path}/batch", "decision_tree"
        )
        start_line_scoring(spark, setup, small_dir, "decision_tree").awaitTermination()
    responses = sorted(batch_df.collect())
    assert [
        (row.file.split("/")[-1], row.line_no, row.errors, row.line)
        for row in responses
    ] == [
        (name, line_no, errors[line], line if errors[line] else None)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if errors[line] is not None
    ]
    assert all((row.click_probability is None) == bool(row.errors) for row in responses)
    assert sorted(read_line_responses(spark, setup.output).collect()) == responses
    with pytest.raises(ModelNotFoundError):
        score_json_lines(spark, setup.landing, str(tmp_path), f"{tmp_path}/none")
