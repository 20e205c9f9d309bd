"""End-to-end CLI tests, from synthetic data generation to request scoring."""

import json

import pytest

from clickloom import cli
from clickloom.jobs import end_to_end
from clickloom.schemas import IMPRESSION_FIELDS
from clickloom.sources.synthetic import generate_impressions
from tests.builders import Stopped, body, request, stop, make_table


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, **options) -> dict:
        cli.main([command, *(f"--{name}={value}" for name, value in options.items())])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_synthetic_impressions_match_expected_distributions(spark):
    df = generate_impressions(spark, 100_000)
    pdf = df.toPandas()
    assert (
        df.dtypes == list(IMPRESSION_FIELDS.items())
        and pdf.user_id.between(1, 25_000).all()
    )
    assert set(pdf.hour_of_day) == set(range(24)) and set(pdf.day_of_week) == set(
        range(7)
    )
    expected_shares = {
        "low_end_android": 0.30,
        "mid_android": 0.35,
        "flagship_android": 0.20,
        "ios": 0.15,
    }
    assert pdf.device_type.value_counts(normalize=True).to_dict() == pytest.approx(
        expected_shares, abs=0.01
    )
    assert list(pdf.historical_ctr.quantile([0, 0.5, 0.841])) == pytest.approx(
        [0, 0.08, 0.13], abs=0.002
    )
    assert (
        pdf.session_length_sec.min(),
        pdf.session_length_sec.mean(),
    ) == pytest.approx((1, 180), rel=0.02)
    assert pdf.clicked.mean() == pytest.approx(0.166, abs=0.005)
    assert abs(pdf.hour_of_day.corr(pdf.day_of_week)) < 0.02
    same_seed_row, other_seed_row = (
        generate_impressions(spark, 100_000, seed).first() for seed in (42, 7)
    )
    assert same_seed_row == df.first() != other_seed_row


def test_pipeline_stops_on_stage_failure_and_rerun_produces_servable_models(
    spark, run, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "output"
    assert run("generate", rows=2000, output=raw_dir)["row_count"] == 2000
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(end_to_end, "segment_users", stop)
        run("run", input=raw_dir, output=output_dir)
    assert not (output_dir / "click_model").exists()

    summary = run("run", input=raw_dir, output=output_dir, k=3, epochs=2)
    assert summary == json.loads((output_dir / "summary.json").read_text())
    assert (summary["feature_rows"], summary["train_rows"], summary["test_rows"]) == (
        2000,
        1600,
        400,
    )
    assert (
        spark.read.parquet(f"{output_dir}/user_segments").count()
        == summary["user_count"]
    )
    assert (
        spark.read.json(f"{output_dir}/click_model/metrics").first().best_model
        == summary["best_model"]
    )
    assert (
        len(spark.read.json(f"{output_dir}/network_model/metrics").first().train_losses)
        == 2
    )

    requests = [
        request(1, body(device_type="foldable")),
        request(2, body(hour_of_day=30)),
    ]
    make_table(spark, "score_requests", requests).write.parquet(f"{tmp_path}/requests")
    for model in ("click_model", "network_model"):
        scoring_summary = run(
            "score",
            requests=tmp_path / "requests",
            model=output_dir / model,
            output=tmp_path / "answers",
        )
        assert scoring_summary == {"scored": 1, "rejected": 1}


def test_pipeline_stages_run_individually(run, tmp_path):
    run("generate", rows=400, output=tmp_path / "raw")
    etl_report = run("etl", input=tmp_path / "raw", output=tmp_path)
    assert (
        run("segment", profiles=etl_report["profile_path"], output=tmp_path, k=2)[
            "silhouette"
        ]
        > 0
    )
    tree_report = run(
        "train-trees", features=etl_report["feature_path"], model=tmp_path / "trees"
    )
    network_report = run(
        "train-network",
        features=etl_report["feature_path"],
        model=tmp_path / "network",
        epochs=1,
    )
    assert (
        tree_report["results"][tree_report["best_model"]]["test_clicks"]
        == network_report["results"]["test_clicks"]
    )


def test_score_stream_processes_only_new_files(spark, run, small_dir, tmp_path):
    paths = {name: tmp_path / name for name in ("landing", "output", "checkpoint")}
    for request_id in range(2):
        make_table(
            spark, "score_requests", [request(request_id, body())]
        ).write.parquet(f"{paths['landing']}/{request_id}")
        run("score-stream", model=small_dir, name="decision_tree", **paths)
    assert sorted(
        row.request_id for row in spark.read.parquet(str(paths["output"])).collect()
    ) == [0, 1]


def test_report_command_writes_catalog_query_result(run, small_dir, tmp_path):
    assert (
        run("report", query="dataset_summary", data=small_dir, output=tmp_path)[
            "row_count"
        ]
        == 2
    )
