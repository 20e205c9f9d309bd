"""Tests for request validation and scoring. The invalid request bodies are synthetic."""

import json
from datetime import date, timedelta

import pytest

from clickloom.jobs.scoring import (
    backfill_scores,
    score_requests,
    partition_requests_by_validity,
)
from clickloom.operators.features import build_features
from clickloom.operators.requests import build_request_features, validate_requests
from clickloom.sources.model_store import ModelNotFoundError, load_model
from clickloom.sources.tables import read_table
from clickloom.streaming.scoring import start_scoring
from clickloom.streaming.stream_setup import StreamSetup
from tests.builders import CONTEXT, NOON, body, impression, request, make_table
from tests.comparing import get_physical_plan

DEEPLY_NESTED_JSON = "[" * 50_000 + '{"]": "\\"["}' + "]" * 50_000
EXPECTED_ERRORS_BY_BODY = {
    body(): "",
    body(
        hour_of_day=23.0,
        day_of_week="6",
        historical_ctr=True,
        session_length_sec="1e9",
        region="",
    ): "",
    body(debug={"hour_of_day": 77}): "",
    body(hour_of_day=30): "hour_of_day:range",
    body(hour_of_day=10**40): "hour_of_day:range",
    body(hour_of_day=99.5): "hour_of_day:type",
    body(
        day_of_week="true", historical_ctr="0,07"
    ): "day_of_week:type,historical_ctr:type",
    body(session_length_sec=-1, region=None, device_type=13): (
        "device_type:type,region:missing,session_length_sec:range"
    ),
    body().replace("region", "Region"): "region:missing",
    body(hour_of_day=10**1100): "hour_of_day:range",
    body(historical_ctr="?").replace('"?"', "-" + "9" * 5000): "historical_ctr:range",
    body(historical_ctr="?").replace('"?"', "0." + "3" * 1100): "",
    body(hour_of_day="?").replace('"?"', "9.00000000000000000001"): "",
    body(hour_of_day="?").replace('"?"', "1e-400"): "",
    body(extra=10**1100): "",
    body(**{"n" * 60_000: 1}): "",
    body(extra="?").replace('"?"', DEEPLY_NESTED_JSON): "",
    body(extra="?").replace('"?"', '{"twice": 1, "twice": 2}'): "",
    body(region="?", hour_of_day=None).replace(
        '"?"', DEEPLY_NESTED_JSON
    ): "region:type,hour_of_day:missing",
    body(extra="?").replace('"?"', DEEPLY_NESTED_JSON[:-1]): "body:malformed",
    body(extra="?").replace(
        '"?"', DEEPLY_NESTED_JSON.replace(":", ",")
    ): "body:malformed",
    body(extra=10**1100) + " {}": "body:malformed",
    None: "body:malformed",
    f"[{body()}]": "body:malformed",
    f"{body()},0]": "body:malformed",
    f"{body()} trailing": "body:malformed",
    body().replace('"', "'"): "body:malformed",
}


def create_requests_df(spark, bodies):
    return make_table(
        spark,
        "score_requests",
        (request(request_id, text) for request_id, text in enumerate(bodies)),
    )


def test_validation_reports_one_error_per_invalid_field(spark):
    validated_rows = validate_requests(
        create_requests_df(spark, EXPECTED_ERRORS_BY_BODY)
    ).collect()
    assert {row.body: (row.errors, row.is_valid) for row in validated_rows} == {
        text: (errors, not errors) for text, errors in EXPECTED_ERRORS_BY_BODY.items()
    }


def test_streaming_validation_errors_match_batch(spark, small_dir, tmp_path):
    setup = StreamSetup.under(str(tmp_path))
    create_requests_df(spark, EXPECTED_ERRORS_BY_BODY).write.parquet(setup.landing)
    start_scoring(spark, setup, small_dir, "decision_tree").awaitTermination()
    responses = sorted(spark.read.parquet(setup.output).collect())
    assert [row.errors for row in responses] == list(EXPECTED_ERRORS_BY_BODY.values())
    assert all((row.click_probability is None) == bool(row.errors) for row in responses)


def test_validity_filter_does_not_duplicate_primary_or_fallback_parsing(
    spark, small_dir
):
    plan = get_physical_plan(
        build_request_features(read_table(spark, small_dir, "score_requests"))
    )
    assert (
        plan.count("parseJson(concat([, body"),
        plan.count("parseJson"),
        plan.count("rewrite("),
    ) == (1, 2, 1)


def test_requests_are_partitioned_by_validity(spark, tmp_path):
    partition_requests_by_validity(
        create_requests_df(spark, [body(hour_of_day="7"), "{"]), str(tmp_path)
    )
    (valid,), (rejected,) = (
        spark.read.parquet(f"{tmp_path}/is_valid={flag}").collect()
        for flag in ("true", "false")
    )
    assert (valid.hour_of_day, valid.body, rejected.body, rejected.errors) == (
        7,
        None,
        "{",
        "body:malformed",
    )


def test_json_formatting_does_not_affect_click_probability(spark, small_dir, tmp_path):
    reformatted_body = json.dumps(
        dict(reversed((CONTEXT | {"hour_of_day": "1.2e1"}).items())), indent=2
    )
    bodies = [
        body(),
        reformatted_body.replace("ios", "\\u0069os"),
        body(hour_of_day=24),
    ]
    original, reformatted, rejected = sorted(
        score_requests(
            create_requests_df(spark, bodies), small_dir, str(tmp_path), "random_forest"
        ).collect()
    )
    assert (
        0
        < original.click_probability
        == reformatted.click_probability
        == round(original.click_probability, 6)
        < 1
    )
    assert (original.model_used, rejected.model_used, rejected.click_probability) == (
        "random_forest",
        None,
        None,
    )
    assert spark.read.parquet(f"{tmp_path}/outcome=rejected").count() == 1


def test_scoring_raises_when_model_is_missing(spark, small_dir, tmp_path):
    for model_dir, name in [
        (str(tmp_path), None),
        (str(tmp_path), "random_forest"),
        (small_dir, "boosted_trees"),
    ]:
        with pytest.raises(ModelNotFoundError, match=model_dir):
            score_requests(
                create_requests_df(spark, [body()]),
                model_dir,
                str(tmp_path / "answers"),
                name,
            )


def test_backfill_overwrites_only_target_date_partitions(spark, small_dir, tmp_path):
    model = load_model(spark, small_dir, "decision_tree")

    def backfill(
        day_offsets_by_id: dict[int, int], day: date | None = None
    ) -> list[int]:
        records = (
            impression(impression_id, received_at=NOON + timedelta(days))
            for impression_id, days in day_offsets_by_id.items()
        )
        stored_df = backfill_scores(
            build_features(make_table(spark, "impressions", records)),
            model,
            str(tmp_path),
            day,
        )
        return sorted(row.impression_id for row in stored_df.collect())

    assert backfill({1: 0, 2: 1, 3: 2}) == [1, 2, 3]
    assert backfill({4: 1}) == [1, 3, 4]
    assert backfill({5: 0, 6: 1}, NOON.date()) == [3, 4, 5]
    assert backfill({6: 1}, NOON.date()) == [3, 4]
