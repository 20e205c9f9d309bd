"""Tests for cleaning, row-level features and user profiles on small, manually verifiable inputs."""

import math

import pytest

from clickloom.jobs.etl import publish_profiles
from clickloom.operators.cleaning import clean_impressions, rejected_impressions
from clickloom.operators.features import build_features, select_model_rows
from clickloom.operators.profiles import build_profiles, rank_by_engagement
from clickloom.runtime import create_small_df
from clickloom.sources.tables import read_table
from tests.builders import impression, make_table
from tests.comparing import get_physical_plan


def test_rejects_rows_only_for_missing_or_out_of_range_values(spark):
    valid_cases = [
        {},
        {"hour_of_day": 23, "historical_ctr": 1.0},
        {"device_type": ""},
        {"day_of_week": 7},
        {"region": None},
    ]
    rejected_cases = {
        "user_id:missing,hour_of_day:range": {"user_id": None, "hour_of_day": 24},
        "historical_ctr:missing": {"historical_ctr": math.nan},
        "historical_ctr:range,clicked:missing": {
            "historical_ctr": -0.01,
            "clicked": None,
        },
    }
    cases = [*valid_cases, *rejected_cases.values()]
    df = make_table(
        spark,
        "impressions",
        (impression(i, **overrides) for i, overrides in enumerate(cases)),
    )
    assert [row.impression_id for row in clean_impressions(df).collect()] == list(
        range(len(valid_cases))
    )
    assert [row.reasons for row in rejected_impressions(df).collect()] == list(
        rejected_cases
    )


def test_session_length_cap_replaces_long_and_missing_values_but_not_negatives(spark):
    lengths = [9000.0, None, math.nan, math.inf, -0.5, -1.0]
    features_df = build_features(
        make_table(
            spark,
            "impressions",
            (impression(session_length_sec=value) for value in lengths),
        )
    )
    features_pdf = features_df.toPandas()
    assert list(features_pdf.session_length_sec) == [5000, 5000, 5000, 5000, -0.5, -1]
    expected_log_lengths = [math.log(5001)] * 4 + [math.log(0.5), math.nan]
    assert list(features_pdf.session_length_log) == pytest.approx(
        expected_log_lengths, nan_ok=True
    )
    assert select_model_rows(features_df).count() == 5


def test_derives_peak_hour_weekend_and_device_tier_features(spark):
    contexts = [
        (9, 5, "ios"),
        (10, 4, "mid_android"),
        (21, 6, "flagship_android"),
        (22, 7, "IOS"),
    ]
    rows = (
        impression(hour_of_day=hour, day_of_week=day, device_type=device)
        for hour, day, device in contexts
    )
    features_df = build_features(make_table(spark, "impressions", rows)).select(
        "is_peak_hour", "is_weekend", "device_tier"
    )
    assert features_df.collect() == [(1, 1, 3), (0, 0, 2), (1, 1, 3), (0, 0, 1)]


def test_profiles_accept_minimal_schema_and_treat_nan_user_id_as_missing(spark):
    schema = (
        "user_id double, device_type string, hour_of_day bigint, day_of_week bigint, ad_category string, "
        "historical_ctr double, session_length_sec double, clicked bigint"
    )
    rows = [
        impression(user_id=1.0, hour_of_day=8, clicked=1),
        impression(
            user_id=2.0, historical_ctr=0.5, session_length_sec=10.0, ad_category="news"
        ),
        impression(user_id=2.0, clicked=1),
        impression(user_id=math.nan),
    ]
    ranked_df = rank_by_engagement(
        build_profiles(build_features(create_small_df(spark, rows, schema)))
    )
    assert sorted(ranked_df.collect()) == [
        (1, 0.25, 1.0, 30.0, 1, 1, 1.0, 0.0),
        (2, 0.375, 0.5, 20.0, 2, 2, 0.0, 1.0),
    ]


def test_single_user_profile_without_features_has_zero_peak_ratio_and_percentile(
    spark, tmp_path
):
    clean_df = clean_impressions(
        make_table(spark, "impressions", [impression(hour_of_day=8)])
    )
    (profile,) = publish_profiles(clean_df, str(tmp_path / "profiles")).collect()
    assert (profile.peak_hour_ratio, profile.engagement_percentile) == (0.0, 0.0)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(
        build_profiles(build_features(read_table(spark, small_dir, "impressions")))
    )
    assert "LessThanOrEqual(hour_of_day,23)" in plan and "IsNotNull(user_id)" in plan
    assert "os_version" not in plan
