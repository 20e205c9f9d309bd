"""Tests that every query expressible in SQL matches its reference SQL and has a scalable physical plan."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from clickloom.plans import (
    etl,
    etl_sql,
    evaluation,
    evaluation_sql,
    inputs_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    segments,
    segments_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    training,
    training_sql,
)
from tests.comparing import assert_same_rows, connect, get_physical_plan

EXPECTED = {
    etl.read_impression_csv: etl_sql.CSV_IMPRESSIONS,
    etl.export_impression_csv: etl_sql.EXPORTED_IMPRESSIONS,
    etl.csv_etl_job: etl_sql.CSV_RANKED_PROFILES,
    etl.feature_table_job: inputs_sql.FEATURE_ROWS,
    etl.user_profile_job: inputs_sql.RANKED_PROFILES,
    etl.upsert_feature_table: etl_sql.LATEST_FEATURE_ROWS,
    etl.merge_user_profiles: inputs_sql.RANKED_PROFILES,
    quality.rejected_impressions: quality_sql.REJECTED_IMPRESSIONS,
    quality.daily_quality_report: quality_sql.DAILY_QUALITY,
    quality.dataset_summary: quality_sql.DATASET_SUMMARY,
    quality.infer_csv_schema: quality_sql.CSV_COLUMN_TYPES,
    quality.approx_heavy_users: quality_sql.HEAVY_USERS,
    traffic.ctr_by_context: traffic_sql.CTR_BY_CONTEXT,
    traffic.ctr_by_hour_of_week: traffic_sql.CTR_BY_HOUR_OF_WEEK,
    traffic.best_split_per_input: traffic_sql.BEST_SPLITS,
    traffic.rule_click_score: traffic_sql.CLICK_PROPENSITIES,
    traffic.draw_click_labels: traffic_sql.SAMPLED_LABELS,
    preparation.fit_category_vocabulary: preparation_sql.VOCABULARY,
    preparation.request_features: preparation_sql.REQUEST_INPUTS,
    preparation.encode_requests: preparation_sql.REQUEST_VECTOR_ENTRIES,
    preparation.standardize_requests: preparation_sql.STANDARDIZED_REQUESTS,
    training.refresh_leaf_rates: training_sql.LEAF_RATES,
    serving.validate_requests: serving_sql.REQUEST_VALIDATION_RESULTS,
    serving.request_error_report: serving_sql.REQUEST_ERRORS,
    serving.score_requests_job: serving_sql.REQUEST_PREDICTIONS,
    serving.backfill_impression_scores: serving_sql.IMPRESSION_FOREST_SCORES,
    serving.saved_network_scores: serving_sql.IMPRESSION_NETWORK_SCORES,
    serving.best_category_per_request: serving_sql.BEST_CATEGORIES,
    serving.explain_request_scores: serving_sql.SCORE_CONTRIBUTIONS,
    serving.shadow_model_comparison: serving_sql.SHADOW_SCORE_DIFFS,
    serving.unseen_category_report: serving_sql.UNSEEN_CATEGORIES,
    serving.training_serving_drift: serving_sql.STABILITY_INDEXES,
    segments.scale_user_profiles: segments_sql.SCALED_PROFILES,
    segments.assign_saved_segments: segments_sql.NEAREST_CENTERS,
    segments.segment_summary: segments_sql.SEGMENT_SUMMARY,
    segments.top_users_per_segment: segments_sql.TOP_USERS,
    segments.segment_category_ctr: segments_sql.SEGMENT_CATEGORY_CTR,
    segments.weekly_segment_moves: segments_sql.WEEKLY_SEGMENT_TRANSITIONS,
    evaluation.evaluate_models_job: evaluation_sql.MODEL_METRICS,
    evaluation.select_best_model: evaluation_sql.MODEL_SELECTION,
    evaluation.metrics_by_slice: evaluation_sql.SLICE_METRICS,
    evaluation.per_user_auc: evaluation_sql.PER_USER_AUC,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.roc_curve: evaluation_sql.ROC_CURVES,
    evaluation.gain_deciles: evaluation_sql.GAIN_DECILES,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_BANDS,
    evaluation.paired_auc_test: evaluation_sql.PAIRED_AUC_TESTS,
    streams.score_requests_stream: streams_sql.TIMESTAMPED_PREDICTIONS,
    streams.stream_model_rollover: streams_sql.ROLLOVER_PREDICTIONS,
    streams.stream_csv_features: etl_sql.CSV_FEATURE_ROWS,
    streams.stream_user_segments: streams_sql.PROFILES_WITH_SEGMENTS,
    streams.stream_hourly_ctr: streams_sql.HOURLY_CTR,
    streams.stream_model_monitor: streams_sql.SLIDING_WINDOW_METRICS,
    streams.stream_score_outcomes: streams_sql.SCORE_OUTCOMES,
}
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|windowspecdefinition\((\S+ (ASC|DESC)|specified)"
)
EXPENSIVE_FILTER_PATTERN = re.compile(r"Condition : .*(pythonUDF|from_csv|parseJson)")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written, since jobs often return only a scan of their output."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    return plans


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, request, written_plans, query, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = query(spark, data_dir)
    plan = "\n".join([*written_plans, get_physical_plan(result_df)])
    assert not UNSCALABLE_OPERATOR_PATTERN.search(
        plan
    ) and not EXPENSIVE_FILTER_PATTERN.search(plan)
    assert_same_rows(
        result_df.toArrow(), connect(data_dir).sql(EXPECTED[query]).to_arrow_table()
    )


def test_plan_patterns_detect_unscalable_operators_and_expensive_filters(
    spark, written_plans, tmp_path
):
    df = spark.range(3)
    df.crossJoin(df.toDF("other")).write.parquet(f"{tmp_path}/pairs")
    assert UNSCALABLE_OPERATOR_PATTERN.search(*written_plans)
    for window_expr in ("rank() OVER (ORDER BY id)", "sum(id) OVER ()"):
        assert UNSCALABLE_OPERATOR_PATTERN.search(
            get_physical_plan(df.selectExpr(window_expr))
        )
    assert EXPENSIVE_FILTER_PATTERN.search(
        get_physical_plan(
            df.selectExpr("from_csv(string(id), 'n int') AS line").filter("line.n > 0")
        )
    )
