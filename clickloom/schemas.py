"""Column lists and table schemas shared by all pipeline stages."""

SEED = 42

# The twelve input features of a click model, in feature vector order.
CATEGORICAL_INPUTS = (
    "device_type",
    "os_version",
    "region",
    "ad_category",
    "content_type",
)
NUMERIC_INPUTS = (
    "hour_of_day",
    "day_of_week",
    "historical_ctr",
    "session_length_log",
    "is_peak_hour",
    "is_weekend",
    "device_tier",
)
MODEL_INPUTS = CATEGORICAL_INPUTS + NUMERIC_INPUTS

# The six user profile features, in the order used by the segment centroids.
PROFILE_MEASURES = (
    "avg_historical_ctr",
    "observed_ctr",
    "avg_session_length",
    "impression_count",
    "distinct_categories_seen",
    "peak_hour_ratio",
)

# The twelve columns of a raw impression, with their types.
IMPRESSION_FIELDS = {
    "impression_id": "bigint",
    "user_id": "bigint",
    "device_type": "string",
    "os_version": "string",
    "region": "string",
    "hour_of_day": "int",
    "day_of_week": "int",
    "ad_category": "string",
    "content_type": "string",
    "historical_ctr": "double",
    "session_length_sec": "double",
    "clicked": "int",
}
IMPRESSION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in IMPRESSION_FIELDS.items()
)
ROW_FEATURES = {
    "is_peak_hour": "int",
    "is_weekend": "int",
    "device_tier": "int",
    "session_length_log": "double",
}
ROW_FEATURES_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in ROW_FEATURES.items()
)

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "log_loss")
METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRICS)

TABLE_SCHEMAS = {
    "impressions": f"{IMPRESSION_SCHEMA}, shown_at timestamp_ntz, received_at timestamp_ntz",
    "impression_lines": "file_id bigint, line_no bigint, line_text string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, caller string, body string",
    "scored_labels": "impression_id bigint, model_name string, scored_at timestamp_ntz, label int, score double",
    "model_inputs": "slot bigint, input_name string, category string, center double, spread double",
    "saved_trees": (
        "tree_id bigint, model_name string, "
        "nodes array<struct<slot int, threshold double, low_child int, high_child int, click_rate double>>"
    ),
    "saved_network": "unit_id bigint, layer_no int, unit_no int, bias double, weights array<double>",
    "saved_centers": "segment bigint, center array<double>, divisors array<double>",
}
