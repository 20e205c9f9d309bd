"""Tests for catalog queries against manually computed results on minimal logs and models."""

import hashlib
from datetime import timedelta
from math import exp, log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.plans.catalog import all_queries
from clickloom.schemas import NUMERIC_INPUTS, TABLE_SCHEMAS
from tests.builders import NOON, body, impression, request

NEXT_WEEK = NOON + timedelta(weeks=1)
MONDAY = NOON.date()
NEXT_MONDAY = NEXT_WEEK.date()
EVENING_USER_FIELDS = {
    "user_id": 2,
    "hour_of_day": 20,
    "day_of_week": 5,
    "ad_category": "gaming",
}
CATEGORIES = [
    ("device_type", "ios"),
    ("ad_category", "gaming"),
    ("ad_category", "travel"),
    ("os_version", "v12"),
    ("region", "west"),
    ("content_type", "story"),
]
SCORES = [
    (1, 1, 0.9),
    (2, 0, 0.4),
    (3, 1, 0.4),
    (101, 0, 0.6),
    (102, 1, 0.2),
    (4, None, 0.5),
]
GAMING, HOUR, PEAK = 1, 6, 10
# The network outputs sigmoid(max(0, (hour - 12) / 4) - 1).
NET_NOON = 1 / (1 + exp(1))
NET_EVENING = 1 / (1 + exp(-1))


def make_stump(tree_id, model_name, feature_index, root_value, left_value, right_value):
    return (
        tree_id,
        model_name,
        [
            (feature_index, 0.5, 1, 2, root_value),
            (-1, 0.0, -1, -1, left_value),
            (-1, 0.0, -1, -1, right_value),
        ],
    )


def hash_to_unit_interval(impression_id):
    return (
        int(hashlib.md5(f"42:click:{impression_id}".encode()).hexdigest()[:8], 16)
        / 2**32
    )


INPUT_TABLES = {
    # User 1 clicks 6 of 60 travel ads at noon. User 2 clicks 48 of 48 gaming ads, then 0 of 12 a week later.
    "impressions": [
        *(impression(i, user_id=1, clicked=int(i <= 6)) for i in range(1, 61)),
        *(impression(i, **EVENING_USER_FIELDS, clicked=1) for i in range(101, 149)),
        *(
            impression(
                i, **EVENING_USER_FIELDS, shown_at=NEXT_WEEK, received_at=NEXT_WEEK
            )
            for i in range(149, 161)
        ),
        impression(200, hour_of_day=30, shown_at=NOON - timedelta(hours=2)),
        *[impression(201, user_id=None)] * 2,
    ],
    "score_requests": [
        request(1, body()),
        request(2, body(ad_category="gaming", hour_of_day=20), received_at=NEXT_WEEK),
        request(3, body(ad_category="news")),
        request(4, body(hour_of_day=30, region=None)),
    ],
    "scored_labels": [
        (impression_id, "m", NOON, label, score)
        for impression_id, label, score in SCORES
    ],
    "model_inputs": [
        (
            feature_index,
            name,
            category,
            *((12.0, 4.0) if feature_index == HOUR else (0.0, 1.0)),
        )
        for feature_index, (name, category) in enumerate(
            [*CATEGORIES, *((name, "") for name in NUMERIC_INPUTS)]
        )
    ],
    "saved_trees": [
        make_stump(1, "decision_tree", PEAK, 0.2, 0.1, 0.6),
        make_stump(2, "random_forest", GAMING, 0.2, 0.1, 0.5),
        make_stump(3, "random_forest", PEAK, 0.3, 0.2, 0.4),
    ],
    "saved_network": [
        (1, 1, 0, 0.0, [float(feature_index == HOUR) for feature_index in range(13)]),
        (2, 2, 0, 0.0, [1.0]),
        (3, 3, 0, -1.0, [1.0]),
    ],
    # Only observed CTR affects cluster assignment. The centroids are at 0, 1 and an unreachable 50.
    "saved_centers": [
        (segment, [0, ctr, 0, 0, 0, 0], [1e9, 1, 1e9, 1e9, 1e9, 1e9])
        for segment, ctr in enumerate([0, 1, 50])
    ],
}

# Maps each query name to a result filter and the expected rows, sorted by string representation.
EXPECTED = {
    "daily_quality_report": (
        "true",
        [
            (MONDAY, 111, 2, 1, 0, 108, 0, 0, 0, 1, 1),
            (NEXT_MONDAY, 12, 0, 0, 0, 12, 0, 0, 0, 0, 0),
        ],
    ),
    "ctr_by_context": (
        "grouped_by IN ('', 'region', 'device_type,ad_category')",
        [
            ("", None, None, None, None, 120, 2, 54, 0.45),
            ("device_type,ad_category", "ios", None, "gaming", None, 60, 1, 48, 0.8),
            ("device_type,ad_category", "ios", None, "travel", None, 60, 1, 6, 0.1),
            ("region", None, "west", None, None, 120, 2, 54, 0.45),
        ],
    ),
    "ctr_by_hour_of_week": (
        "true",
        [(0, 12, 0, 0, 60, 6, 0.1, 0.1 / 0.45), (5, 20, 1, 1, 60, 48, 0.8, 0.8 / 0.45)],
    ),
    "best_split_per_input": (
        "true",
        [
            (name, threshold, (2 * 0.1 * 0.9 + 2 * 0.8 * 0.2) / 2, 60, 6, 60, 48)
            for name, threshold in {
                "day_of_week": 0,
                "hour_of_day": 12,
                "is_peak_hour": 0,
                "is_weekend": 0,
            }.items()
        ],
    ),
    "rule_click_score": (
        "impression_id IN (1, 101, 200)",
        [(1, NOON, 0.23), (101, NOON, 0.34)],
    ),
    "draw_click_labels": (
        "impression_id BETWEEN 10 AND 29",
        [
            (
                i,
                NOON,
                0.23,
                hash_to_unit_interval(i),
                int(hash_to_unit_interval(i) < 0.23),
            )
            for i in range(10, 30)
        ],
    ),
    "encode_requests": (
        "request_id >= 3",
        [
            (3, 0, 1),
            (3, 1, 1),
            (3, 12, 3),
            (3, 2, 1),
            (3, 5, 1),
            (3, 6, 12),
            (3, 8, 0.25),
            (3, 9, log(31)),
        ],
    ),
    "request_error_report": (
        "true",
        [
            (MONDAY, "feed", "hour_of_day:range", 1, 1 / 3, 4),
            (MONDAY, "feed", "region:missing", 1, 1 / 3, 4),
        ],
    ),
    "best_category_per_request": (
        "true",
        [
            (1, "travel", 0.15, "gaming", 0.35),
            (2, "gaming", 0.45, "gaming", 0.45),
            (3, "news", 0.15, "gaming", 0.35),
        ],
    ),
    "explain_request_scores": (
        "request_id < 3 AND contribution != 0",
        [
            (1, "ad_category", -0.05, 0.25),
            (1, "is_peak_hour", -0.05, 0.25),
            (2, "ad_category", 0.15, 0.25),
            (2, "is_peak_hour", 0.05, 0.25),
        ],
    ),
    "partial_dependence": (
        "field_value IN ('gaming', '8', '0.02')",
        [
            ("ad_category", "gaming", 3, (0.35 + 0.45 + 0.35) / 3, 0.25),
            ("historical_ctr", "0.02", 3, 0.25, 0.25),
            ("hour_of_day", "8", 3, (0.25 + 0.45 + 0.25) / 3, 0.25),
        ],
    ),
    "shadow_model_comparison": (
        "true",
        [
            (MONDAY, "decision_tree", 2, 0.15, 0.1, 0.05, 0.05, 0),
            (
                MONDAY,
                "neural_net",
                2,
                0.15,
                NET_NOON,
                NET_NOON - 0.15,
                NET_NOON - 0.15,
                0,
            ),
            (NEXT_MONDAY, "decision_tree", 1, 0.45, 0.6, 0.15, 0.15, 1),
            (
                NEXT_MONDAY,
                "neural_net",
                1,
                0.45,
                NET_EVENING,
                NET_EVENING - 0.45,
                NET_EVENING - 0.45,
                1,
            ),
        ],
    ),
    "unseen_category_report": ("true", [("ad_category", "news", 1, 1 / 3, NOON, NOON)]),
    "training_serving_drift": (
        "input_name IN ('is_peak_hour', 'region')",
        [
            ("is_peak_hour", 2, 120, 3, 0.125 * log(1.25) - 0.125 * log(0.75)),
            ("region", 1, 120, 3, 0),
        ],
    ),
    "saved_network_scores": (
        "impression_id IN (1, 101, 200)",
        [(1, NOON, NET_NOON), (101, NOON, NET_EVENING)],
    ),
    "segment_summary": (
        "true",
        [
            (0, 1, 0.5, 60, 60, 0.25, 0.1, 30, 1, 0, 1),
            (1, 1, 0.5, 60, 60, 0.25, 0.8, 30, 1, 1, 0),
            (2, 0, 0, 0, *[None] * 7),
        ],
    ),
    "top_users_per_segment": ("true", [(0, 1, 1, 0.1, 60, 1), (1, 1, 2, 0.8, 60, 0)]),
    "segment_category_ctr": (
        "true",
        [(0, "travel", 60, 1, 6, 0.1, 1), (1, "gaming", 60, 1, 48, 0.8, 1)],
    ),
    "weekly_segment_moves": (
        "true",
        [(MONDAY, 0, None, 1, 1), (MONDAY, 1, 0, 1, 1), (NEXT_MONDAY, 0, None, 1, 1)],
    ),
    "profile_history_job": (
        "impression_id IN (148, 149)",
        [
            (148, NOON, 2, NOON, None, None, None, 0, 0, None, None),
            (149, NEXT_WEEK, 2, NEXT_WEEK, 0.25, 1, 30, 48, 1, 1, 1),
        ],
    ),
    "lookalike_audience_job": ("true", [(1, 2, True)]),
    "metrics_by_slice": (
        "slice_value = 'travel'",
        [
            (
                "m",
                "ad_category",
                "travel",
                3,
                2 / 3,
                1,
                0.5,
                2 / 3,
                0.75,
                -log(0.9 * 0.6 * 0.4) / 3,
            )
        ],
    ),
    "per_user_auc": ("true", [("m", 2, 5, 0.75 / 2, 0.75 * 3 / 5)]),
    "threshold_sweep": (
        "is_best OR threshold_pct IN (40, 41)",
        [
            ("m", 0, 3, 2, 0, 0, 0.6, 0.6, 1, 0.75, True),
            ("m", 40, 2, 2, 1, 0, 0.4, 0.5, 2 / 3, 4 / 7, False),
            ("m", 41, 1, 1, 2, 1, 0.4, 0.5, 1 / 3, 0.4, False),
        ],
    ),
    "roc_curve": (
        "true",
        [
            ("m", 0.2, 3, 2, 1, 1, 0.6),
            ("m", 0.4, 2, 2, 2 / 3, 1, 0.5),
            ("m", 0.6, 1, 1, 1 / 3, 0.5, 0.5),
            ("m", 0.9, 1, 0, 1 / 3, 0, 1),
        ],
    ),
    "gain_deciles": (
        "true",
        [
            ("m", 1, 1, 1, 0.9, 1 / 3, 1 / 0.6),
            ("m", 3, 1, 0, 0.6, 1 / 3, 0),
            ("m", 5, 2, 1, 0.4, 2 / 3, 0.5 / 0.6),
            ("m", 9, 1, 1, 0.2, 1, 1 / 0.6),
        ],
    ),
    "calibration_table": (
        "true",
        [
            ("m", 12, 1, 0.6, 0, 0.34),
            ("m", 18, 1, 0.9, 1, 0.34),
            ("m", 4, 1, 0.2, 1, 0.34),
            ("m", 8, 2, 0.4, 0.5, 0.34),
        ],
    ),
    "stream_model_rollover": (
        "true",
        [
            (1, 0.1, "decision_tree"),
            (2, 0.45, "random_forest"),
            (3, 0.1, "decision_tree"),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hand-worked")
    for name, rows in INPUT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_manually_computed_rows(spark, tiny_dir, name):
    condition, expected = EXPECTED[name]
    actual = sorted(
        map(tuple, all_queries()[name](spark, tiny_dir).where(condition).collect()),
        key=str,
    )
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, int | float) else value
            for value in row
        )
        for row in expected
    ]
