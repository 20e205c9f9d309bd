"""Test data builders. Records are valid unless a test overrides their fields."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import numpy as np
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from clickloom.models.training_set import Examples
from clickloom.operators.features import build_features, select_model_rows
from clickloom.operators.splitting import with_row_keys
from clickloom.runtime import materialize, create_small_df
from clickloom.schemas import IMPRESSION_FIELDS, TABLE_SCHEMAS

NOON = datetime(2026, 2, 2, 12)
HEADER = ",".join(IMPRESSION_FIELDS)
CONTEXT = {
    "device_type": "ios",
    "os_version": "v12",
    "region": "west",
    "ad_category": "travel",
    "content_type": "story",
    "hour_of_day": 12,
    "day_of_week": 0,
    "historical_ctr": 0.25,
    "session_length_sec": 30.0,
}


def impression(impression_id: int = 1, **changes) -> dict:
    row = {
        "impression_id": impression_id,
        "user_id": 7,
        "clicked": 0,
        "shown_at": NOON,
        "received_at": NOON,
    }
    return row | CONTEXT | changes


def body(**changes) -> str:
    return json.dumps(CONTEXT | changes)


def request(request_id: int, text: str | None, **changes) -> dict:
    return {
        "request_id": request_id,
        "received_at": NOON,
        "caller": "feed",
        "body": text,
    } | changes


def make_table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    return create_small_df(spark, records, TABLE_SCHEMAS[name])


def make_scored_labels(
    spark: SparkSession, labels: Iterable[int], scores: Iterable[float]
) -> DataFrame:
    records = (
        {
            "impression_id": impression_id,
            "model_name": "trial",
            "scored_at": NOON,
            "label": label,
            "score": score,
        }
        for impression_id, (label, score) in enumerate(zip(labels, scores, strict=True))
    )
    return make_table(spark, "scored_labels", records)


def make_learnable_impressions(count: int, seed: int = 0) -> list[dict]:
    """Generate impressions whose click probability depends on a few features and is always below 0.5."""
    rng = np.random.default_rng(seed)
    rows = []
    for impression_id in range(count):
        row = impression(
            impression_id,
            user_id=int(rng.integers(50)),
            region=[None, "west", "null", ""][rng.integers(4)],
            device_type=["ios", "mid_android", "tablet"][rng.integers(3)],
            hour_of_day=int(rng.integers(24)),
            historical_ctr=int(rng.integers(32)) / 64,
        )
        p_click = (
            0.02
            + 0.4 * row["historical_ctr"]
            + 0.15 * (row["region"] is None)
            + 0.08 * (row["hour_of_day"] > 15)
        )
        rows.append(row | {"clicked": int(rng.random() < p_click)})
    return rows


def make_model_rows(spark: SparkSession, impressions: Iterable[dict]) -> DataFrame:
    return select_model_rows(
        build_features(make_table(spark, "impressions", impressions))
    )


def make_examples(df: DataFrame) -> Examples:
    return Examples.of(materialize(with_row_keys(df), "examples"))


@contextmanager
def cluster_of(spark: SparkSession, cores: int) -> Iterator[None]:
    """Temporarily simulate the parallelism of a cluster with the given number of cores."""
    settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with patch.object(SparkContext, "defaultParallelism", cores):
        original_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC-AUC by comparing every click with every non-click."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_keywords) -> None:
    raise Stopped
