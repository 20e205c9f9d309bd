"""Backfill each streaming query from the stored logs.

Each log is written to the landing directory in several deliveries. After each one, the query starts, processes the
available data and stops, as it would under a scheduler. Every run after the first resumes from the checkpoint.
"""

from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from clickloom.models.tree_training import DECISION_TREE, RANDOM_FOREST
from clickloom.plans import inputs
from clickloom.runtime import new_scratch_path
from clickloom.sources.archive import split_by_time, land_csv_files, land_parquet
from clickloom.sources.model_store import load_tree_models, save_model
from clickloom.streaming import (
    csv_features,
    dashboards,
    network_updates,
    outcomes,
    scoring,
    user_segments,
)
from clickloom.streaming.stream_setup import StreamSetup

ROLLOVER_DAYS_BEFORE_END = 6


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each incoming request exactly once, emitting the saved forest's probability or validation errors."""
    setup = StreamSetup.under(new_scratch_path(spark, "scoring-stream"))
    for _ in land_parquet(
        inputs.load_deliveries(spark, data_dir, "score_requests", costly=True),
        setup.landing,
    ):
        scoring.start_scoring(
            spark, setup, data_dir, RANDOM_FOREST.name
        ).awaitTermination()
    return spark.read.parquet(setup.output)


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the decision tree, deploy the forest for the log's last seven days, and return the predictions."""
    base_dir = new_scratch_path(spark, "rollover-stream")
    setup = StreamSetup.under(base_dir)
    model_path = f"{base_dir}/deployed_model"
    models = load_tree_models(spark, data_dir)
    requests_df = inputs.load_raw_requests(spark, data_dir)
    cutoff_expr = f"CAST(date_sub(to_date(max(received_at)), {ROLLOVER_DAYS_BEFORE_END}) AS timestamp_ntz)"
    periods = split_by_time(
        requests_df,
        "received_at",
        [requests_df.selectExpr(cutoff_expr).first()[0] or datetime.min],
    )
    for _, name in zip(
        land_parquet(periods, setup.landing), (DECISION_TREE.name, RANDOM_FOREST.name)
    ):
        save_model(spark, models[name], model_path)
        scoring.start_scoring(
            spark, setup, model_path, valid_only=True
        ).awaitTermination()
    return spark.read.parquet(setup.output).select(
        "request_id", "click_probability", "model_used"
    )


def stream_csv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally from incoming CSV files."""
    setup = StreamSetup.under(new_scratch_path(spark, "feature-stream"))
    for _ in land_csv_files(
        inputs.load_table(spark, data_dir, "impression_lines"),
        setup.landing,
        inputs.NUM_DELIVERIES,
    ):
        csv_features.start_csv_features(spark, setup).awaitTermination()
    return csv_features.read_streamed_features(spark, setup)


def stream_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's profile and segment assignment as impressions arrive, using the saved model."""
    setup = StreamSetup.under(new_scratch_path(spark, "segment-stream"))
    for _ in land_parquet(
        inputs.load_deliveries(spark, data_dir, "impressions"), setup.landing
    ):
        user_segments.start_user_segments(spark, setup, data_dir).awaitTermination()
    return user_segments.segment_lookup(spark, setup).read()


def stream_hourly_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly CTR per ad category, handling replayed records and late-arriving clicks."""
    setup = StreamSetup.under(
        new_scratch_path(spark, "hourly-stream"),
        _scan_partition_count(spark, data_dir, "impressions"),
    )
    for _ in land_parquet(
        inputs.load_deliveries(spark, data_dir, "impressions"), setup.landing
    ):
        dashboards.start_hourly_ctr(spark, setup).awaitTermination()
    return dashboards.hourly_ctr_table(spark, setup).read()


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's accuracy, log loss and bias over a 24-hour sliding window as labels arrive."""
    setup = StreamSetup.under(
        new_scratch_path(spark, "monitor-stream"),
        _scan_partition_count(spark, data_dir, "scored_labels"),
    )
    for _ in land_parquet(
        inputs.load_deliveries(spark, data_dir, "scored_labels", "scored_at"),
        setup.landing,
    ):
        dashboards.start_model_monitor(spark, setup).awaitTermination()
    return dashboards.model_monitor_table(spark, setup).read()


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged score to the latest record of its impression as data arrives on both streams."""
    setup = StreamSetup.under(new_scratch_path(spark, "outcome-stream"))
    delivery_iterators = [
        land_parquet(
            inputs.load_deliveries(spark, data_dir, name, time_column),
            f"{setup.landing}/{name}",
        )
        for name, time_column in (
            ("scored_labels", "scored_at"),
            ("impressions", "received_at"),
        )
    ]
    for _ in zip_longest(*delivery_iterators):
        outcomes.start_score_outcomes(spark, setup).awaitTermination()
    return outcomes.outcome_table(spark, setup).read()


def stream_network_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train the saved neural network on each delivery and return one row per published version."""
    setup = StreamSetup.under(new_scratch_path(spark, "network-stream"))
    for _ in land_parquet(
        inputs.load_deliveries(spark, data_dir, "impressions"), setup.landing
    ):
        network_updates.start_network_updates(spark, setup, data_dir).awaitTermination()
    return network_updates.read_updates(spark, setup)


def _scan_partition_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a table's scan partition count (at least the default parallelism), used to partition streaming state."""
    return max(
        inputs.load_table(spark, data_dir, name).rdd.getNumPartitions(),
        spark.sparkContext.defaultParallelism,
    )
