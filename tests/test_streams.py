"""Streaming tests, including recovery from a failure after a batch is written but before Spark commits it."""

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from clickloom.plans import inputs, streams
from clickloom.sources.archive import land_parquet
from clickloom.sources.model_store import ModelNotFoundError
from clickloom.streaming import (
    csv_features,
    dashboards,
    network_updates,
    scoring,
    user_segments,
)
from clickloom.streaming.stream_setup import StreamSetup
from tests.builders import (
    HEADER,
    NOON,
    Stopped,
    body,
    impression,
    make_learnable_impressions,
    request,
    make_scored_labels,
    make_table,
)


@pytest.fixture
def setup(tmp_path):
    return StreamSetup.under(str(tmp_path))


@pytest.fixture
def run_with_replay(monkeypatch):
    """Fail a stream before its next batch is committed, then restart it so that the batch is replayed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise Stopped

        return original_foreach_batch(writer, process_and_fail)

    def run(start_query, *args):
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patched.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_query(*args).awaitTermination()
        start_query(*args).awaitTermination()

    return run


def test_hourly_ctr_counts_late_clicks_and_ignores_duplicates(
    spark, setup, run_with_replay
):
    next_year = NOON + timedelta(days=365)
    batches = [
        [
            impression(1),
            impression(1),
            impression(2),
            impression(3, shown_at=next_year),
        ],
        [
            impression(1, clicked=1, received_at=next_year),
            impression(2),
            impression(4, shown_at=None),
        ],
    ]
    for _ in land_parquet(
        [make_table(spark, "impressions", rows) for rows in batches], setup.landing
    ):
        run_with_replay(dashboards.start_hourly_ctr, spark, setup)
    hourly_rows = dashboards.hourly_ctr_table(spark, setup).read().collect()
    assert sorted(hourly_rows) == [
        (NOON, "travel", 2, 1, 0.5),
        (next_year, "travel", 1, 0, 0.0),
    ]
    assert "RocksDB" in Path(setup.checkpoint, "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_upsert_runs_stateful_operators_only_once(spark, setup):
    for _ in land_parquet(
        [make_table(spark, "impressions", map(impression, range(5)))], setup.landing
    ):
        query = dashboards.start_hourly_ctr(spark, setup)
        query.awaitTermination()
    assert sorted(
        state["numRowsUpdated"] for state in query.recentProgress[0]["stateOperators"]
    ) == [1, 5]


def test_model_monitor_counts_replayed_batch_once(spark, setup, run_with_replay):
    for _ in land_parquet(
        [make_scored_labels(spark, [1], [0.75]), make_scored_labels(spark, [0], [0.5])],
        setup.landing,
    ):
        run_with_replay(dashboards.start_model_monitor, spark, setup)
    metrics_df = (
        dashboards.model_monitor_table(spark, setup)
        .read()
        .select("period_start", "row_count", "accuracy")
    )
    assert sorted(metrics_df.collect()) == [
        (NOON - timedelta(hours=hours), 2, 0.5) for hours in (18, 12, 6, 0)
    ]


def test_user_totals_count_replayed_batch_once(
    spark, small_dir, setup, run_with_replay
):
    batches = [
        [impression(user_id=1), impression(user_id=2)],
        [impression(user_id=1, session_length_sec=-np.inf)],
    ]
    for _ in land_parquet(
        [make_table(spark, "impressions", rows) for rows in batches], setup.landing
    ):
        run_with_replay(user_segments.start_user_segments, spark, setup, small_dir)
    users_df = user_segments.segment_lookup(spark, setup).read()
    actual_df = users_df.selectExpr(
        "user_id", "impression_count", "distinct_categories_seen", "segment IS NULL"
    )
    assert sorted(actual_df.collect()) == [(1, 2, 1, True), (2, 1, 1, False)]


def test_replayed_csv_file_is_appended_once(spark, setup, run_with_replay):
    Path(setup.landing).mkdir()
    record = "1,5,ios,v12,west,9,1,news,video,0.5,60,1"
    for name, step in [("usual.csv", 1), ("reversed.csv", -1)]:
        Path(setup.landing, name).write_text(
            "\n".join(",".join(line.split(",")[::step]) for line in (HEADER, record))
        )
        run_with_replay(csv_features.start_csv_features, spark, setup)
    first, second = csv_features.read_streamed_features(spark, setup).collect()
    assert first == second and (first.user_id, first.is_peak_hour) == (5, 1)


def test_file_with_old_modification_time_is_ingested(spark, setup):
    Path(setup.landing).mkdir()
    for name, times in [("fresh.csv", None), ("ancient.csv", (1000, 1000))]:
        Path(setup.landing, name).write_text(
            f"{HEADER}\n1,5,ios,v12,west,9,1,news,video,0.5,60,1"
        )
        os.utime(Path(setup.landing, name), times)
        csv_features.start_csv_features(spark, setup).awaitTermination()
    assert csv_features.read_streamed_features(spark, setup).count() == 2


def test_network_updates_produce_same_weights_with_or_without_replay(
    spark, small_dir, setup, run_with_replay
):
    batches = [
        make_learnable_impressions(1500),
        [impression(clicked=None)],
        make_learnable_impressions(1500),
    ]
    baseline_setup = replace(
        setup, output=f"{setup.output}-steady", checkpoint=f"{setup.checkpoint}-steady"
    )
    for _ in land_parquet(
        [make_table(spark, "impressions", rows) for rows in batches], setup.landing
    ):
        run_with_replay(network_updates.start_network_updates, spark, setup, small_dir)
        network_updates.start_network_updates(
            spark, baseline_setup, small_dir
        ).awaitTermination()
    actual, expected = (
        network_updates.load_latest_network(spark, run).network.parameters
        for run in (setup, baseline_setup)
    )
    np.testing.assert_allclose(actual, expected)
    first, last = sorted(network_updates.read_updates(spark, setup).collect())
    assert (first.batch_id, last.batch_id) == (
        0,
        2,
    ) and last.loss_before < first.loss_before


def test_network_updates_train_on_every_model_row_once(spark, small_dir):
    updates = streams.stream_network_updates(spark, small_dir).toPandas()
    assert (
        len(updates) == inputs.NUM_DELIVERIES
        and updates.row_count.sum() == inputs.load_model_rows(spark, small_dir).count()
    )


def test_scoring_stream_stays_active_after_malformed_request_body(
    spark, small_dir, setup
):
    Path(setup.landing).mkdir()
    query = scoring.start_scoring(
        spark, replace(setup, interval="100 milliseconds"), small_dir, "neural_net"
    )
    try:
        batches = [
            make_table(spark, "score_requests", [row])
            for row in (request(0, "{"), request(1, body()))
        ]
        for _ in land_parquet(batches, setup.landing):
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    scoring.start_scoring(spark, setup, small_dir, "neural_net").awaitTermination()
    responses_df = spark.read.parquet(setup.output).select(
        "request_id", "model_used", "errors"
    )
    assert sorted(responses_df.collect()) == [
        (0, None, "body:malformed"),
        (1, "neural_net", ""),
    ]


def test_scoring_stream_does_not_start_without_model(spark, setup, tmp_path):
    with pytest.raises(ModelNotFoundError):
        scoring.start_scoring(spark, setup, str(tmp_path))
