"""Online training of the neural click model on a stream of labeled impressions."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.models.network import NETWORK_NAME, NetworkModel
from clickloom.models.network_training import (
    AdamState,
    NetworkSettings,
    full_gradient,
    replica_shards,
    run_epoch,
)
from clickloom.models.training_set import Examples
from clickloom.operators.features import build_features, select_model_rows
from clickloom.operators.splitting import with_row_keys
from clickloom.runtime import cached
from clickloom.sources import folders
from clickloom.sources.journal import Journal
from clickloom.sources.model_store import ModelNotFoundError, load_model, save_model
from clickloom.streaming.stream_setup import StreamSetup

UPDATE_SCHEMA = "batch_id bigint, row_count bigint, loss_before double, train_loss double, weight_norm double"


def start_network_updates(
    spark: SparkSession,
    setup: StreamSetup,
    model_folder: str,
    settings: NetworkSettings = NetworkSettings(),
) -> StreamingQuery:
    """Train the network in ``model_folder`` for one epoch per micro-batch, publishing a new version after each.

    Each batch is evaluated before training, so ``loss_before`` is an out-of-sample estimate of live quality. Weights
    and optimizer moments are journaled with the batch, so a restart resumes from them and never applies a batch twice.
    """
    model = load_model(spark, model_folder, NETWORK_NAME)
    folders.create(spark, _journal_folder(setup))
    journal = Journal(spark, _journal_folder(setup))

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if journal.has(batch_id) or batch_df.isEmpty():
            return
        state = AdamState.start(model.network)
        if last_update := journal.latest():
            state = state.with_vector(np.array(last_update["state"]))
        with (
            cached(with_row_keys(batch_df, settings.seed)) as keyed_df,
            replica_shards(Examples.of(keyed_df, model.encoding), settings) as shards,
        ):
            initial_gradient = full_gradient(shards, state.network)
            epoch = run_epoch(shards, state, settings, batch_id)
        save_model(
            spark,
            replace(model, network=epoch.state.network),
            _version_folder(setup, batch_id),
        )
        update = {
            "batch_id": batch_id,
            "row_count": epoch.row_count,
            "loss_before": initial_gradient.loss,
            "train_loss": epoch.loss,
            "weight_norm": float(np.linalg.norm(epoch.state.network.parameters)),
            "state": epoch.state.to_vector().tolist(),
        }
        journal.record(batch_id, update)

    labeled_df = select_model_rows(
        build_features(setup.read_table(spark, "impressions"))
    )
    return setup.start(labeled_df.writeStream.foreachBatch(train_on_batch))


def read_updates(spark: SparkSession, setup: StreamSetup) -> DataFrame:
    """Return one row per published version, with its batch size and losses."""
    return spark.read.json(
        _journal_folder(setup), UPDATE_SCHEMA, pathGlobFilter="*.json"
    )


def load_latest_network(spark: SparkSession, setup: StreamSetup) -> NetworkModel:
    """Load the latest network version committed by the stream."""
    last_update = Journal(spark, _journal_folder(setup)).latest()
    if last_update is None:
        raise ModelNotFoundError(
            f"No network has been published to {setup.output} yet."
        )
    return load_model(spark, _version_folder(setup, last_update["batch_id"]))


def _journal_folder(setup: StreamSetup) -> str:
    return f"{setup.output}/updates"


def _version_folder(setup: StreamSetup, batch_id: int) -> str:
    return f"{setup.output}/versions/{batch_id}"
