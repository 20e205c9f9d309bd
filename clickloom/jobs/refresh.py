"""Refresh saved click models on current impressions without retraining them from scratch."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.models.inference import count_node_rows_and_clicks
from clickloom.models.network import NETWORK_NAME
from clickloom.models.network_training import AdamState, NetworkSettings, full_gradient
from clickloom.models.training_set import unshuffled_training_set
from clickloom.models.trees import LEAF, TreeModel
from clickloom.runtime import create_small_df
from clickloom.sources.journal import Journal
from clickloom.sources.model_store import (
    load_model,
    load_tree_models,
    save_encoding,
    save_model,
    save_parameters,
)

FINE_TUNE_STEPS = 8


def fine_tune_network(
    rows: DataFrame,
    model_folder: str,
    output_folder: str,
    steps: int = FINE_TUNE_STEPS,
    learning_rate: float = NetworkSettings.learning_rate,
) -> DataFrame:
    """Fine-tune the saved network with full-batch Adam steps over all model rows, and save the result.

    Returns the loss and weight norm after 0 to ``steps`` steps. Each completed step is checkpointed in
    ``output_folder``, and a later call with the same folder resumes from the latest checkpoint.
    """
    spark = rows.sparkSession
    model = load_model(spark, model_folder, NETWORK_NAME)
    journal = Journal(spark, f"{output_folder}/_steps")
    state = AdamState.start(model.network)
    history = []
    if checkpoint := journal.latest():
        state = state.with_vector(np.array(checkpoint["state"]))
        history = checkpoint["history"]

    with unshuffled_training_set(rows, model.encoding) as training_set:
        while True:
            row_count, loss, gradient = full_gradient(training_set, state.network)
            if history and history[0]["row_count"] != row_count:
                raise ValueError(
                    f"The steps recorded in {output_folder} were taken on other rows."
                )
            weight_norm = float(np.linalg.norm(state.network.parameters))
            history.append(
                {
                    "step": len(history),
                    "row_count": row_count,
                    "loss": loss,
                    "weight_norm": weight_norm,
                }
            )
            if len(history) > steps:
                break
            state = state.step(gradient, learning_rate)
            journal.record(
                len(history), {"state": state.to_vector().tolist(), "history": history}
            )

    save_model(spark, replace(model, network=state.network), output_folder)
    return create_small_df(
        spark, history, "step int, row_count bigint, loss double, weight_norm double"
    )


def refresh_leaf_rates(
    rows: DataFrame, model_folder: str, output_folder: str
) -> DataFrame:
    """Save a copy of all trees in ``model_folder`` with leaf click rates recomputed from the given model rows.

    Splits are unchanged, and leaves with no rows keep their saved rate. Returns each leaf's row and click counts
    along with its saved and new rates.
    """
    spark = rows.sparkSession
    models = list(load_tree_models(spark, model_folder).values())
    with unshuffled_training_set(rows, models[0].encoding) as training_set:
        refreshed, leaf_reports = zip(
            *(
                _update_leaf_rates(
                    model, *count_node_rows_and_clicks(training_set, model)
                )
                for model in models
            )
        )
    save_encoding(spark, training_set.encoding, output_folder)
    save_parameters(
        spark,
        pa.concat_tables(model.to_table() for model in refreshed),
        output_folder,
        "saved_trees",
    )
    return spark.createDataFrame(pa.concat_tables(leaf_reports).combine_chunks())


def _update_leaf_rates(
    model: TreeModel, row_counts: np.ndarray, click_counts: np.ndarray
) -> tuple[TreeModel, pa.Table]:
    nodes = model.nodes.copy()
    tree_indices = model.tree_of_nodes()
    saved_rates = nodes["click_rate"].copy()
    new_rates = np.divide(
        click_counts, row_counts, saved_rates.copy(), where=row_counts > 0
    )
    nodes["click_rate"] = new_rates
    report = {
        "tree_id": model.tree_ids[tree_indices],
        "node_position": (np.arange(len(nodes)) - model.roots[tree_indices]).astype(
            np.int32
        ),
        "row_count": row_counts,
        "click_count": click_counts,
        "saved_rate": saved_rates,
        "new_rate": new_rates,
    }
    return replace(model, nodes=nodes), pa.table(report).filter(nodes["slot"] == LEAF)
