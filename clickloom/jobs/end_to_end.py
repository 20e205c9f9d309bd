"""End-to-end pipeline, from raw CSV files to segments and all three click models."""

from dataclasses import asdict, dataclass
from functools import partial
from operator import call

from pyspark.sql import SparkSession

from clickloom.jobs.etl import run_etl
from clickloom.jobs.segmentation import segment_users
from clickloom.jobs.training import Holdout, publish_best, publish_network
from clickloom.models.network_training import NetworkSettings
from clickloom.models.segments import SEGMENT_COUNT
from clickloom.models.tree_training import DECISION_TREE, RANDOM_FOREST
from clickloom.runtime import run_concurrently, scratch_tables
from clickloom.sources import folders


@dataclass(frozen=True)
class RunSummary:
    """Row counts and model metrics for a pipeline run."""

    raw_rows: int
    feature_rows: int
    user_count: int
    train_rows: int
    test_rows: int
    silhouette: float | None
    tree_auc: float
    forest_auc: float
    network_auc: float
    best_model: str


def run_all(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    k: int = SEGMENT_COUNT,
    epochs: int = NetworkSettings.epochs,
) -> RunSummary:
    """Run ETL, segmentation and training in order, stopping at the first stage that fails.

    Writes the tables ``impressions``, ``user_profile`` and ``user_segments``, the models ``segment_model``,
    ``click_model`` and ``network_model`` with their metrics, and ``summary.json`` to ``output_folder``. All three click
    models share one holdout. The network is reported for comparison; only a tree model is chosen for serving.
    """
    etl_report = run_etl(spark, input_path, output_folder)
    with scratch_tables(spark, "holdout") as materialize:
        # The train/test split publishes no output, so it can run concurrently with segmentation.
        steps = [
            partial(segment_users, spark, etl_report.profile_path, output_folder, k),
            partial(
                Holdout.of,
                spark.read.parquet(etl_report.feature_path),
                store=materialize,
            ),
        ]
        segmentation, holdout = run_concurrently(spark, call, steps)
        training_steps = [
            partial(publish_best, holdout, f"{output_folder}/click_model"),
            partial(
                publish_network,
                holdout,
                f"{output_folder}/network_model",
                NetworkSettings(epochs),
            ),
        ]
        tree_report, network_report = run_concurrently(spark, call, training_steps)
    summary = RunSummary(
        raw_rows=etl_report.raw_rows,
        feature_rows=etl_report.feature_rows,
        user_count=etl_report.user_count,
        train_rows=holdout.training.row_count,
        test_rows=network_report.results["test_rows"],
        silhouette=segmentation.silhouette,
        tree_auc=tree_report.results[DECISION_TREE.name]["roc_auc"],
        forest_auc=tree_report.results[RANDOM_FOREST.name]["roc_auc"],
        network_auc=network_report.results["roc_auc"],
        best_model=tree_report.winner.name,
    )
    folders.write_json_document(spark, f"{output_folder}/summary.json", asdict(summary))
    return summary
