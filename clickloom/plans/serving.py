"""Model serving: request validation, scoring with saved models and training-serving drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import scoring
from clickloom.models import dependence, inference
from clickloom.models.network import NETWORK_NAME
from clickloom.models.tree_training import DECISION_TREE, RANDOM_FOREST
from clickloom.operators import drift, requests
from clickloom.plans import inputs
from clickloom.runtime import new_scratch_path
from clickloom.sources.model_store import load_model, load_tree_models

SERVED_MODEL = RANDOM_FOREST.name


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests, write them partitioned by validity, and return each request's errors."""
    validated_df = scoring.partition_requests_by_validity(
        inputs.load_raw_requests(spark, data_dir),
        new_scratch_path(spark, "validated-requests"),
    )
    return validated_df.select("request_id", "is_valid", "errors")


def request_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request validation errors by date, caller and error type."""
    return requests.error_report(
        requests.validate_requests(inputs.load_raw_requests(spark, data_dir))
    )


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's click probability for each request, or the request's validation errors."""
    output_dir = new_scratch_path(spark, "answers")
    scored_df = scoring.score_requests(
        inputs.load_raw_requests(spark, data_dir), data_dir, output_dir, SERVED_MODEL
    )
    return scored_df.drop("received_at")


def backfill_impression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full impression history with the saved forest and write the scores partitioned by date."""
    features_df = inputs.feature_rows(spark, data_dir, costly=True)
    forest = load_model(spark, data_dir, SERVED_MODEL)
    return scoring.backfill_scores(
        features_df, forest, new_scratch_path(spark, "impression-scores")
    )


def saved_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved neural network to each clean impression with a non-null ``session_length_log``."""
    scorable_df = inputs.feature_rows(spark, data_dir, costly=True).filter(
        "session_length_log IS NOT NULL"
    )
    network = load_model(spark, data_dir, NETWORK_NAME)
    return scorable_df.select(
        "impression_id", "received_at", inference.score(network).alias("score")
    )


def best_category_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad category that the saved forest scores highest for each valid request."""
    forest = load_model(spark, data_dir, SERVED_MODEL)
    return inference.best_categories(
        inputs.load_valid_requests(spark, data_dir), forest, "request_id"
    )


def explain_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each valid request's forest score into the base rate and per-feature contributions."""
    forest = load_model(spark, data_dir, SERVED_MODEL)
    return inference.explain_scores(
        inputs.load_valid_requests(spark, data_dir), forest, "request_id"
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's mean click probability as each request field varies, holding the others fixed."""
    forest = load_model(spark, data_dir, SERVED_MODEL)
    return dependence.partial_dependence(
        inputs.load_valid_requests(spark, data_dir), forest
    )


def shadow_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved decision tree and neural network against the served forest on each day's requests."""
    tree_models = load_tree_models(spark, data_dir)
    challengers = [
        tree_models[DECISION_TREE.name],
        load_model(spark, data_dir, NETWORK_NAME),
    ]
    return inference.shadow_comparison(
        inputs.load_valid_requests(spark, data_dir),
        tree_models[SERVED_MODEL],
        challengers,
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories in valid requests that are missing from the saved models' vocabulary."""
    vocabulary_df = inputs.load_table(spark, data_dir, "model_inputs")
    return drift.find_unseen_categories(
        inputs.load_valid_requests(spark, data_dir), vocabulary_df
    )


def training_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training data and valid requests."""
    return drift.population_stability_index(
        inputs.load_model_rows(spark, data_dir),
        inputs.load_valid_requests(spark, data_dir),
    )
