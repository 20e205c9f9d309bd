"""Training, comparing, validating and refreshing click models."""

from dataclasses import asdict

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.jobs import refresh, training, validation
from clickloom.jobs.end_to_end import run_all
from clickloom.jobs.promotion import promote_model
from clickloom.models.estimators import fit_logistic
from clickloom.models.inference import leaf_index, score, with_predictions
from clickloom.models.network import NETWORK_NAME
from clickloom.models.network_training import NetworkSettings, fit_network
from clickloom.models.training_set import Examples
from clickloom.models.tree_training import (
    DECISION_TREE,
    RANDOM_FOREST,
    TreeEnsemble,
    TreeSettings,
    fit_tree_models,
    train_tree_ensembles,
)
from clickloom.operators.splitting import with_row_keys
from clickloom.plans import inputs
from clickloom.runtime import new_scratch_path, scratch_tables, create_small_df
from clickloom.schemas import METRICS_SCHEMA, SEED
from clickloom.sources.model_store import load_encoding, load_model, save_model

_SPLIT_COLUMNS = ("impression_id", "received_at", "clicked", "is_test")


def train_tree_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree and a random forest, save the better one, and return both models' holdout metrics."""
    feature_path = inputs.feature_path(spark, data_dir)
    report = training.train_tree_models(
        spark, feature_path, new_scratch_path(spark, "click-model")
    )
    return report.metrics.drop("best_model")


def train_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the neural network, and return its per-epoch loss with its final holdout metrics."""
    feature_path = inputs.feature_path(spark, data_dir)
    report = training.train_network(
        spark, feature_path, new_scratch_path(spark, "network-model")
    )
    epochs = (
        {"epoch": epoch, "train_loss": loss, **report.results}
        for epoch, loss in enumerate(report.losses, 1)
    )
    return create_small_df(
        spark, epochs, f"epoch int, train_loss double, {training.RESULTS_SCHEMA}"
    )


def train_and_serve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best tree model, then score the valid requests using only the saved artifacts."""
    model_path = new_scratch_path(spark, "click-model")
    training.train_tree_models(spark, inputs.feature_path(spark, data_dir), model_path)
    predictions = with_predictions(
        inputs.load_valid_requests(spark, data_dir), load_model(spark, model_path)
    )
    return predictions.select("request_id", "click_probability", "model_used")


def serve_any_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tree, two MLlib classifiers and the network, save the best model, and score valid requests with it."""
    candidates = {
        "tree_auc": (DECISION_TREE.name, DECISION_TREE),
        "logistic_auc": (
            "logistic_regression",
            LogisticRegression(regParam=0.001, maxIter=25),
        ),
        "boosted_auc": (
            "boosted_trees",
            GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=SEED),
        ),
        "network_auc": (NETWORK_NAME, NetworkSettings()),
    }
    feature_path = inputs.feature_path(spark, data_dir)
    model_path = new_scratch_path(spark, "click-model")
    results = training.train_best_model(
        spark, feature_path, model_path, dict(candidates.values())
    ).results
    auc_columns = [
        lit(results[name]["roc_auc"]).alias(column)
        for column, (name, _) in candidates.items()
    ]
    predictions = with_predictions(
        inputs.load_valid_requests(spark, data_dir), load_model(spark, model_path)
    )
    return predictions.select(
        "request_id", "click_probability", "model_used", *auc_columns
    )


def promote_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the saved forest, retrain, and promote the new forest only if it performs better on the latest week."""
    serving_path = new_scratch_path(spark, "served-model")
    save_model(spark, load_model(spark, data_dir, RANDOM_FOREST.name), serving_path)
    promotion = promote_model(spark, inputs.feature_path(spark, data_dir), serving_path)
    metric_fields = ", ".join(
        f"{model}_auc double, {model}_log_loss double"
        for model in ("incumbent", "challenger")
    )
    schema = f"train_rows bigint, test_rows bigint, {metric_fields}, is_promoted boolean, served_auc double"
    return create_small_df(spark, [asdict(promotion)], schema)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the input CSV files and return a one-row summary of its outputs."""
    summary = run_all(
        spark,
        inputs.restore_csv_folder(spark, data_dir),
        new_scratch_path(spark, "full-run"),
    )
    count_fields = "raw_rows bigint, feature_rows bigint, user_count bigint, train_rows bigint, test_rows bigint"
    metric_fields = "silhouette double, tree_auc double, forest_auc double, network_auc double, best_model string"
    return create_small_df(spark, [asdict(summary)], f"{count_fields}, {metric_fields}")


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the decision tree on the training rows, and return each model row's leaf ID and leaf click rate."""
    holdout = training.Holdout.of(inputs.feature_rows(spark, data_dir))
    (tree,) = fit_tree_models(holdout.training, [DECISION_TREE])
    return holdout.rows.select(
        *_SPLIT_COLUMNS, leaf_index(tree).alias("leaf_id"), score(tree).alias("score")
    )


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the training rows, and score every model row."""
    holdout = training.Holdout.of(inputs.feature_rows(spark, data_dir))
    (forest,) = fit_tree_models(holdout.training, [RANDOM_FOREST])
    return holdout.rows.select(*_SPLIT_COLUMNS, score(forest).alias("score"))


def network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the network on the training rows, save it, and score every model row with the reloaded model."""
    model_path = new_scratch_path(spark, "network-model")
    holdout = training.Holdout.of(inputs.feature_rows(spark, data_dir))
    network, _ = fit_network(holdout.training)
    save_model(spark, network, model_path)
    return holdout.rows.select(
        *_SPLIT_COLUMNS, score(load_model(spark, model_path)).alias("score")
    )


def compare_three_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tree, forest, network and constant base-rate baseline by ROC-AUC on the same holdout set."""
    with training.holdout_of(inputs.feature_rows(spark, data_dir)) as holdout:
        models = holdout.fit(
            training.TREE_CANDIDATES | {NETWORK_NAME: NetworkSettings()}
        )
        results = holdout.evaluate(
            models,
            base_rate=lit(holdout.training.click_count / holdout.training.row_count),
        )
    ranked = sorted(results.values(), key=lambda result: -(result["roc_auc"] or 0))
    schema = f"model_name string, test_rows bigint, test_clicks bigint, {METRICS_SCHEMA}, auc_rank int"
    return create_small_df(
        spark,
        (result | {"auc_rank": rank} for rank, result in enumerate(ranked, 1)),
        schema,
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on all model rows and return its rules, with row and click counts per node."""
    schema = "node_no int, input_name string, category string, threshold double, row_count bigint, click_count bigint"
    return create_small_df(
        spark,
        _train_on_all_rows(spark, data_dir, DECISION_TREE).trees[0].rules(),
        schema,
    )


def forest_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on all model rows and rank the twelve features by importance (share of impurity decrease)."""
    schema = (
        "importance_rank int, input_name string, importance double, split_count bigint"
    )
    return create_small_df(
        spark, _train_on_all_rows(spark, data_dir, RANDOM_FOREST).importances(), schema
    )


def cross_validate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the decision tree's depth by three-fold cross-validation."""
    return validation.cross_validate_depth(inputs.load_model_rows(spark, data_dir))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the decision tree week by week, retraining it every Monday."""
    return validation.backtest_weekly(inputs.load_model_rows(spark, data_dir))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of a regularized logistic regression on the saved encoding. Slot -1 is the intercept."""
    schema = "slot bigint, weight double, row_count bigint, objective double"
    fit = fit_logistic(
        inputs.load_model_rows(spark, data_dir, costly=True),
        load_encoding(spark, data_dir),
    )
    weights = enumerate([fit.intercept, *fit.weights] if fit else [], start=-1)
    return create_small_df(
        spark,
        ({"slot": slot, "weight": weight, **fit._asdict()} for slot, weight in weights),
        schema,
    )


def fine_tune_saved_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved network for eight full-batch gradient steps, save it, and return the loss after each step."""
    model_rows = inputs.load_model_rows(spark, data_dir, costly=True)
    return refresh.fine_tune_network(
        model_rows, data_dir, new_scratch_path(spark, "tuned-network")
    )


def refresh_leaf_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the saved trees' leaf click rates, save the result, and return each leaf's old and new rate."""
    model_rows = inputs.load_model_rows(spark, data_dir, costly=True)
    return refresh.refresh_leaf_rates(
        model_rows, data_dir, new_scratch_path(spark, "refreshed-trees")
    )


def _train_on_all_rows(
    spark: SparkSession, data_dir: str, settings: TreeSettings
) -> TreeEnsemble:
    with scratch_tables(spark, "keyed-rows") as materialize:
        return train_tree_ensembles(
            Examples.of(
                materialize(with_row_keys(inputs.load_model_rows(spark, data_dir)))
            ),
            [settings],
        )[0]
