"""Queries that evaluate models from their logged scores and labels."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import calibration, comparison, curves, metrics, monitoring
from clickloom.plans import inputs
from clickloom.runtime import new_scratch_path
from clickloom.schemas import METRICS
from clickloom.sources.tables import write_json


def evaluate_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's accuracy, precision, recall, F1, ROC-AUC and log loss as JSON, and return the report."""
    report = metrics.binary_metrics(inputs.load_scores(spark, data_dir)).selectExpr(
        "model_name", "row_count", *METRICS
    )
    return write_json(report, new_scratch_path(spark, "model-metrics"))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the decision tree or random forest by ROC-AUC on shared impressions; write and return the JSON report."""
    selection = comparison.select_best_model(inputs.load_scores(spark, data_dir))
    return write_json(selection, new_scratch_path(spark, "model-choice")).drop(
        "best_model"
    )


def metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's six metrics, sliced by device type, OS version, region, ad category and content type."""
    slice_metrics = metrics.metrics_by_slice(
        inputs.load_scores(spark, data_dir),
        inputs.load_table(spark, data_dir, "impressions"),
    )
    return slice_metrics.selectExpr(
        "model_name", "slice_name", "slice_value", "row_count", *METRICS
    )


def per_user_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean and impression-weighted per-user ROC-AUC."""
    return metrics.per_user_auc(
        inputs.load_scores(spark, data_dir),
        inputs.load_table(spark, data_dir, "impressions"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and metrics at 1% threshold steps, flagging the best F1."""
    return curves.threshold_sweep(inputs.load_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC and precision-recall curves."""
    return curves.roc_curve(inputs.load_scores(spark, data_dir))


def gain_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative share of clicks by score decile, highest scores first."""
    return curves.gain_deciles(inputs.load_scores(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed CTR across 20 score bins per model."""
    return calibration.calibration_table(inputs.load_scores(spark, data_dir))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic step function that maps each model's scores to observed CTR."""
    return calibration.isotonic_calibration(inputs.load_scores(spark, data_dir))


def paired_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a statistically significant ROC-AUC difference on shared impressions."""
    return comparison.paired_auc_test(inputs.load_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's cumulative ROC-AUC by day, to within 0.002."""
    return monitoring.estimate_cumulative_auc(inputs.load_scores(spark, data_dir))
